"""All jobs of one run read the same lookup tables."""

from marketlens.plans.common import store
from marketlens.sources.dimensions import pinned_lookups


def test_pinned_lookups_outlive_a_change_of_the_tables(spark, tmp_path):
    folder = str(tmp_path / "store")
    # Made-up lookups of a small store.
    codes = spark.createDataFrame([(1, "SW1", "B1", "M1")], "ord bigint, sku string, asin string, model_no string")
    rules = spark.createDataFrame([("US", "Order", "1", "Order")], "country string, type string, description string, transaction_type string")
    headers = spark.createDataFrame([(1, "SKU", "sku")], "ord bigint, org_column_name string, new_column_name string")
    for name, df in (("product_codes", codes), ("txn_rules", rules), ("header_map", headers)):
        df.write.parquet(f"{folder}/{name}.parquet")
    with pinned_lookups(spark, folder):
        early = store(spark, folder).product_codes
        codes.selectExpr("ord + 1 AS ord", "sku", "asin", "'M2' AS model_no").write.mode("append").parquet(f"{folder}/product_codes.parquet")
        late = store(spark, folder + "/").product_codes
        assert store(spark, str(tmp_path)).folder != folder
    assert early.collect() == late.collect() == codes.collect()
    assert store(spark, folder).product_codes.count() == 2
