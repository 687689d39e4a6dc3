"""Report export and the keyed fact merge."""

from pyspark.sql import functions as F

from marketlens.plans import outputs
from marketlens.plans.common import ad_fact, store
from marketlens.sources.versioned import VersionedTable


def test_merge_replaces_inserts_and_is_idempotent(spark, small_store, tmp_path):
    st = store(spark, small_store)
    target = str(tmp_path / "ads")
    rows = ad_fact(st)
    n = rows.count()
    first = outputs.merge_by_key(spark, rows.filter(F.col("line_no") <= 20), target)
    m = first.count()
    # A changed copy of stored keys replaces them; new keys are inserted.
    changed = rows.withColumn("spend", F.lit(None).cast("decimal(18,4)"))
    merged = outputs.merge_by_key(spark, changed, target)
    assert merged.count() == n and m < n
    assert merged.filter(F.col("spend").isNotNull()).count() == 0
    again = outputs.merge_by_key(spark, changed, target)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_export_replaces_earlier_output(spark, small_store, tmp_path):
    out = str(tmp_path / "reports")
    first = {tuple(r) for r in outputs.export_reports(spark, small_store, out).collect()}
    second = {tuple(r) for r in outputs.export_reports(spark, small_store, out).collect()}
    assert first == second and first
    current = outputs.read_report(spark, out, "product_ad_kpis")
    assert current.count() == sum(r[3] for r in second if r[0] == "product_ad_kpis")
    labelled = outputs.read_report(spark, out, "labelled_settlement_summary")
    assert "国家C" in labelled.columns and "销售金额" in labelled.columns


def test_merge_writes_only_changed_accounts_and_ignores_unfinished_ones(spark, tmp_path):
    # Made-up rows: an empty account, a missing one, and two with names.
    rows = [("f1", 1, "US", "A", 1), ("f2", 1, "US", "B", 1), ("f3", 1, "US", "", 1), ("f4", 1, None, None, 1)]
    make = lambda part: spark.createDataFrame(part, "file_name string, line_no int, country string, account string, n int")
    table = VersionedTable(spark, str(tmp_path), make(rows).schema, ("file_name", "line_no"))
    assert table.merge(make([])).count() == 0
    assert sorted(map(tuple, table.merge(make(rows)).collect()), key=str) == sorted(rows, key=str)
    old = {r["account"]: r["folder"] for r in table.manifest().collect()}
    changed = [("f2", 1, "US", "B", 2), ("f2", 2, "US", "B", 1), ("f3", 1, "US", "", 3)]
    merged = sorted(map(tuple, table.merge(make(changed)).collect()), key=str)
    assert merged == sorted([rows[0], rows[3], *changed], key=str)
    new = {r["account"]: r["folder"] for r in table.manifest().collect()}
    assert {a for a in new if new[a] != old[a]} == {"B", ""}
    # A merge that stopped before its manifest leaves rows that nobody reads.
    make([("f1", 1, "US", "A", 9)]).write.parquet(f"{tmp_path}/rows-unfinished/part=0")
    assert sorted(map(tuple, table.read().collect()), key=str) == merged
    assert sorted(map(tuple, table.read(version=0).collect()), key=str) == sorted(rows, key=str)


def test_upsert_finds_what_earlier_runs_stored(spark, small_store):
    first = {tuple(r) for r in outputs.upsert_report_lines(spark, small_store).collect()}
    assert first == {tuple(r) for r in outputs.upsert_report_lines(spark, small_store).collect()}
    assert dict(first)["ad_fact"] == ad_fact(store(spark, small_store)).count()
