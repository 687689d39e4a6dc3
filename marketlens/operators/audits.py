"""Data-quality audits over report files, lines and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.functions.amounts import (parse_integer, parse_localised_amount,
                                          parse_plain_decimal)
from marketlens.schemas import (AD_COUNT_COLUMNS, AD_MONEY_COLUMNS, ALL_KINDS,
                                SETTLEMENT_MEASURES)
from marketlens.sources import lines as L
from marketlens.session import landed


def _ad_parse(c: str):
    return parse_integer(F.col(c)) if c in AD_COUNT_COLUMNS else parse_plain_decimal(F.col(c))


AD_MEASURE_COLUMNS = tuple(c for c in L.AD_TARGETS if c in AD_COUNT_COLUMNS + AD_MONEY_COLUMNS)


def _bad_cells(raw: DataFrame, measures, parse) -> DataFrame:
    """One row per non-empty measure cell that parses to null."""
    flagged = raw.select("file_name", "line_no", *[
        F.when(F.col(c).isNotNull() & parse(c).isNull(), F.col(c)).alias(c) for c in measures])
    long = flagged.unpivot(["file_name", "line_no"], list(measures), "column_name", "raw_text")
    return long.filter(F.col("raw_text").isNotNull()) \
        .select("file_name", F.col("line_no").cast("int"), "column_name", "raw_text")


def unparseable_ad_cells(raw_ads: DataFrame) -> DataFrame:
    return _bad_cells(raw_ads, AD_MEASURE_COLUMNS, _ad_parse)


def unparseable_settlement_cells(raw_settlements: DataFrame) -> DataFrame:
    return _bad_cells(raw_settlements, SETTLEMENT_MEASURES,
                      lambda c: parse_localised_amount(F.col(c)))


def unparseable_amounts(raw_settlements: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Every measure cell of a loaded data line whose text does not parse."""
    return unparseable_settlement_cells(raw_settlements).unionByName(unparseable_ad_cells(raw_ads))


def _bad_count(measures, parse) -> Column:
    return sum((F.when(F.col(c).isNotNull() & parse(c).isNull(), 1).otherwise(0)
                for c in measures), F.lit(0)).alias("bad_cells")


def bad_settlement_cells() -> Column:
    """``bad_cells``: how many measure cells of a raw settlement row do not parse."""
    return _bad_count(SETTLEMENT_MEASURES, lambda c: parse_localised_amount(F.col(c)))


def bad_ad_cells() -> Column:
    """``bad_cells``: how many measure cells of a raw ad row do not parse."""
    return _bad_count(AD_MEASURE_COLUMNS, _ad_parse)


def file_status_report(report_files: DataFrame, rows: DataFrame,
                       located_headers: DataFrame | None) -> DataFrame:
    """Per listed file: loaded, empty, no_header, unknown_format or unknown_kind.

    ``rows`` holds ``file_name`` and ``bad_cells`` of every loaded data line.
    ``located_headers`` may be None when no settlement files are listed.
    """
    stats = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"),
                                          F.sum("bad_cells").alias("bad_cells"))
    fn = F.col("file_name")
    kind = names.kind(fn)
    joined = report_files.select("file_name")
    if located_headers is not None:
        located = located_headers.select("file_name", "header_line")
        joined = joined.join(landed(located), "file_name", "left")
    else:
        joined = joined.withColumn("header_line", F.lit(None).cast("int"))
    joined = joined.join(landed(stats), "file_name", "left")
    loaded_rows = F.coalesce(F.col("data_rows"), F.lit(0))
    status = (F.when(~kind.isin(*ALL_KINDS), F.lit("unknown_kind"))
              .when(~names.has_known_format(fn), F.lit("unknown_format"))
              .when((kind == "P") & F.col("header_line").isNull(), F.lit("no_header"))
              .when(loaded_rows == 0, F.lit("empty"))
              .otherwise(F.lit("loaded")))
    loaded = status == "loaded"
    return joined.select(
        "file_name", status.alias("status"),
        F.when(loaded, loaded_rows).otherwise(0).cast("bigint").alias("data_rows"),
        F.when(loaded, F.coalesce("bad_cells", F.lit(0))).otherwise(0).cast("bigint")
        .alias("bad_cells"))


def unknown_headers(header_cells: DataFrame) -> DataFrame:
    """Header cells whose name the header map does not know."""
    return header_cells.filter(F.col("column_name").isNull()) \
        .select("file_name", "position", "raw_header")


def duplicate_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """(file_name, line_no) pairs occurring more than once, with their copies."""
    return (lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "file_name",
                    F.col("line_no").cast("int"), "copies"))


def duplicate_lines_report(settlement_lines: DataFrame, ad_lines: DataFrame) -> DataFrame:
    return duplicate_lines(settlement_lines, "settlement_lines") \
        .unionByName(duplicate_lines(ad_lines, "ad_lines"))


def key_stats(table: DataFrame, keys, table_name: str) -> DataFrame:
    """Rows read, distinct lookup keys and rows whose key repeats (null is a value)."""
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("rows_with_repeated_key"),
    ).select(F.lit(table_name).alias("table_name"), "*")


DIMENSION_KEYS = {
    "product_codes": ("sku",),
    "txn_rules": ("country", "type", "description"),
    "header_map": ("org_column_name",),
}


def dimension_stats(tables: dict) -> DataFrame:
    """One row per lookup table with its key statistics."""
    out = None
    for name, keys in DIMENSION_KEYS.items():
        part = key_stats(tables[name], keys, name)
        out = part if out is None else out.unionByName(part)
    return out
