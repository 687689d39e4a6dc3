"""Ingest of report files delivered as decoded lines.

Input tables hold one row per line of a report file: ``(file_name, line_no,
cells)``, the line already split into cells. Ingest stays in the JVM:

1. a tiny per-file *layout* (header line and the position of every mapped
   column) is built from the header lines alone, which are read once;
2. the data lines are joined to it (Spark chooses the join by its written
   size), each target column is picked with ``try_element_at``;
3. exact repeated lines collapse in one hash aggregate, with map-side partial
   aggregation, before any typing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.functions.amounts import (parse_integer, parse_localised_amount,
                                          parse_plain_decimal)
from marketlens.functions.text import (empty_to_null, repair_japanese,
                                       strip_trailing_space)
from marketlens.schemas import (AD_COUNT_COLUMNS, AD_FACT_COLUMNS, AD_KINDS,
                                AD_MONEY_COLUMNS, AD_SKU_HEADER_BY_KIND,
                                AD_SPEND_HEADER, BYTE_ORDER_MARK,
                                SETTLEMENT_FACT_COLUMNS, SETTLEMENT_KIND,
                                SETTLEMENT_MEASURES)
from marketlens.session import landed

AD_TARGETS = tuple(c for c, _ in AD_FACT_COLUMNS)
SETTLEMENT_TARGETS = SETTLEMENT_FACT_COLUMNS


def resolved_header_map(header_map: DataFrame) -> DataFrame:
    """One target per raw header: for a repeated name the highest ord wins."""
    return (header_map.filter(F.col("org_column_name").isNotNull())
            .groupBy("org_column_name")
            .agg(F.max_by("new_column_name", "ord").alias("new_column_name")))


def report_lines(lines: DataFrame, kinds) -> DataFrame:
    """Lines of files whose kind is in ``kinds`` and whose format is readable."""
    fn = F.col("file_name")
    return lines.filter(names.of_kinds(fn, kinds) & names.has_known_format(fn))


def locate_settlement_header(settlement_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    """Header line of each settlement file: 1 for workbooks, else 8 or 7.

    Line 8 wins when its first cell maps to ``date_time``, else line 7 when
    it does; otherwise the file has no header (null).
    """
    lines = report_lines(settlement_lines, [SETTLEMENT_KIND])
    date_time_names = (resolved_header_map(header_map)
                       .filter(F.col("new_column_name") == "date_time")
                       .select(F.col("org_column_name").alias("first_cell")))
    found = (lines.filter(F.col("line_no").isin(7, 8))
             .select("file_name", "line_no", F.try_element_at("cells", F.lit(1)).alias("first_cell"))
             .join(date_time_names, "first_cell", "left_semi")
             .groupBy("file_name").agg(F.max("line_no").alias("found")))
    files = lines.select("file_name").distinct()
    header_line = (F.when(names.file_format(F.col("file_name")) == "xlsx", F.lit(1))
                   .otherwise(F.col("found")).cast("int"))
    return (files.join(found, "file_name", "left")
            .select("file_name", header_line.alias("header_line"))
            .withColumn("preamble_lines", (F.col("header_line") - 1).cast("int")))


def header_candidates(settlement_lines: DataFrame) -> DataFrame:
    """Lines 1, 7 and 8 of the settlement files: all that can be a header.

    Line 0 stands for the file itself, so that none is missing. The table is
    small and written once; header search and header mapping both read it.
    """
    lines = report_lines(settlement_lines, [SETTLEMENT_KIND]).select("file_name", "line_no", "cells")
    files = lines.select("file_name").distinct().withColumn("line_no", F.lit(0))
    return landed(lines.filter(F.col("line_no").isin(1, 7, 8)).unionByName(files, allowMissingColumns=True),
                  "header-lines")


def _explode_header(header_lines: DataFrame) -> DataFrame:
    cells = header_lines.select("file_name", F.posexplode("cells").alias("pos", "cell"))
    return (cells.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.regexp_replace("cell", "^" + BYTE_ORDER_MARK, "").alias("raw_header"))
        .distinct())


def _ad_column_name(kind, raw, mapped):
    """Engine column of an ad header cell: fixed names first, then the map."""
    fixed = F.lit(None).cast("string")
    for k, header in AD_SKU_HEADER_BY_KIND.items():
        fixed = F.when((kind == k) & (raw == header), F.lit("sku")).otherwise(fixed)
    fixed = F.when(fixed.isNull() & (raw == AD_SPEND_HEADER), F.lit("spend")).otherwise(fixed)
    return F.coalesce(fixed, mapped)


def _ad_header_cells(ad_header_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    hm = resolved_header_map(header_map)
    cells = _explode_header(ad_header_lines)
    return (cells.join(hm, cells.raw_header == hm.org_column_name, "left")
            .select("file_name", "position", "raw_header",
                    _ad_column_name(names.kind(F.col("file_name")), F.col("raw_header"),
                                    F.col("new_column_name")).alias("column_name")))


def _settlement_header_cells(candidates: DataFrame, header_map: DataFrame,
                             located: DataFrame) -> DataFrame:
    hm = resolved_header_map(header_map)
    cells = _explode_header(candidates.join(located, "file_name")
                            .filter(F.col("line_no") == F.col("header_line")))
    return (cells.join(hm, cells.raw_header == hm.org_column_name, "left")
            .select("file_name", "position", "raw_header",
                    F.col("new_column_name").alias("column_name")))


def _located_headers(candidates: DataFrame, header_map: DataFrame) -> DataFrame:
    return (locate_settlement_header(candidates, header_map)
            .filter(F.col("header_line").isNotNull())
            .select("file_name", "header_line"))


def map_report_headers(ad_lines: DataFrame, settlement_lines: DataFrame,
                       header_map: DataFrame) -> DataFrame:
    """Every header cell of every report file with its engine column name.

    Ad files (kinds A, D, V, H) use line 1; settlement files the located
    header line (files without one are absent). A leading U+FEFF is dropped.
    """
    ad = _ad_header_cells(
        ad_lines.filter(names.of_kinds(F.col("file_name"), AD_KINDS)
                        & (F.col("line_no") == 1)), header_map)
    candidates = header_candidates(settlement_lines)
    st = _settlement_header_cells(candidates, header_map, _located_headers(candidates, header_map))
    return ad.unionByName(st)


def _layout(cells: DataFrame, targets, files: DataFrame) -> DataFrame:
    """One row per file: its header line and the first position of each target."""
    aggs = [F.min(F.when(F.col("column_name") == t, F.col("position"))).alias(f"pos_{t}")
            for t in targets]
    per_file = cells.groupBy("file_name").agg(*aggs)
    return files.join(per_file, "file_name", "left")


def _pick_cells(lines: DataFrame, layout: DataFrame, targets,
                empty_as_null: bool = True) -> DataFrame:
    """Data lines after the header with one raw text column per target.

    Empty cells become null unless ``empty_as_null`` is off. Exact repeated
    lines collapse here.
    """
    cell = [F.try_element_at("cells", F.col(f"pos_{t}")) for t in targets]
    picked = [(empty_to_null(c) if empty_as_null else c).alias(t)
              for c, t in zip(cell, targets)]
    return (lines.join(landed(layout), "file_name")
            .filter(F.col("line_no") > F.col("header_line"))
            .select("file_name", "line_no", *picked)
            .distinct())


def _with_file_fields(df: DataFrame, with_kind: bool) -> DataFrame:
    fn = F.col("file_name")
    cols = [names.kind(fn).alias("kind")] if with_kind else []
    cols += [names.country(fn).alias("country"), names.account(fn).alias("account")]
    rest = [c for c in df.columns if c not in ("file_name", "line_no")]
    return df.select("file_name", "line_no", *cols, *rest)


def ad_header_layout(ad_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    """Per loadable ad file, the position of each ad fact column (header line 1)."""
    lines = report_lines(ad_lines, AD_KINDS)
    cells = _ad_header_cells(lines.filter(F.col("line_no") == 1), header_map)
    files = lines.select("file_name").distinct().withColumn("header_line", F.lit(1))
    return _layout(cells, AD_TARGETS, files)


def settlement_header_layout(candidates: DataFrame, header_map: DataFrame,
                             columns=SETTLEMENT_TARGETS) -> DataFrame:
    """Per settlement file with a header, the position of each of ``columns``."""
    located = _located_headers(candidates, header_map)
    cells = _settlement_header_cells(candidates, header_map, located)
    return _layout(cells, columns, located)


def raw_ad_rows(ad_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    """Deduplicated ad data lines with raw cell text per ad fact column."""
    layout = ad_header_layout(ad_lines, header_map)
    rows = _pick_cells(report_lines(ad_lines, AD_KINDS), layout, AD_TARGETS)
    return _with_file_fields(rows, with_kind=True)


def raw_settlement_rows(settlement_lines: DataFrame, header_map: DataFrame,
                        empty_as_null: bool = True, columns=SETTLEMENT_TARGETS,
                        candidates: DataFrame | None = None) -> DataFrame:
    """Deduplicated settlement data lines with raw cell text for each of ``columns``.

    Pass the ``header_candidates`` if they have been read already.
    """
    if candidates is None:
        candidates = header_candidates(settlement_lines)
    layout = settlement_header_layout(candidates, header_map, columns)
    rows = _pick_cells(report_lines(settlement_lines, [SETTLEMENT_KIND]), layout,
                       columns, empty_as_null)
    return _with_file_fields(rows, with_kind=False)


def type_ad_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Typed ad fact from raw ad rows; ``extra`` columns are computed from the raw text."""
    typed = []
    for c, _ in AD_FACT_COLUMNS:
        if c in AD_COUNT_COLUMNS:
            typed.append(parse_integer(F.col(c)).alias(c))
        elif c in AD_MONEY_COLUMNS:
            typed.append(parse_plain_decimal(F.col(c)).alias(c))
        else:
            typed.append(F.col(c))
    return raw.select("file_name", F.col("line_no").cast("int"), "kind", "country",
                      "account", *typed, *extra)


def repaired_text(country, text):
    """Text of a JP file repaired from its GBK misreading; others unchanged."""
    is_jp = country == "JP"
    return F.when(is_jp, repair_japanese(F.when(is_jp, text))).otherwise(text)


def type_settlement_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Typed settlement fact from raw settlement rows; ``extra`` as for ad rows.

    Only files from Japan need text repair, which runs in Python. They are
    split off at the scan, so all other rows stay in the JVM.
    """
    japanese = F.col("file_name").startswith(SETTLEMENT_KIND + "JP")
    return (_typed_settlements(raw.filter(~japanese), extra, lambda text: text)
            .unionByName(_typed_settlements(raw.filter(japanese), extra, repair_japanese)))


def _typed_settlements(raw: DataFrame, extra, repair) -> DataFrame:
    cols = []
    for c in (c for c in SETTLEMENT_FACT_COLUMNS if c in raw.columns):
        if c in SETTLEMENT_MEASURES:
            cols.append(parse_localised_amount(F.col(c)).alias(c))
        elif c == "type":
            cols.append(empty_to_null(repair(F.col(c))).alias(c))
        elif c == "description":
            cols.append(empty_to_null(strip_trailing_space(repair(F.col(c)))).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select("file_name", F.col("line_no").cast("int"), "country", "account", *cols, *extra)


def load_ad_reports(ad_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    """Raw advertising lines -> typed ad fact keyed by (file_name, line_no)."""
    return type_ad_rows(raw_ad_rows(ad_lines, header_map))


def load_settlements(settlement_lines: DataFrame, header_map: DataFrame,
                     columns=SETTLEMENT_TARGETS) -> DataFrame:
    """Raw settlement lines -> typed settlement fact.

    Jobs that need few of the 28 report columns name them, so that removing
    repeated lines shuffles no others.
    """
    return type_settlement_rows(raw_settlement_rows(settlement_lines, header_map, columns=columns))


def underscore_headers(df: DataFrame) -> DataFrame:
    """Rename columns whose names hold spaces, each space becoming '_'."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def union_by_name(frames) -> DataFrame:
    """Union-all of frames aligned by column name; columns a frame lacks are null."""
    frames = list(frames)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
