"""Columns derived from report file names: ``<kind><CC>-<ACCOUNT>-<WW>W-<batch>.<ext>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schemas import FORMATS


def kind(name: Column) -> Column:
    """First character of the name, exactly as written."""
    return F.substring(name, 1, 1)


def country(name: Column) -> Column:
    """Characters 2-3 of the name (the two-letter marketplace)."""
    return F.substring(name, 2, 2)


def account(name: Column) -> Column:
    """Second '-'-separated field; null when the name has no '-'."""
    return F.try_element_at(F.split(name, "-"), F.lit(2))


def week(name: Column) -> Column:
    """Report week: the digits of the third field, cut at its first '.', when that is ``<digits>W``."""
    field = F.substring_index(F.try_element_at(F.split(name, "-"), F.lit(3)), ".", 1)
    digits = F.regexp_extract(field, r"^([0-9]+)W$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_format(name: Column) -> Column:
    """'xlsx', 'csv' or 'txt' by substring test in that order, else 'none'."""
    out = F.lit("none")
    for fmt, suffix in reversed(FORMATS):
        out = F.when(name.contains(suffix), F.lit(fmt)).otherwise(out)
    return out


def has_known_format(name: Column) -> Column:
    cond = F.lit(False)
    for _, suffix in FORMATS:
        cond = cond | name.contains(suffix)
    return cond


def of_kinds(name: Column, kinds) -> Column:
    """Case-sensitive test of the first character against ``kinds``.

    Written as ``startswith`` so Parquet scans prune on it.
    """
    cond = F.lit(False)
    for k in kinds:
        cond = cond | name.startswith(k)
    return cond
