"""When transactions happened and which weekly reports are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.schemas import AD_KINDS, SETTLEMENT_KIND

FIRST_MONDAY = "2026-01-05"  # report week 1 starts here
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_TIME = r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])"
# Each form with the groups that hold year, month, day, hour, minute, second, zone and AM/PM.
DATE_FORMS = (
    (r"^([A-Z][a-z]{2}) ([0-9]{1,2}), ([0-9]{4}) " + _TIME + r" (AM|PM) ([A-Z]{3})\z", (3, 1, 2, 4, 5, 6, 8, 7)),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) " + _TIME + r" ([A-Z]{3})\z", (3, 2, 1, 4, 5, 6, 7, 0)),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) " + _TIME + r"([A-Z]{3})\z", (1, 2, 3, 4, 5, 6, 7, 0)),
)


def _read(text: Column, pattern: str, places: tuple[int, ...]) -> Column:
    """Time and zone of a text in one form, else null."""
    part = [F.regexp_extract(text, pattern, p) for p in places]
    number = [p.try_cast("int") for p in part[:6]]
    if places[7]:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part[1]).cast("int")
        hour = F.when(number[3].between(1, 12), number[3] % 12 + F.when(part[7] == "PM", 12).otherwise(0))
        number = [number[0], month, number[2], hour, *number[4:]]
    at = F.try_make_timestamp_ntz(*number[:5], number[5].cast("decimal(16,6)"))
    return F.when(F.regexp_like(text, F.lit(pattern)) & at.isNotNull(), F.struct(at.alias("at"), part[6].alias("zone")))


def _written_date() -> Column:
    """Time and zone of ``date_time`` in whichever form it has."""
    return F.coalesce(*[_read(F.col("date_time"), *form) for form in DATE_FORMS])


def settlement_dates(fact: DataFrame) -> DataFrame:
    """Time as written and zone of every settlement line; null where the text has no known form."""
    return fact.withColumn("_read", _written_date()).select(
        "file_name", "line_no", "date_time", F.col("_read.at").alias("posted_at"), F.col("_read.zone").alias("zone"))


def late_settlement_lines(fact: DataFrame, first_monday: str = FIRST_MONDAY) -> DataFrame:
    """Lines dated before their file's report week, per file and week they are dated in."""
    dated = settlement_dates(fact.select("file_name", "line_no", "date_time")).select("file_name", "line_no", "posted_at")
    name = F.col("file_name")
    rows = fact.select("file_name", "line_no", "total").join(dated, ["file_name", "line_no"]).withColumn(
        "week", names.week(name)).filter(F.col("week").between(1, 53))
    monday = F.date_add(F.lit(first_monday).cast("date"), (F.col("week") - 1) * 7)
    rows = rows.withColumn("monday", monday).withColumn(
        "dated_week_start", F.date_trunc("week", "posted_at").cast("date")).filter("dated_week_start < monday")
    return (rows.groupBy("file_name", "week", "monday", "dated_week_start")
            .agg(F.count("*").alias("late_lines"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,4)").alias("late_total"))
            .select("file_name", names.country(name).alias("country"), names.account(name).alias("account"), "week",
                    "dated_week_start", (F.datediff("monday", "dated_week_start") / 7).cast("int").alias("weeks_late"),
                    "late_lines", "late_total"))


def monthly_close(transactions: DataFrame, report_files: DataFrame, days_open: int = 10) -> DataFrame:
    """Totals by account, month and transaction type, and what came after the month was closed.

    A month closes ``days_open`` days after its end. A row is late if its file
    landed at that moment or later; a file listed more than once landed when
    it was first listed. Rows without a known date have a null month and,
    like rows of files that are not listed, are never late.
    """
    landed = report_files.groupBy("file_name").agg(F.min("landed_at").cast("timestamp_ntz").alias("landed_at"))
    month = F.trunc(_written_date()["at"].cast("date"), "month")
    closed = F.date_add(F.add_months("month", 1), days_open).cast("timestamp_ntz")
    rows = transactions.withColumn("month", month).join(landed, "file_name", "left").withColumn(
        "late", F.coalesce(F.col("landed_at") >= closed, F.lit(False)))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)")

    return rows.groupBy("country", "account", "month", "transaction_type").agg(
        F.count("*").alias("row_count"), total(F.col("total")).alias("total"),
        F.count_if("late").alias("late_rows"), total(F.when(F.col("late"), F.col("total"))).alias("late_total"))


def missing_report_weeks(report_files: DataFrame) -> DataFrame:
    """Weeks without a report, from each series' first week to the newest week of all.

    A series is one kind of report of one account in one country.
    """
    name, series = F.col("file_name"), ["kind", "country", "account"]
    weeks = report_files.filter(names.of_kinds(name, [SETTLEMENT_KIND, *AD_KINDS]) & names.has_known_format(name)).select(
        names.kind(name).alias("kind"), names.country(name).alias("country"), names.account(name).alias("account"),
        names.week(name).alias("week")).filter(F.col("week").between(1, 53)).distinct()
    newest = weeks.agg((F.max("week") + 1).alias("end"))
    following = F.lead("week").over(Window.partitionBy(*series).orderBy("week"))
    gaps = weeks.withColumn("next", following).join(newest, F.col("week") < F.col("end")).withColumn(
        "next", F.coalesce("next", "end")).filter("next > week + 1")
    return gaps.select(*series, F.explode(F.sequence(F.col("week") + 1, F.col("next") - 1)).alias("missing"),
                       F.col("week").alias("previous_week")).select(
        *series, F.col("missing").alias("week"), "previous_week")
