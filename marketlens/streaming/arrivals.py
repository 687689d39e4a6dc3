"""Report lines as they arrive, and the moment when a listed file can be loaded.

Lines and the listing of files come independently. ``LineStore`` keeps the lines
laid out by kind, country and week of their file, so that loading some files
reads only their partitions. ``due_files`` follows every file in keyed state: a
file is due once it is listed, and again when more of its lines arrive, without
another listing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.functions import names

LINE_SCHEMA = "file_name string, line_no int, cells array<string>"
ARRIVAL_SCHEMA = "file_name string, batch_id int"


def partition_of(file_name: Column) -> Column:
    """Kind, country and week of a file in one value, such as ``PUS-51``."""
    week = F.coalesce(names.week(file_name).cast("string"), F.lit("none"))
    field = F.concat(F.substring(file_name, 1, 3), F.lit("-"), week)
    return F.when(field.rlike("^[A-Za-z]{3}-"), field).otherwise("other")


def in_partitions(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``df`` in the partitions that hold ``files``; the others are not read.

    There is one partition for each kind, country and week, so their list is short.
    """
    wanted = [r[0] for r in files.select(partition_of(F.col("file_name"))).distinct().collect()]
    return df.filter(F.col("part").isin(wanted))


class LineStore:
    """Lines of report files in a folder, by partition and by the batch that brought them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.lines_path, self.arrivals_path = f"{folder}/lines", f"{folder}/arrivals"

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of lines; a repeated batch replaces what it wrote before."""
        rows = lines.select("file_name", F.col("line_no").cast("int"), "cells",
                            partition_of(F.col("file_name")).alias("part"), F.lit(batch_id).alias("batch_id"))
        (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch_id").parquet(self.lines_path))
        written = self._read().filter(F.col("batch_id") == batch_id).select("file_name").distinct()
        written.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.arrivals_path}/{batch_id}")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(f"{LINE_SCHEMA}, part string, batch_id int").parquet(self.lines_path)

    def of_files(self, files: DataFrame) -> DataFrame:
        """All lines of ``files`` that have arrived."""
        return (in_partitions(self._read(), files).join(files.select("file_name"), "file_name", "left_semi")
                .select("file_name", "line_no", "cells"))

    def arrivals(self) -> DataFrame:
        """A stream of the names of files whose lines arrive."""
        return self.spark.readStream.schema(ARRIVAL_SCHEMA).parquet(f"{self.arrivals_path}/*")


def _follow(quiet_ms: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.update(state.get)  # written anew without a timer
            yield pd.DataFrame({"file_name": [key[0]], "landed_at": [state.get[0]]})
            return
        events = pd.concat([rows["landed_at"] for rows in batches])
        known, listed = state.exists, events.dropna()
        if not known and listed.empty:
            return  # lines that wait for their file to be listed
        if not known:
            state.update((int(listed.min()),))
        elif len(listed) == len(events):
            return  # listed again, with nothing new to load
        if quiet_ms:
            state.setTimeoutDuration(quiet_ms)  # starts anew with everything that arrives
        else:
            yield pd.DataFrame({"file_name": [key[0]], "landed_at": [state.get[0]]})
    return follow


def due_files(listing: DataFrame, arrivals: DataFrame, quiet_ms: int = 0) -> DataFrame:
    """A stream of listed files (file_name, landed_at) to load now.

    A file comes when it is listed and whenever lines of it arrive afterwards.
    Lines that arrive before the listing wait for it. With ``quiet_ms``, a timer
    holds each file back until nothing of it has arrived for that long, so a file
    that comes in several parts is loaded once; such a stream needs a trigger that
    goes on running.
    """
    events = listing.select("file_name", F.unix_micros("landed_at").alias("landed_at")).unionByName(
        arrivals.select("file_name", F.lit(None).cast("bigint").alias("landed_at")))
    timer = GroupStateTimeout.ProcessingTimeTimeout if quiet_ms else GroupStateTimeout.NoTimeout
    found = events.groupBy("file_name").applyInPandasWithState(
        _follow(quiet_ms), "file_name string, landed_at bigint", "landed_at bigint", "append", timer)
    return found.select("file_name", F.timestamp_micros("landed_at").alias("landed_at"))
