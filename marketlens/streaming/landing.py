"""Incremental jobs driven by the listing of landed report files.

The listing (file_name, byte_size, landed_at) is read with Structured
Streaming; Spark's checkpoint records which listing entries each micro-batch
took, so a restarted query resumes where it stopped. Each micro-batch runs
the same batch operators as the full jobs over the lines of its new files,
and writes its output under its own ``batch_id`` partition with overwrite:
a batch replayed after a failure rewrites exactly what it wrote before, so
nothing is lost or doubled. Lines already loaded by an earlier batch (a
repeated listing) are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import names
from marketlens.operators import ads as ad_ops
from marketlens.operators import audits
from marketlens.operators import settlement as st_ops
from marketlens.schemas import (AD_FACT_DDL, AD_KINDS, SETTLEMENT_FACT_DDL, SETTLEMENT_KIND,
                                SUMMARY_DDL)
from marketlens.session import landed
from marketlens.sources import lines as L
from marketlens.streaming.arrivals import LINE_SCHEMA, LineStore, due_files, in_partitions, partition_of

LISTING_SCHEMA = "file_name string, byte_size bigint, landed_at timestamp"


def one_file_glob(path: str) -> str:
    """Streams read folders and globs, so a single file becomes a one-file glob."""
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") and "*" not in path and "[" not in path else path


def listing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of the listing table at ``path`` (a folder, file or glob)."""
    path = one_file_glob(path)
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _new_files(spark: SparkSession, listing: DataFrame, status_path: str, batch_id: int,
               kinds) -> DataFrame:
    """Files to load now: the batch's own, and earlier ones whose lines had not arrived."""
    files = (listing.filter(names.of_kinds(F.col("file_name"), kinds))
             .groupBy("file_name").agg(F.min("landed_at").alias("landed_at")))
    earlier = _read_or_empty(spark, status_path, "file_name string, landed_at timestamp, loaded boolean, "
                             "batch_id int").filter(F.col("batch_id") < batch_id)
    done = earlier.filter("loaded").select("file_name")
    files = files.unionByName(earlier.filter("NOT loaded").select("file_name", "landed_at")).groupBy(
        "file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.join(done, "file_name", "left_anti")


def _write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a batch; rows of a partition go to few tasks, so the number of files doesn't grow with that of tasks."""
    df = df.hint("rebalance", *partitions) if partitions else df
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partitions).parquet(path))


class FactIngest:
    """Loads each newly listed file's lines into a fact table, exactly once.

    ``lines`` is a ``LineStore``, of which a batch reads the partitions of its
    files only, or a function that opens a plain table of lines. A plain table is
    opened anew for every batch, and a listed file without lines is tried again.

    ``statuses`` tells for every listed file whether it was loaded, with its
    numbers of rows and of cells that don't parse.
    """

    def __init__(self, spark: SparkSession, lines: LineStore | Callable[[], DataFrame], header_map: DataFrame,
                 folder: str, settlement: bool):
        self.spark = spark
        self.lines = lines
        self.header_map = header_map
        self.folder = folder
        self.settlement = settlement
        self.kinds = [SETTLEMENT_KIND] if settlement else list(AD_KINDS)
        self.fact_path = f"{folder}/fact"
        self.status_path = f"{folder}/file_status"
        self.ddl = SETTLEMENT_FACT_DDL if settlement else AD_FACT_DDL

    def _typed(self, lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Fact rows with their number of bad cells, and where the headers are."""
        if not self.settlement:
            return L.type_ad_rows(L.raw_ad_rows(lines, self.header_map), audits.bad_ad_cells()), None
        heads = L.header_candidates(lines)
        raw = L.raw_settlement_rows(lines, self.header_map, candidates=heads)
        return (L.type_settlement_rows(raw, audits.bad_settlement_cells()),
                L.locate_settlement_header(heads, self.header_map))

    def process(self, listing: DataFrame, batch_id: int) -> DataFrame:
        """Load the batch's new files; returns the rows written."""
        stored_lines = isinstance(self.lines, LineStore)
        if stored_lines:
            files = landed(listing.filter(names.of_kinds(F.col("file_name"), self.kinds))
                           .groupBy("file_name").agg(F.min("landed_at").alias("landed_at")), "new-files")
            lines = self.lines.of_files(files)
        else:
            files = landed(_new_files(self.spark, listing, self.status_path, batch_id, self.kinds), "new-files")
            lines = self.lines().join(files.select("file_name"), "file_name", "left_semi")
        arrived = landed(lines.select("file_name").distinct(), "arrived-files").withColumn("loaded", F.lit(True))
        fact, located = self._typed(lines)
        if stored_lines:  # more lines of a file that an earlier batch has loaded
            earlier = in_partitions(self._fact_rows(), files).filter(F.col("batch_id") < batch_id)
            fact = fact.join(earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").select(*fact.columns)
        _write_batch(fact.withColumn("part", partition_of(F.col("file_name"))), self.fact_path, batch_id, "part")
        written = self._fact_rows().filter(F.col("batch_id") == batch_id)
        status = (audits.file_status_report(files, written, located).join(files, "file_name")
                  .join(arrived, "file_name", "left").withColumn("loaded", F.coalesce("loaded", F.lit(False))))
        _write_batch(status, self.status_path, batch_id)
        return self.fact(batch_id)

    def _fact_rows(self) -> DataFrame:
        return _read_or_empty(self.spark, self.fact_path, self.ddl + ", bad_cells int, batch_id int, part string")

    def fact(self, batch_id: int | None = None) -> DataFrame:
        """All rows loaded so far, or those of one batch."""
        rows = self._fact_rows()
        if batch_id is not None:
            rows = rows.filter(F.col("batch_id") == batch_id)
        return rows.drop("bad_cells", "batch_id", "part")

    def statuses(self) -> DataFrame:
        """file_name, status, data_rows and bad_cells of every listed file, over all batches."""
        rows = _read_or_empty(self.spark, self.status_path, "file_name string, status string, data_rows bigint, "
                              "bad_cells bigint, batch_id int")
        last = F.max_by("status", F.struct(F.col("status") == "loaded", "batch_id"))
        return rows.groupBy("file_name").agg(last.alias("status"), F.sum("data_rows").alias("data_rows"),
                                             F.sum("bad_cells").alias("bad_cells"))


def run_available(listing: DataFrame, handle, checkpoint: str) -> None:
    """Process everything listed so far in micro-batches, then stop."""
    query = (listing.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def load_arrivals(spark: SparkSession, listing: DataFrame, lines_path: str, store: LineStore, folder: str, handle) -> None:
    """Lay out the lines that have arrived in ``lines_path``, then load the files that are due.

    Both steps keep their progress, so a restarted run goes on where it stopped.
    ``handle`` takes the due files of each batch.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(one_file_glob(lines_path))
    run_available(lines, store.add, f"{folder}/lines-checkpoint")
    run_available(due_files(listing, store.arrivals()), handle, f"{folder}/checkpoint")


def ingest_stream(spark: SparkSession, listing: DataFrame, lines: Callable[[], DataFrame],
                  header_map: DataFrame, folder: str, settlement: bool) -> DataFrame:
    """Run the incremental load and return the fact table it maintains."""
    job = FactIngest(spark, lines, header_map, folder, settlement)
    run_available(listing, lambda df, batch_id: job.process(df, batch_id),
                  f"{folder}/checkpoint")
    return job.fact()


class RunningSpend:
    """Ad spend by (account, country, model_no), folded in file by file.

    The totals after batch b are a table version written under batch_id=b:
    the previous version plus the batch's contribution. A replayed batch
    rebuilds the same version from the same inputs.
    """

    def __init__(self, spark: SparkSession, ingest: FactIngest, catalogue: DataFrame):
        self.spark = spark
        self.ingest = ingest
        self.catalogue = catalogue
        self.totals_path = f"{ingest.folder}/spend_totals"
        self.schema = "account string, country string, model_no string, spend decimal(38,6)"

    def process(self, listing: DataFrame, batch_id: int) -> None:
        rows = self.ingest.process(listing, batch_id)
        contribution = ad_ops.ad_spend_by_model(rows, self.catalogue)
        history = _read_or_empty(self.spark, self.totals_path, self.schema + ", batch_id int") \
            .filter(F.col("batch_id") < batch_id)
        last = history.agg(F.max("batch_id")).first()[0]
        previous = history.filter(F.col("batch_id") == last).drop("batch_id") \
            if last is not None else self.spark.createDataFrame([], self.schema)
        totals = (previous.unionByName(contribution)
                  .groupBy("account", "country", "model_no")
                  .agg(F.sum("spend").cast("decimal(38,6)").alias("spend")))
        _write_batch(totals, self.totals_path, batch_id)

    def result(self) -> DataFrame:
        history = _read_or_empty(self.spark, self.totals_path, self.schema + ", batch_id int")
        last = history.agg(F.max("batch_id")).first()[0]
        return history.filter(F.col("batch_id") == last).drop("batch_id")


class AccountSummaries:
    """The settlement summary, kept current for the accounts with new lines.

    Every batch adds up its own lines by account, SKU and transaction type and
    stores these sums. The summary of an account comes from its stored sums, so
    lines are read once in all. Every ``fold`` batches, the sums so far are added
    up into one table, from which later batches go on.
    """

    def __init__(self, spark: SparkSession, ingest: FactIngest, rules: DataFrame,
                 catalogue: DataFrame, fold: int = 50):
        self.spark = spark
        self.ingest = ingest
        self.rules = rules
        self.catalogue = catalogue
        self.fold = fold
        self.sums_path = f"{ingest.folder}/sums"
        self.folded_path = f"{ingest.folder}/folded_sums"
        self.summary_path = f"{ingest.folder}/summary"

    def _sums(self, batch_id: int) -> DataFrame:
        """The stored sums of all batches up to ``batch_id``."""
        schema = st_ops.SUMS_DDL + ", batch_id int"
        folded = _read_or_empty(self.spark, self.folded_path, schema).filter(F.col("batch_id") < batch_id)
        last = folded.agg(F.max("batch_id")).first()[0]
        single = _read_or_empty(self.spark, self.sums_path, schema).filter(F.col("batch_id") <= batch_id)
        if last is None:
            return single.drop("batch_id")
        return (folded.filter(F.col("batch_id") == last)
                .unionByName(single.filter(F.col("batch_id") > last)).drop("batch_id"))

    def process(self, listing: DataFrame, batch_id: int) -> None:
        rows = self.ingest.process(listing, batch_id)
        _write_batch(st_ops.transaction_sums(rows, self.rules), self.sums_path, batch_id)
        touched = rows.select(F.col("country").alias("c"), F.col("account").alias("a")).distinct()
        sums = self._sums(batch_id)
        mine = sums.join(landed(touched), F.col("country").eqNullSafe(F.col("c"))
                         & F.col("account").eqNullSafe(F.col("a")), "left_semi")
        summary = st_ops.settlement_summary(st_ops.SettlementCube.from_sums(st_ops.add_sums(mine), self.catalogue))
        (summary.withColumns({"country_part": F.col("country"), "account_part": F.col("account")})
         .hint("rebalance", "country_part", "account_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("country_part", "account_part").parquet(self.summary_path))
        if batch_id % self.fold == self.fold - 1:
            _write_batch(st_ops.add_sums(sums), self.folded_path, batch_id)

    def result(self) -> DataFrame:
        return _read_or_empty(self.spark, self.summary_path, SUMMARY_DDL).drop("country_part", "account_part")
