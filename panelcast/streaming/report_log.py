"""The report feed as a log of received batches that is folded into a snapshot now and then.

Every micro-batch is kept as it came. Compaction merges the batches received
since the last one into a new snapshot, which holds one row per county and day:
the report that counts, the ids of all reports behind it, and how many rows
they came in. A snapshot carries the number of the newest batch in it, and
readers take the newest complete snapshot and only later batches. So the
switch to a new snapshot is one step, a repeated batch changes nothing, and
reading costs no more as batches pile up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.feed import REPORT_KEY
from panelcast.session import work_path
from panelcast.streaming.feed_jobs import REPORT_SCHEMA, drain, report_stream
from panelcast.streaming.keyed_log import batch_path, complete_batches, last_batch, read_batch, write_batch

_FIGURES = ["reported_at", "report_id", "cumulative_cases", "cumulative_deaths"]
_TYPES = {field.name: field for field in REPORT_SCHEMA.fields}
FOLDED_SCHEMA = T.StructType(
    [
        *(_TYPES[name] for name in REPORT_KEY),
        T.StructField("report", T.StructType([_TYPES[name] for name in _FIGURES])),
        T.StructField("report_ids", T.ArrayType(T.LongType())),
        T.StructField("n_rows", T.LongType()),
    ]
)


def receive_reports(spark: SparkSession, folder: str, log: str, max_files_per_trigger: int | None = None) -> set[int]:
    """Appends all reports that arrived since the last call to the log; returns the numbers of the batches written."""
    written: set[int] = set()

    def keep(df: DataFrame, batch_id: int) -> None:
        write_batch(df, os.path.join(log, "received"), batch_id)
        written.add(batch_id)

    stream = report_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    drain(stream, "append", os.path.join(log, "_checkpoint"), keep)
    return written


def folded_reports(spark: SparkSession, log: str) -> DataFrame:
    """One row per county and day over the newest snapshot and all batches received after it.

    Copies of a report are merged first, so a key gathers its distinct reports
    only, of which a county and day has few.
    """
    snapshot, received = os.path.join(log, "snapshot"), os.path.join(log, "received")
    version = last_batch(spark, snapshot)
    later = [path for batch, path in complete_batches(spark, received).items() if version is None or batch > version]
    folded = spark.createDataFrame([], FOLDED_SCHEMA) if version is None else read_batch(spark, snapshot, FOLDED_SCHEMA, version)
    if later:
        rows = spark.read.schema(REPORT_SCHEMA).parquet(*later)
        reports = rows.groupBy(*REPORT_KEY, "report_id").agg(F.max(F.struct(*_FIGURES)).alias("report"), F.count("*").alias("n_rows"))
        folded = folded.unionByName(reports.withColumn("report_ids", F.array("report_id")).drop("report_id"))
    return folded.groupBy(*REPORT_KEY).agg(
        F.max_by("report", F.struct("report.reported_at", "report.report_id")).alias("report"),
        F.array_distinct(F.flatten(F.collect_list("report_ids"))).alias("report_ids"),
        F.sum("n_rows").alias("n_rows"),
    )


def current_reports(spark: SparkSession, log: str) -> DataFrame:
    """The latest figures per county and day with the number of reports behind them, as of the last received batch."""
    return folded_reports(spark, log).select(
        *REPORT_KEY, "report.cumulative_cases", "report.cumulative_deaths", "report.reported_at", "report.report_id",
        F.size("report_ids").cast("long").alias("n_reports"),
    )


def compact(spark: SparkSession, log: str, own: set[int] = frozenset()) -> None:
    """Folds all received batches into a new snapshot; without new ones nothing happens.

    Of the folded batches, those in ``own``, which this run wrote, are removed.
    Others stay on disk but are never read again. If this stops early, the old
    snapshot and all batches are still there.
    """
    snapshot, received = os.path.join(log, "snapshot"), os.path.join(log, "received")
    newest, version = last_batch(spark, received), last_batch(spark, snapshot)
    if newest is None or version is not None and newest <= version:
        return
    write_batch(folded_reports(spark, log), snapshot, newest)
    for batch in own:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_path(received, batch))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def compact_report_log(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Receives the streamed feed, folds it into the snapshot, and accounts for every row per report date.

    log_rows = resent_rows + superseded_reports + snapshot_rows: rows received,
    copies of a report, reports that a later one replaced, and current figures.
    """
    log = out or work_path(spark, "report_log")
    compact(spark, log, receive_reports(spark, folder, log, max_files_per_trigger))
    reports = F.sum(F.size("report_ids").cast("long"))
    return folded_reports(spark, log).groupBy("report_date").agg(
        F.sum("n_rows").alias("log_rows"),
        (F.sum("n_rows") - reports).alias("resent_rows"),
        (reports - F.count("*")).alias("superseded_reports"),
        F.count("*").alias("snapshot_rows"),
    )
