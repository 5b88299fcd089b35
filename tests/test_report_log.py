"""The compacted report log: nothing lost, nothing counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from panelcast.plans.tables import REPORTS
from panelcast.streaming import feed_sql, report_log


def test_snapshot_and_later_batches_equal_the_whole_feed(spark, odd_folder, scratch):
    reports = spark.read.parquet(os.path.join(odd_folder, f"{REPORTS}.parquet"))
    folder, log, feed = f"{scratch}/tables", f"{scratch}/log", f"{scratch}/tables/{REPORTS}.parquet"
    parts = [reports.where(F.pmod(F.xxhash64("report_id", "note", F.lit(3)), F.lit(3)) == k).coalesce(1) for k in range(3)]
    parts[0].write.parquet(feed)
    own = report_log.receive_reports(spark, folder, log)
    report_log.compact(spark, log, own)
    report_log.compact(spark, log)
    assert [f for f in os.listdir(f"{log}/received") if f.startswith("batch=")] == []

    parts[1].write.mode("append").parquet(feed)
    report_log.receive_reports(spark, folder, log)
    # A run that stopped while it wrote a snapshot: its folder isn't complete.
    os.makedirs(f"{log}/snapshot/batch=7")
    report_log.compact(spark, log)
    parts[2].write.mode("append").parquet(feed)
    report_log.receive_reports(spark, folder, log)
    con = duck_connection(odd_folder)
    assert_same_rows(report_log.current_reports(spark, log), con, feed_sql.INGEST_DAILY_REPORTS_SQL)
    assert_same_rows(report_log.compact_report_log(spark, folder, log), con, feed_sql.COMPACT_REPORT_LOG_SQL)

    # All reports are sent once more: only the number of received rows changes.
    reports.coalesce(1).write.mode("append").parquet(feed)
    again = report_log.compact_report_log(spark, folder, log, max_files_per_trigger=1)
    assert again.where("log_rows != resent_rows + superseded_reports + snapshot_rows").isEmpty()
    assert again.agg(F.sum("log_rows")).first()[0] == 2 * reports.count()
    assert_same_rows(report_log.current_reports(spark, log), con, feed_sql.INGEST_DAILY_REPORTS_SQL)
