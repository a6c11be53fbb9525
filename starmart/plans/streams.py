"""Queries that run the streaming jobs over the raw feeds in two loads with a restart.

Rows loaded before the cutoff time are appended and consumed first; a new job object then
resumes from the saved checkpoints after the remaining rows are appended, as a restarted
job would.  Results are read back from what the jobs wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import union_all
from starmart.plans.profiles import DEFAULT_CUTOFF_TIME
from starmart.sources.feeds import read_feeds, read_table
from starmart.streaming.jobs import (
    CancerStatsJob, FileSinkJob, LandedFilesJob, LateRowsJob, RevisionAlertsJob, new_store,
)

FEEDS = ("incidence", "mortality", "survival", "incidence_territory")
VIEW_COLUMNS = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR", "SEX", "AGE_GROUP_YEARS", "COUNT"]


def _in_two_loads(spark, data_dir, raw, feeds, cutoff, run) -> None:
    frames = read_feeds(spark, data_dir, names=tuple(feeds))
    for start, end in ((None, cutoff), (cutoff, None)):
        for name, df in frames.items():
            raw.append_window(name, df, start, end)
        run()


def table_change_feed(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Rows each feed's change feed delivered over two loads and a restart."""
    _, raw = new_store(spark, "change_feed")
    jobs = []

    def run():
        job = FileSinkJob(raw, "change_feed")
        for f in FEEDS:
            job.run(f)
        jobs.append(job)

    _in_two_loads(spark, data_dir, raw, FEEDS, cutoff, run)
    return union_all([jobs[-1].delivered(f).agg(
        F.count("*").alias("rows_delivered"), F.min("LOADED_AT").alias("first_loaded_at"),
        F.max("LOADED_AT").alias("last_loaded_at")).select(F.lit(f).alias("feed"), "*") for f in FEEDS])


TABLE_CHANGE_FEED_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS rows_delivered, min(LOADED_AT) AS first_loaded_at, "
    f"max(LOADED_AT) AS last_loaded_at FROM {f}" for f in FEEDS)


def stream_view_rows(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Rows of the single-feed incidence view as streamed: existing rows first, then new ones."""
    _, raw = new_store(spark, "view_rows")
    job = FileSinkJob(raw, "view_rows")
    _in_two_loads(spark, data_dir, raw, ["incidence"], cutoff, lambda: FileSinkJob(raw, "view_rows").run(
        "incidence", VIEW_COLUMNS))
    return job.delivered("incidence")


STREAM_VIEW_ROWS_SQL = 'SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, "COUNT" FROM incidence'


def stream_cancer_stats(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """The drill-across kept current over two loads: each pair emitted once."""
    _, raw = new_store(spark, "cancer_stats")
    _in_two_loads(spark, data_dir, raw, ["incidence", "mortality"], cutoff, lambda: CancerStatsJob(raw).run())
    return CancerStatsJob(raw).pairs()


def stream_late_rows(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """History-year rows that arrived after their feed's increment began, as set aside by the stream."""
    _, raw = new_store(spark, "late_rows")
    _in_two_loads(spark, data_dir, raw, ["incidence", "mortality", "incidence_territory"], cutoff,
                  lambda: LateRowsJob(raw).run())
    return LateRowsJob(raw).late_rows()


STREAM_LATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, {g} AS GROUP_LABEL, \"COUNT\", SOURCE_FILE, "
    f"LOADED_AT, s.start AS increment_started_at FROM {f}, (SELECT min(LOADED_AT) AS start FROM {f} "
    f"WHERE YEAR >= 2019) s WHERE YEAR < 2019 AND LOADED_AT > s.start"
    for f, g in (("incidence", "AGE_GROUP_YEARS"), ("mortality", "AGE_GROUP_YEARS"),
                 ("incidence_territory", "STATE_OR_TERRITORY")))


def stream_revision_alerts(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Loads that changed a cell's incidence count, with the old and new values."""
    _, raw = new_store(spark, "revisions")
    _in_two_loads(spark, data_dir, raw, ["incidence"], cutoff, lambda: RevisionAlertsJob(raw).run())
    return RevisionAlertsJob(raw).alerts()


STREAM_REVISION_ALERTS_SQL = """
WITH v AS (
  SELECT DISTINCT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, LOADED_AT, "COUNT" FROM incidence
  WHERE DATA_TYPE IS NOT NULL AND CANCER_GROUP_SITE IS NOT NULL AND YEAR IS NOT NULL AND SEX IS NOT NULL
    AND AGE_GROUP_YEARS IS NOT NULL),
l AS (
  SELECT *, lag("COUNT") OVER w AS previous_count, lag(LOADED_AT) OVER w AS previous_at FROM v
  WINDOW w AS (PARTITION BY DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS ORDER BY LOADED_AT))
SELECT DATA_TYPE, CANCER_GROUP_SITE, YEAR, SEX, AGE_GROUP_YEARS, LOADED_AT, previous_count, "COUNT" AS new_count
FROM l WHERE previous_at IS NOT NULL AND previous_count IS DISTINCT FROM "COUNT"
"""


def stream_load_landed_files(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Landed feed files loaded as they arrive, in two landings and a restart; totals per feed."""
    store, _ = new_store(spark, "landed")
    lines = read_table(spark, data_dir, "landing_lines")
    for cond in (F.col("landed_at") < F.lit(cutoff), F.col("landed_at") >= F.lit(cutoff)):
        job = LandedFilesJob(store)
        job.land(lines.where(cond))
        job.run()
    reports = LandedFilesJob(store).reports()
    return reports.groupBy("feed").agg(
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"))
