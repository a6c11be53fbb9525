"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from pyspark.sql import functions as F

from starmart.plans import dashboards, profiles, star_tables


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_view_broadcasts_dimensions_and_prunes_fact_partitions(spark, sf001):
    plan = plan_text(star_tables.view_incidence(spark, sf001).where("YEAR = 2010"))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "PartitionFilters: [isnotnull(YEAR" in plan and "= 2010)" in plan


def test_top_sites_limit_runs_before_the_shuffle(spark, sf001):
    plan = plan_text(dashboards.site_rank_by_year(spark, sf001), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_load_time_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(profiles.touched_partitions(spark, sf001))
    assert "GreaterThanOrEqual(LOADED_AT" in plan


def test_fact_build_uses_hash_aggregation(spark, sf001):
    plan = plan_text(star_tables.fact_incidence_by_join(spark, sf001), "simple")
    assert "SortAggregate" not in plan


def test_uniqueness_is_checked_on_packed_ids(spark):
    rows = spark.range(8).select(F.md5((F.col("id") % 5).cast("string")).alias("key"))
    extra = dashboards._extra_per_key(rows, "key")
    shuffled = extra._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in shuffled and extra.first().n == 3
