"""Profiles and quality checks of the raw feeds, run before the star is built.

They size deduplication, suppression, revisions, late arrivals and label dirt.  Every one is
a grouped aggregate: partial aggregation on the map side, one shuffle on the group key, so
a hot site or a republished headline cell costs no more than any other group.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import hash_key
from starmart.functions.labels import fold_label
from starmart.model import CANCER_STAR
from starmart.operators.profile import grid, unpivot_row
from starmart.plans import star_tables
from starmart.operators.star import build_fact, label_filter, labels_by_dimension, union_all
from starmart.sources.feeds import read_feeds, read_table
from starmart.session import new_run_dir

DEFAULT_CUTOFF_TIME = datetime(2024, 6, 1, tzinfo=timezone.utc)
YEAR_FEEDS = ("incidence", "mortality", "incidence_territory")
FEEDS = tuple(f.name for f in CANCER_STAR.feeds)


def check_varchar_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the declared label lengths, per feed and column, in one pass per feed."""
    frames = []
    for feed in CANCER_STAR.feeds:
        df = read_table(spark, data_dir, feed.name)
        aggs = []
        for col, limit in feed.lengths:
            n = F.length(F.col(col))
            aggs += [F.count_if(n > limit).alias(f"{col}__n"), F.max(n).alias(f"{col}__max")]
        row = df.agg(*aggs)
        entries = [(F.lit(feed.name), F.lit(col), F.lit(limit), F.col(f"{col}__n"), F.col(f"{col}__max"))
                   for col, limit in feed.lengths]
        frames.append(unpivot_row(row, entries, ["feed", "column_name", "max_allowed", "n_too_long", "max_length"]))
    return union_all(frames)


CHECK_VARCHAR_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, '{col}' AS column_name, {limit} AS max_allowed, "
    f"count(*) FILTER (WHERE length(\"{col}\") > {limit}) AS n_too_long, max(length(\"{col}\")) AS max_length "
    f"FROM {feed.name}"
    for feed in CANCER_STAR.feeds for col, limit in feed.lengths
)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each raw feed table in stored order with their Spark type names."""
    rows = []
    for feed in CANCER_STAR.feeds:
        schema = read_table(spark, data_dir, feed.name).schema
        rows += [(feed.name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "relation string, position int, column_name string, data_type string")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file contributed to each feed, and when."""
    frames = []
    for name, df in read_feeds(spark, data_dir).items():
        year = F.col("YEAR") if "YEAR" in df.columns else F.lit(None).cast("int")
        frames.append(df.groupBy("SOURCE_FILE").agg(
            F.count("*").alias("n_rows"), F.min("LOADED_AT").alias("first_loaded_at"),
            F.max("LOADED_AT").alias("last_loaded_at"), F.min(year).alias("min_year"), F.max(year).alias("max_year"),
        ).select(F.lit(name).alias("feed"), "*"))
    return union_all(frames)


LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, SOURCE_FILE, count(*) AS n_rows, min(LOADED_AT) AS first_loaded_at, "
    f"max(LOADED_AT) AS last_loaded_at, {'min(YEAR)' if n != 'survival' else 'CAST(NULL AS INT)'} AS min_year, "
    f"{'max(YEAR)' if n != 'survival' else 'CAST(NULL AS INT)'} AS max_year FROM {n} GROUP BY SOURCE_FILE"
    for n in FEEDS
)


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats per feed, with and without the load columns.

    Rows are first grouped on all columns, then those groups on the feed's own columns, so
    the second shuffle only moves distinct rows.
    """
    frames = []
    for feed in CANCER_STAR.feeds:
        df = read_table(spark, data_dir, feed.name)
        rows = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        records = rows.groupBy(*feed.column_names).agg(F.sum("n").alias("n"), F.count("*").alias("k"))
        frames.append(records.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
            F.count("*").alias("n_distinct_records"),
        ).select(F.lit(feed.name).alias("feed"), "*"))
    return union_all(frames)


DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, (SELECT count(*) FROM {feed.name}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed.name})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in feed.column_names)} "
    f"FROM {feed.name})) AS n_distinct_records"
    for feed in CANCER_STAR.feeds
)


def suppression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and suppressed (NULL) measures per feed and site."""
    frames = []
    for feed in CANCER_STAR.feeds:
        df = read_table(spark, data_dir, feed.name)
        frames.append(df.groupBy("CANCER_GROUP_SITE").agg(
            F.count("*").alias("n_rows"), F.count_if(F.col(feed.measure).isNull()).alias("n_suppressed"),
        ).select(F.lit(feed.name).alias("feed"), "*"))
    return union_all(frames)


SUPPRESSION_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, CANCER_GROUP_SITE, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE \"{feed.measure}\" IS NULL) AS n_suppressed FROM {feed.name} GROUP BY CANCER_GROUP_SITE"
    for feed in CANCER_STAR.feeds
)


def site_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rows spread over sites in each feed, with each site's share of its feed.

    Feed totals are summed from the per-site aggregate (one row per feed) and joined back,
    so no task ever holds all sites of a feed.
    """
    frames = []
    for name, df in read_feeds(spark, data_dir).items():
        sites = df.groupBy("CANCER_GROUP_SITE").agg(F.count("*").alias("n_rows")).withColumn("feed", F.lit(name))
        total = sites.groupBy("feed").agg(F.sum("n_rows").alias("total"))
        frames.append(sites.join(F.broadcast(total), "feed").select(
            "feed", "CANCER_GROUP_SITE", "n_rows", (F.col("n_rows") / F.col("total")).alias("share")))
    return union_all(frames)


SITE_ROW_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, CANCER_GROUP_SITE, count(*) AS n_rows, "
    f"count(*) / (SELECT count(*) FROM {n}) AS share FROM {n} GROUP BY CANCER_GROUP_SITE"
    for n in FEEDS
)


def feed_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites some feeds publish and others lack."""
    feeds = read_feeds(spark, data_dir)
    pairs = union_all([df.select("CANCER_GROUP_SITE", F.lit(n).alias("feed")).where(
        F.col("CANCER_GROUP_SITE").isNotNull()) for n, df in feeds.items()])
    flags = pairs.groupBy("CANCER_GROUP_SITE").agg(
        F.max(F.col("feed") == "incidence").alias("in_incidence"),
        F.max(F.col("feed") == "mortality").alias("in_mortality"),
        F.max(F.col("feed") == "survival").alias("in_survival"),
        F.max(F.col("feed") == "incidence_territory").alias("in_territory"),
    )
    return flags.where(~(F.col("in_incidence") & F.col("in_mortality") & F.col("in_survival") & F.col("in_territory")))


FEED_SITE_COVERAGE_SQL = """
WITH s AS (
  SELECT CANCER_GROUP_SITE, 'i' AS f FROM incidence UNION SELECT CANCER_GROUP_SITE, 'm' FROM mortality
  UNION SELECT CANCER_GROUP_SITE, 's' FROM survival UNION SELECT CANCER_GROUP_SITE, 't' FROM incidence_territory)
SELECT CANCER_GROUP_SITE, bool_or(f = 'i') AS in_incidence, bool_or(f = 'm') AS in_mortality,
  bool_or(f = 's') AS in_survival, bool_or(f = 't') AS in_territory
FROM s WHERE CANCER_GROUP_SITE IS NOT NULL GROUP BY CANCER_GROUP_SITE HAVING count(DISTINCT f) < 4
"""

BOUND_REASONS = ("one_bound_missing", "bounds_swapped", "outside_interval", "out_of_range")


def survival_bounds_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rows whose estimate and bounds disagree, by the first rule that applies."""
    s, lo, hi = F.col("SURVIVAL"), F.col("CI_95_LOWER_BOUND"), F.col("CI_95_UPPER_BOUND")

    def off(c):
        return c.isNotNull() & ((c < 0) | (c > 100))

    reason = (F.when(lo.isNull() != hi.isNull(), "one_bound_missing")
              .when(lo.isNotNull() & hi.isNotNull() & (lo > hi), "bounds_swapped")
              .when(s.isNotNull() & lo.isNotNull() & hi.isNotNull() & ((s < lo) | (s > hi)), "outside_interval")
              .when(off(s) | off(lo) | off(hi), "out_of_range"))
    counts = (read_table(spark, data_dir, "survival").select(reason.alias("reason"))
              .where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("n_rows")))
    reasons = grid(spark, [(r,) for r in BOUND_REASONS], "reason string")
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


SURVIVAL_BOUNDS_VIOLATIONS_SQL = """
WITH r AS (
  SELECT CASE
    WHEN (CI_95_LOWER_BOUND IS NULL) <> (CI_95_UPPER_BOUND IS NULL) THEN 'one_bound_missing'
    WHEN CI_95_LOWER_BOUND > CI_95_UPPER_BOUND THEN 'bounds_swapped'
    WHEN SURVIVAL < CI_95_LOWER_BOUND OR SURVIVAL > CI_95_UPPER_BOUND THEN 'outside_interval'
    WHEN SURVIVAL < 0 OR SURVIVAL > 100 OR CI_95_LOWER_BOUND < 0 OR CI_95_LOWER_BOUND > 100
      OR CI_95_UPPER_BOUND < 0 OR CI_95_UPPER_BOUND > 100 THEN 'out_of_range' END AS reason
  FROM survival),
k(reason) AS (VALUES ('one_bound_missing'), ('bounds_swapped'), ('outside_interval'), ('out_of_range'))
SELECT k.reason, (SELECT count(*) FROM r WHERE r.reason = k.reason) AS n_rows FROM k
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that fold to the same text and so split one member into several ids."""
    feeds = read_feeds(spark, data_dir)
    labels = labels_by_dimension(feeds, CANCER_STAR.dimensions).where(F.col("label").isNotNull())
    counted = (labels.groupBy("dimension", "label").agg(F.count("*").alias("n_rows"))
               .withColumn("folded_label", fold_label(F.col("label"))))
    # A folded form covers only the few exact labels that fold to it, so the window groups
    # are small; a semi-join here would be pushed below the aggregate and rescan the feeds.
    same_fold = Window.partitionBy("dimension", "folded_label")
    return (counted.withColumn("n_labels", F.count("*").over(same_fold)).where(F.col("n_labels") >= 2)
            .select("dimension", "folded_label", "label", "n_rows"))


LABEL_VARIANTS_SQL = r"""
WITH src AS (
  SELECT 'DATA_TYPE' AS dimension, DATA_TYPE AS label FROM incidence
  UNION ALL SELECT 'DATA_TYPE', DATA_TYPE FROM mortality
  UNION ALL SELECT 'DATA_TYPE', SURVIVAL_TYPE FROM survival
  UNION ALL SELECT 'DATA_TYPE', DATA_TYPE FROM incidence_territory
  UNION ALL SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM incidence
  UNION ALL SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM mortality
  UNION ALL SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM survival
  UNION ALL SELECT 'CANCER_GROUP', CANCER_GROUP_SITE FROM incidence_territory
  UNION ALL SELECT 'SEX', SEX FROM incidence UNION ALL SELECT 'SEX', SEX FROM mortality
  UNION ALL SELECT 'SEX', SEX FROM survival UNION ALL SELECT 'SEX', SEX FROM incidence_territory
  UNION ALL SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM incidence
  UNION ALL SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM mortality
  UNION ALL SELECT 'AGE_GROUP', AGE_GROUP_YEARS FROM survival
  UNION ALL SELECT 'STATE_TERRITORY', STATE_OR_TERRITORY FROM incidence_territory),
c AS (
  SELECT dimension, label, count(*) AS n_rows,
    lower(trim(regexp_replace(replace(label, chr(8211), '-'),
      '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
      AS folded_label
  FROM src WHERE label IS NOT NULL GROUP BY dimension, label)
SELECT dimension, folded_label, label, n_rows FROM c
WHERE (dimension, folded_label) IN (
  SELECT (dimension, folded_label) FROM c GROUP BY dimension, folded_label HAVING count(*) >= 2)
"""


def dropped_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: all rows, rows dropped for a NULL dimension label, and fact rows kept."""
    frames = []
    for name, df in read_feeds(spark, data_dir).items():
        fact = CANCER_STAR.fact_for_feed(name)
        counts = df.agg(F.count("*").alias("n_rows"), F.count_if(~label_filter(fact)).alias("n_dropped"))
        facts = build_fact(df, fact).agg(F.count("*").alias("n_facts"))
        feed = F.lit(name).alias("feed")
        frames.append(counts.select(feed, "*").join(facts.select(feed, "*"), "feed"))
    return union_all(frames)


def fact_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per YEAR (or PERIOD_YEARS) partition of each fact."""
    frames = []
    for name, df in read_feeds(spark, data_dir).items():
        fact = CANCER_STAR.fact_for_feed(name)
        frames.append(build_fact(df, fact).groupBy(F.col(fact.partition_column).cast("string").alias("partition"))
                      .agg(F.count("*").alias("n_rows")).select(F.lit(fact.name).alias("relation"), "*"))
    return union_all(frames)


SIDES = ("history", "increment", "neither")


def split_side(year_col: str = "YEAR", cutoff: int = CANCER_STAR.cutoff_year):
    y = F.col(year_col)
    return F.when(y < cutoff, "history").when(y > cutoff - 1, "increment").otherwise("neither")


def history_increment_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split year-based feeds at the cutoff, write both sides, and count each side.

    History and increment rows are written to ``<out>/<feed>/side=history|increment`` in one
    pass per feed; rows with a NULL year go to neither.
    """
    out_dir = out_dir or new_run_dir(spark, "split")
    frames = []
    for name in YEAR_FEEDS:
        df = read_table(spark, data_dir, name).withColumn("side", split_side())
        df.where(F.col("side") != "neither").write.partitionBy("side").parquet(f"{out_dir}/{name}")
        frames.append(df.groupBy("side").agg(
            F.count("*").alias("n_rows"), F.count_if(F.col("COUNT").isNull()).alias("n_suppressed"))
            .select(F.lit(name).alias("feed"), "*"))
    counts = union_all(frames)
    cells = grid(spark, [(f, s) for f in YEAR_FEEDS for s in SIDES], "feed string, side string")
    return cells.join(F.broadcast(counts), ["feed", "side"], "left").select(
        "feed", "side", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_suppressed", F.lit(0)).alias("n_suppressed"))


HISTORY_INCREMENT_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, s.side, count(r.side) AS n_rows, count(r.side) FILTER (WHERE r.\"COUNT\" IS NULL) "
    f"AS n_suppressed FROM (VALUES ('history'), ('increment'), ('neither')) s(side) LEFT JOIN "
    f"(SELECT \"COUNT\", CASE WHEN YEAR < 2019 THEN 'history' WHEN YEAR > 2018 THEN 'increment' ELSE 'neither' END "
    f"AS side FROM {n}) r ON r.side = s.side GROUP BY s.side"
    for n in YEAR_FEEDS
)


def late_rows(spark: SparkSession, data_dir: str, cutoff: int = CANCER_STAR.cutoff_year) -> DataFrame:
    """History-year rows that arrived after the feed's increment began, per feed and year."""
    frames = []
    for name in YEAR_FEEDS:
        df = read_table(spark, data_dir, name).where(F.col("YEAR").isNotNull()).withColumn("feed", F.lit(name))
        start = df.where(F.col("YEAR") >= cutoff).groupBy("feed").agg(F.min("LOADED_AT").alias("start"))
        late = (F.col("YEAR") < cutoff) & F.col("start").isNotNull() & (F.col("LOADED_AT") > F.col("start"))
        frames.append(df.join(F.broadcast(start), "feed", "left").groupBy("feed", "YEAR").agg(
            F.count("*").alias("n_rows"), F.count_if(late).alias("n_late")))
    return union_all(frames)


LATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, YEAR, count(*) AS n_rows, count(*) FILTER (WHERE YEAR < 2019 AND LOADED_AT > "
    f"(SELECT min(LOADED_AT) FROM {n} WHERE YEAR >= 2019)) AS n_late FROM {n} WHERE YEAR IS NOT NULL GROUP BY YEAR"
    for n in YEAR_FEEDS
)


def touched_partitions(spark: SparkSession, data_dir: str, since: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Fact partitions an increment (rows loaded at or after ``since``) must rewrite."""
    frames = []
    for name, df in read_feeds(spark, data_dir).items():
        fact = CANCER_STAR.fact_for_feed(name)
        part = F.col(fact.partition_column)
        late = (part < CANCER_STAR.cutoff_year) if fact.partition_column == "YEAR" else F.lit(False)
        rows = df.where((F.col("LOADED_AT") >= F.lit(since)) & label_filter(fact))
        frames.append(rows.groupBy(part.cast("string").alias("partition")).agg(
            F.count("*").alias("n_rows"), F.coalesce(F.max(late), F.lit(False)).alias("late"))
            .select(F.lit(fact.name).alias("relation"), "partition", "n_rows", "late"))
    return union_all(frames)


def _dimension_sources_sql() -> str:
    parts = []
    for dim in CANCER_STAR.dimensions:
        for feed, col in dim.sources:
            parts.append(f"SELECT '{dim.name}' AS dimension, \"{col}\" AS label, LOADED_AT FROM {feed}")
    return " UNION ALL ".join(parts)


def new_dimension_members(spark: SparkSession, data_dir: str, since: datetime = DEFAULT_CUTOFF_TIME) -> DataFrame:
    """Members all of whose rows were loaded at or after ``since``: new in the latest load."""
    feeds = read_feeds(spark, data_dir)
    pooled = labels_by_dimension(feeds, CANCER_STAR.dimensions, ("LOADED_AT",)).where(F.col("label").isNotNull())
    firsts = pooled.groupBy("dimension", "label").agg(F.min("LOADED_AT").alias("first_loaded_at"))
    return firsts.where(F.col("first_loaded_at") >= F.lit(since)).select(
        "dimension", "label", hash_key(F.col("label")).alias("id"), "first_loaded_at")


NEW_DIMENSION_MEMBERS_SQL = f"""
SELECT dimension, label, md5(label) AS id, min(LOADED_AT) AS first_loaded_at
FROM ({_dimension_sources_sql()}) WHERE label IS NOT NULL GROUP BY dimension, label
HAVING min(LOADED_AT) >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def legacy_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy sites carrying more than one ICD-10 code list.

    Rows are first reduced to distinct (site, code list) pairs, so each site's list holds
    its few code lists rather than its rows.
    """
    df = read_table(spark, data_dir, "legacy_incidence").where(F.col("CancerGroupSite").isNotNull())
    pairs = df.groupBy("CancerGroupSite", "ICD10Codes").agg(F.count("*").alias("n"))
    sites = pairs.groupBy("CancerGroupSite").agg(
        F.count("ICD10Codes").alias("n_code_lists"),
        F.array_sort(F.collect_list("ICD10Codes")).alias("code_lists"),
        F.sum("n").cast("bigint").alias("n_rows"))
    return sites.where(F.col("n_code_lists") >= 2)


LEGACY_CODE_CONFLICTS_SQL = """
SELECT CancerGroupSite, count(DISTINCT ICD10Codes) AS n_code_lists,
  list_sort(list(DISTINCT ICD10Codes) FILTER (WHERE ICD10Codes IS NOT NULL)) AS code_lists, count(*) AS n_rows
FROM legacy_incidence WHERE CancerGroupSite IS NOT NULL GROUP BY CancerGroupSite
HAVING count(DISTINCT ICD10Codes) >= 2
"""


def fact_filter_sql(feed: str) -> str:
    labels = CANCER_STAR.dimension_labels(feed)
    return " AND ".join(f'"{c}" IS NOT NULL' for c in labels)


def _fact_id_sql(feed: str) -> str:
    st = star_tables
    return {"incidence": st.INCIDENCE_FACT_SQL, "mortality": st.MORTALITY_FACT_SQL, "survival": st.SURVIVAL_FACT_SQL,
            "incidence_territory": st.INCIDENCE_TERRITORY_FACT_SQL}[feed]


DROPPED_FACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, (SELECT count(*) FROM {n}) AS n_rows, "
    f"(SELECT count(*) FROM {n} WHERE NOT ({fact_filter_sql(n)})) AS n_dropped, "
    f"(SELECT count(*) FROM ({_fact_id_sql(n)})) AS n_facts"
    for n in FEEDS
)

FACT_PARTITION_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{CANCER_STAR.fact_for_feed(n).name}' AS relation, "
    f"CAST(\"{CANCER_STAR.fact_for_feed(n).partition_column}\" AS VARCHAR) AS partition, count(*) AS n_rows "
    f"FROM ({_fact_id_sql(n)}) GROUP BY 2"
    for n in FEEDS
)

TOUCHED_PARTITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{CANCER_STAR.fact_for_feed(n).name}' AS relation, "
    f"CAST(\"{CANCER_STAR.fact_for_feed(n).partition_column}\" AS VARCHAR) AS partition, count(*) AS n_rows, "
    + ("coalesce(bool_or(YEAR < 2019), false)" if n != "survival" else "false")
    + f" AS late FROM {n} WHERE LOADED_AT >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND {fact_filter_sql(n)} GROUP BY 2"
    for n in FEEDS
)
