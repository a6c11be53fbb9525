"""Queries over the refreshed star and its dashboard views.

``publish_dashboard_views``, ``preview_relations`` and ``check_constraints`` refresh a new
store from all feed rows and then read the stored tables, exactly as a dashboard would.
The ratio and ranking queries compute view rows straight from the feeds, which equals the
published views because every fact id of a batch finds its dimension rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.keys import packed_key
from starmart.model import CANCER_STAR, STORED_RELATIONS
from starmart.operators.merge import AUDIT_COLUMN, publish_views
from starmart.operators.star import fact_columns, union_all, view_rows_from_feed
from starmart.plans import star_tables
from starmart.plans.star_tables import build_star
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_feeds, read_table

VIEW_KEY = ["DATA_TYPE_NAME", "CANCER_GROUP_SITE_NAME", "AGE_GROUP_YEARS", "SEX_TYPE", "YEAR"]
HEADLINE_SITE = "All cancers combined"


def mortality_incidence_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths over cases for every pair of mortality and incidence view rows of one cell."""
    feeds = read_feeds(spark, data_dir, names=("incidence", "mortality"))
    m = view_rows_from_feed(feeds["mortality"], CANCER_STAR.view("MORTALITY_VIEW")).withColumnRenamed(
        "COUNT", "COUNT_MORTALITY")
    i = view_rows_from_feed(feeds["incidence"], CANCER_STAR.view("INCIDENCE_VIEW")).withColumnRenamed(
        "COUNT", "COUNT_INCIDENCE")
    ratio = F.when(F.col("COUNT_INCIDENCE") != 0, F.col("COUNT_MORTALITY").cast("double") / F.col("COUNT_INCIDENCE"))
    return m.join(i, VIEW_KEY, "inner").select(*VIEW_KEY, "COUNT_MORTALITY", "COUNT_INCIDENCE", ratio.alias("ratio"))


MORTALITY_INCIDENCE_RATIO_SQL = f"""
WITH m AS ({star_tables.MORTALITY_VIEW_SQL}), i AS ({star_tables.INCIDENCE_VIEW_SQL})
SELECT m.DATA_TYPE_NAME, m.CANCER_GROUP_SITE_NAME, m.AGE_GROUP_YEARS, m.SEX_TYPE, m.YEAR,
  m."COUNT" AS COUNT_MORTALITY, i."COUNT" AS COUNT_INCIDENCE,
  CASE WHEN i."COUNT" <> 0 THEN CAST(m."COUNT" AS DOUBLE) / i."COUNT" END AS ratio
FROM m JOIN i ON m.DATA_TYPE_NAME = i.DATA_TYPE_NAME AND m.CANCER_GROUP_SITE_NAME = i.CANCER_GROUP_SITE_NAME
  AND m.AGE_GROUP_YEARS = i.AGE_GROUP_YEARS AND m.SEX_TYPE = i.SEX_TYPE AND m.YEAR = i.YEAR
"""


def site_rank_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` sites by cases per year, for all persons and ages.

    The rank filter lets Spark insert a per-partition top-k before the shuffle, so each
    year's final task sees at most ``top`` rows per upstream partition.
    """
    rows = view_rows_from_feed(read_table(spark, data_dir, "incidence"), CANCER_STAR.view("INCIDENCE_VIEW"))
    kept = rows.where((F.col("DATA_TYPE_NAME") == "Actual") & (F.col("SEX_TYPE") == "Persons")
                      & (F.col("AGE_GROUP_YEARS") == "All ages") & F.col("YEAR").isNotNull()
                      & F.col("COUNT").isNotNull() & (F.col("CANCER_GROUP_SITE_NAME") != HEADLINE_SITE))
    best = kept.groupBy("YEAR", "CANCER_GROUP_SITE_NAME").agg(F.max("COUNT").alias("COUNT"))
    order = Window.partitionBy("YEAR").orderBy(F.col("COUNT").desc(), F.col("CANCER_GROUP_SITE_NAME").asc())
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("YEAR", "rank", "CANCER_GROUP_SITE_NAME", "COUNT"))


SITE_RANK_BY_YEAR_SQL = """
WITH b AS (SELECT YEAR, CANCER_GROUP_SITE AS CANCER_GROUP_SITE_NAME, max("COUNT") AS "COUNT" FROM incidence
           WHERE DATA_TYPE = 'Actual' AND SEX = 'Persons' AND AGE_GROUP_YEARS = 'All ages' AND YEAR IS NOT NULL
             AND "COUNT" IS NOT NULL AND CANCER_GROUP_SITE <> 'All cancers combined' GROUP BY ALL),
r AS (SELECT YEAR, CAST(row_number() OVER (PARTITION BY YEAR ORDER BY "COUNT" DESC, CANCER_GROUP_SITE_NAME ASC)
             AS INT) AS rank, CANCER_GROUP_SITE_NAME, "COUNT" FROM b)
SELECT * FROM r WHERE rank <= 10
"""


def _counted(store: StarStore, names) -> DataFrame:
    return union_all([store.table(n).agg(F.count("*").alias("n_rows")).select(F.lit(n).alias("view_name"), "n_rows")
                      for n in names])


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star, publish the four views (twice, to show it is repeatable) and count them."""
    store = build_star(spark, data_dir, "dashboards", publish=False)
    first = publish_views(store)
    again = publish_views(store)
    assert first == again == [v.name for v in CANCER_STAR.views]
    store.drop_view("RETIRED_VIEW")
    return _counted(store, again)


PUBLISH_DASHBOARD_VIEWS_SQL = f"""
SELECT 'INCIDENCE_VIEW' AS view_name, (SELECT count(*) FROM ({star_tables.INCIDENCE_VIEW_SQL})) AS n_rows
UNION ALL SELECT 'MORTALITY_VIEW', (SELECT count(*) FROM ({star_tables.MORTALITY_VIEW_SQL}))
UNION ALL SELECT 'SURVIVAL_VIEW', (SELECT count(*) FROM ({star_tables.SURVIVAL_VIEW_SQL}))
UNION ALL SELECT 'INC_TERRITORY_VIEW', (SELECT count(*) FROM ({star_tables.TERRITORY_VIEW_SQL}))
"""


def _id_column(relation: str) -> str:
    names = {d.name: d.id_column for d in CANCER_STAR.dimensions}
    names.update({f.name: f.id_column for f in CANCER_STAR.facts})
    return names[relation]


def preview_relations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest ids of each stored table; a top-k per table, not a full sort."""
    store = build_star(spark, data_dir, "preview")
    frames = []
    for rel in STORED_RELATIONS:
        idc = _id_column(rel)
        head = store.table(rel).select(F.col(idc).alias("id")).orderBy("id").limit(n)
        frames.append(head.select(F.lit(rel).alias("relation"),
                                  F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"), "id"))
    return union_all(frames)


def _star_ctes() -> str:
    st = star_tables
    parts = {
        "DATA_TYPE": st.DATA_TYPE_DIMENSION_SQL, "CANCER_GROUP": st.CANCER_GROUP_DIMENSION_SQL,
        "SEX": st.SEX_DIMENSION_SQL, "AGE_GROUP": st.AGE_GROUP_DIMENSION_SQL,
        "STATE_TERRITORY": st.STATE_TERRITORY_DIMENSION_SQL, "INCIDENCE": st.INCIDENCE_FACT_SQL,
        "MORTALITY": st.MORTALITY_FACT_SQL, "SURVIVAL": st.SURVIVAL_FACT_SQL,
        "INCIDENCE_TERRITORY": st.INCIDENCE_TERRITORY_FACT_SQL,
    }
    return "WITH " + ", ".join(f"s_{k} AS ({v})" for k, v in parts.items())


PREVIEW_RELATIONS_SQL = _star_ctes() + " " + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{rel}' AS relation, CAST(row_number() OVER (ORDER BY {_id_column(rel)}) AS INT) AS rank, "
    f"{_id_column(rel)} AS id FROM s_{rel}) WHERE rank <= 5"
    for rel in STORED_RELATIONS
)


def _rows(relation: str, one_row: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate with a column per rule into (relation, rule, v) rows."""
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(relation).alias("relation"), F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("v"))
        for r in rules])))


def _extra_per_key(t: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per non-NULL key, as a one-row frame (column ``n``)."""
    return (t.where(F.col(key).isNotNull()).groupBy(packed_key(F.col(key)).alias(key)).agg(F.count("*").alias("k"))
            .agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("n")))


def constraint_rules(store: StarStore) -> list[DataFrame]:
    """(relation, rule, v) frames covering every rule of the stored star.

    Per table, one aggregate counts NULL ids, NULL labels and orphan references (the fact
    joined to each dimension's distinct ids, so duplicate dimension rows cannot multiply
    it), and one grouping per key counts duplicates.
    """
    out = []
    dim_names = {d.name for d in CANCER_STAR.dimensions}
    for rel in STORED_RELATIONS:
        t = store.table(rel)
        idc = _id_column(rel)
        if rel in dim_names:
            dim = CANCER_STAR.dimension(rel)
            label = dim.label_column
            flat = t.agg(F.count_if(F.col(idc).isNull()).alias("pk_not_null"),
                         F.count_if(F.col(label).isNull()).alias("label_not_null"))
            out.append(_rows(rel, flat, ["pk_not_null", "label_not_null"]))
            pairs = t.where(F.col(label).isNotNull()).select(label, idc).distinct()
            out.append(_rows(rel, _extra_per_key(pairs, label).withColumnRenamed("n", "label_unique"),
                             ["label_unique"]))
        else:
            fact = CANCER_STAR.fact(rel)
            checked, rules = t, []
            for part in (fact.separator, *fact.parts):
                if part.dimension is None:
                    continue
                dim = CANCER_STAR.dimension(part.dimension)
                ids = store.table(dim.name).select(F.col(dim.id_column), F.lit(True).alias(f"has_{dim.id_column}"))
                checked = checked.join(ids.distinct(), dim.id_column, "left")
                rules.append(dim.id_column)
            flat = checked.agg(F.count_if(F.col(idc).isNull()).alias("pk_not_null"),
                               *[F.count_if(F.col(f"has_{c}").isNull()).alias(f"fk_{c}") for c in rules])
            out.append(_rows(rel, flat, ["pk_not_null", *[f"fk_{c}" for c in rules]]))
        out.append(_rows(rel, _extra_per_key(t, idc).withColumnRenamed("n", "pk_unique"), ["pk_unique"]))
    return out


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of key, uniqueness, not-null and reference rules on the refreshed star."""
    store = build_star(spark, data_dir, "constraints")
    return union_all(constraint_rules(store)).withColumnRenamed("v", "violations")


def _constraints_sql() -> str:
    sel = []
    for rel in STORED_RELATIONS:
        idc = _id_column(rel)
        sel.append(f"SELECT '{rel}' AS relation, 'pk_unique' AS rule, count({idc}) - count(DISTINCT {idc}) AS violations "
                   f"FROM s_{rel}")
        sel.append(f"SELECT '{rel}', 'pk_not_null', count(*) FILTER (WHERE {idc} IS NULL) FROM s_{rel}")
    for dim in CANCER_STAR.dimensions:
        lab = dim.label_column
        sel.append(f"SELECT '{dim.name}', 'label_not_null', count(*) FILTER (WHERE {lab} IS NULL) FROM s_{dim.name}")
        sel.append(f"SELECT '{dim.name}', 'label_unique', count(DISTINCT ({lab}, {dim.id_column})) - "
                   f"count(DISTINCT {lab}) FROM s_{dim.name} WHERE {lab} IS NOT NULL")
    for fact in CANCER_STAR.facts:
        for part in (fact.separator, *fact.parts):
            if part.dimension:
                dim = CANCER_STAR.dimension(part.dimension)
                sel.append(f"SELECT '{fact.name}', 'fk_{dim.id_column}', count(*) FROM s_{fact.name} f "
                           f"WHERE f.{dim.id_column} NOT IN (SELECT {dim.id_column} FROM s_{dim.name})")
    return _star_ctes() + " " + " UNION ALL ".join(sel)


CHECK_CONSTRAINTS_SQL = _constraints_sql()


def target_schema(relation: str, feed_schemas: dict[str, StructType]) -> StructType:
    """Columns of a stored relation in declared order, typed from its feed."""
    if relation in {d.name for d in CANCER_STAR.dimensions}:
        dim = CANCER_STAR.dimension(relation)
        return StructType([StructField(dim.id_column, StringType()), StructField(dim.label_column, StringType())])
    fact = CANCER_STAR.fact(relation)
    types = {f.name: f.dataType for f in feed_schemas[fact.feed].fields}
    return StructType([StructField(c, types.get(c, StringType())) for c in fact_columns(fact)])


def ensure_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every missing star table empty (source columns plus the audit column) and
    report each table's columns in declared order; only the feeds' schemas are read."""
    store = StarStore.fresh(spark, "targets")
    schemas = {n: df.schema for n, df in read_feeds(spark, data_dir).items()}
    rows = []
    for rel in STORED_RELATIONS:
        schema = target_schema(rel, schemas)
        part = CANCER_STAR.fact(rel).partition_column if rel in {f.name for f in CANCER_STAR.facts} else None
        store.ensure_target(rel, schema, part)
        stored = {f.name: f.dataType.simpleString() for f in store.table(rel).schema.fields}
        declared = [f.name for f in schema.fields] + [AUDIT_COLUMN]
        rows += [(rel, i + 1, c, stored[c]) for i, c in enumerate(declared)]
    return spark.createDataFrame(rows, "relation string, position int, column_name string, data_type string")
