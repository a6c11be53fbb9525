"""Dashboards in which differently spelled labels are one member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CANCER_STAR
from starmart.operators.harmonize import keep_member_names, with_member_names
from starmart.operators.merge import open_star, refresh_star
from starmart.plans.incremental import DASHBOARD_COLUMNS, dashboard_rows
from starmart.session import new_run_dir
from starmart.sources.feeds import read_feeds


def harmonized_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the dashboard views of a star whose members each have one name; the raw feeds stay as they are."""
    feeds = read_feeds(spark, data_dir)
    store = open_star(spark, new_run_dir(spark, "harmonized"))
    names = keep_member_names(store, feeds)
    refresh_star(store, {feed: with_member_names(feed, rows, names) for feed, rows in feeds.items()})
    return dashboard_rows(store)


_LABELS = " UNION ALL ".join(
    f"SELECT '{d.name}' AS dimension, {column} AS label FROM {feed}" for d in CANCER_STAR.dimensions for feed, column in d.sources)


def _view_sql(view) -> str:
    """Distinct records of a view's feed, each label replaced by its member's name."""
    fact = CANCER_STAR.fact(view.fact)
    label = {p.dimension: p.column for p in (fact.separator, *fact.parts) if p.dimension}
    value = {c.column: f"n_{c.dimension}.name" if c.dimension else f'r."{c.column}"' for c in view.columns}
    columns = ", ".join(f'CAST({value.get(c, "NULL")} AS {kind}) AS "{c}"' for c, kind in DASHBOARD_COLUMNS.items())
    joins = " ".join(f"JOIN names n_{d} ON n_{d}.dimension = '{d}' AND n_{d}.label = r.{column}" for d, column in label.items())
    return f"SELECT DISTINCT '{view.name}' AS view, {columns} FROM {fact.feed} r {joins}"


HARMONIZED_DASHBOARDS_SQL = rf"""
WITH counted AS (
  SELECT dimension, label, count(*) AS n, lower(trim(regexp_replace(replace(label, chr(8211), '-'),
    '[\t\n\x{{0B}}\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')))
    AS folded
  FROM ({_LABELS}) WHERE label IS NOT NULL GROUP BY dimension, label),
names AS (SELECT dimension, label, first_value(label) OVER (PARTITION BY dimension, folded ORDER BY n DESC, label) AS name FROM counted)
{" UNION ALL ".join(_view_sql(v) for v in CANCER_STAR.views)}
"""
