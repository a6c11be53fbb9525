"""Loading and refreshing a star kept in a storage folder, from a process that ends afterwards.

Run it from a scheduler with the folder of new feed rows and the star's folder::

    python -m starmart.streaming.process /data/feeds /shared/star --start 2024-06-01T00:00:00+00:00
"""

from __future__ import annotations

import argparse
import os
import subprocess
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.operators.merge import open_star
from starmart.sources.feeds import read_feeds
from starmart.streaming.raw import RawFeeds
from starmart.streaming.refresh import StarRefresher

#: Settings that belong to one application or lock its catalog, so that another can't take them over.
OWN_SETTINGS = ("spark.app.", "spark.driver.host", "spark.driver.port", "spark.driver.bindAddress", "spark.executor.id",
                "spark.submit.", "spark.repl.", "spark.ui.", "spark.sql.catalogImplementation")


def load_and_refresh(spark: SparkSession, feeds_dir: str, root: str, start: datetime | None = None,
                     before: datetime | None = None) -> dict[str, int]:
    """Append the feed rows loaded in ``[start, before)`` and refresh; returns the rows consumed per feed."""
    store = open_star(spark, root)
    raw = RawFeeds(store)
    for name, rows in read_feeds(spark, feeds_dir).items():
        raw.append_window(name, rows, start, before)
    return StarRefresher(store, raw).run()


@contextmanager
def executors_lent(spark: SparkSession) -> Iterator[None]:
    """While this lasts, the session holds no executors, so that another application can have their cores.

    An application keeps its executors while it waits, and on a cluster without spare cores the other one would never
    start.  With dynamic allocation Spark gives idle executors back by itself; a local session has none to give.
    """
    context = spark.sparkContext
    cluster, nowhere = context._jsc.sc(), context._jvm.PythonUtils.toScalaMap({})
    dynamic = context.getConf().get("spark.dynamicAllocation.enabled", "false") == "true"
    held = None if dynamic or context.master.startswith("local[") or context.master == "local" else cluster.getExecutorIds()
    if held is None or held.isEmpty():
        yield
        return
    cluster.requestTotalExecutors(0, 0, nowhere)
    cluster.killExecutors(held)
    try:
        yield
    finally:
        cluster.requestTotalExecutors(held.size(), 0, nowhere)


def load_in_own_process(spark: SparkSession, feeds_dir: str, root: str, before: datetime) -> None:
    """``load_and_refresh`` in a new process with a session like this one; fails if that process does.

    This session's executors are given back to the cluster meanwhile.
    """
    settings = [f"{k}={v}" for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(OWN_SETTINGS)]
    library = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    env["PYTHONPATH"] = os.pathsep.join(filter(None, [library, env.get("PYTHONPATH")]))
    command = [sys.executable, "-m", "starmart.streaming.process", feeds_dir, root, "--before", before.isoformat()]
    with executors_lent(spark):
        done = subprocess.run([*command, *[a for s in settings for a in ("--conf", s)]], env=env, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"the loading process failed: {done.stderr[-4000:]}")


def main() -> None:
    parser = argparse.ArgumentParser(description="Load feed rows into a stored star and refresh it.")
    parser.add_argument("feeds", help="folder with one Parquet table per feed")
    parser.add_argument("star", help="storage folder of the star, shared by the cluster")
    parser.add_argument("--start", type=datetime.fromisoformat, help="load only rows loaded at or after this time")
    parser.add_argument("--before", type=datetime.fromisoformat, help="load only rows loaded before this time")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("starmart-refresh").config("spark.ui.enabled", "false")
    for setting in args.conf:
        builder = builder.config(*setting.split("=", 1))
    spark = builder.getOrCreate()
    for feed, rows in load_and_refresh(spark, args.feeds, args.star, args.start, args.before).items():
        print(f"{feed}: {rows} rows")
    spark.stop()


if __name__ == "__main__":
    main()
