"""Workbook conversion: the written delimited files read back to the converted records."""

import os
import xml.etree.ElementTree as ET
from collections import Counter

from starmart.plans.loading import load_workbook_files
from starmart.plans.workbooks import WRITE_OPTIONS, convert_workbooks
from starmart.sources.workbooks import DATA_SHEETS


def test_converted_files_round_trip(spark, sf001, tmp_path):
    out = os.path.join(str(tmp_path), "converted")
    records = convert_workbooks(spark, sf001, out)
    keep = {d.feed: d.keep_columns for d in DATA_SHEETS}
    options = {k: v for k, v in WRITE_OPTIONS.items() if k != "compression"}
    for target in sorted({r.target for r in records.select("target").distinct().collect()}):
        feed = target[:-4] if target.endswith("_new") else target
        ddl = ", ".join(f"c{i} string" for i in range(keep[feed]))
        back = spark.read.schema(ddl).options(**options).csv(os.path.join(out, target))
        want = Counter(tuple(r.fields) for r in records.where(records.target == target).collect())
        assert Counter(tuple(r) for r in back.collect()) == want
