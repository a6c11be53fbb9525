"""Queries over decoded report workbooks: inventory, header names and conversion to feeds.

Sheets are cut by row number: a sheet's last row number comes from a grouped aggregate
(one row per sheet) joined back, so no task has to hold a whole sheet.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.labels import normalize_header
from starmart.model import CANCER_STAR
from starmart.plans.incremental import relation_counts
from starmart.session import new_run_dir
from starmart.sources.catalog import StarStore
from starmart.sources.feeds import read_table
from starmart.sources.workbooks import DATA_SHEETS, book_code, sheet_layouts
from starmart.streaming.raw import RawFeeds
from starmart.streaming.refresh import StarRefresher

WRITE_OPTIONS = {"sep": "|", "header": "true", "compression": "gzip", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook with its size and whether it is the book's data sheet."""
    cells = read_table(spark, data_dir, "sheet_cells")
    sheets = cells.groupBy("workbook", "sheet").agg(
        F.count("*").alias("n_rows"), F.max("row_idx").alias("max_row_idx"),
        F.max(F.size("cells")).alias("max_cells"))
    layouts = sheet_layouts(spark).select("book", F.col("sheet").alias("data_sheet"))
    out = sheets.withColumn("book", book_code(F.col("workbook"))).join(F.broadcast(layouts), "book", "left")
    return out.select("workbook", "sheet", "book", "n_rows", "max_row_idx", "max_cells",
                      F.coalesce(F.col("sheet") == F.col("data_sheet"), F.lit(False)).alias("is_data_sheet"))


WORKBOOK_INVENTORY_SQL = """
SELECT workbook, sheet, regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1) AS book,
  count(*) AS n_rows, max(row_idx) AS max_row_idx, max(len(cells)) AS max_cells,
  coalesce(sheet = CASE regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1)
    WHEN '1a' THEN 'Table S1a.1' WHEN '2a' THEN 'Table S2a.1' WHEN '3a' THEN 'Table S3a.2'
    WHEN '7' THEN 'Table S7.1' END, false) AS is_data_sheet
FROM sheet_cells GROUP BY workbook, sheet
"""


def data_sheet_rows(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Rows of each workbook's data sheet, with the sheet's layout columns attached."""
    layouts = sheet_layouts(spark)
    tagged = cells.withColumn("book", book_code(F.col("workbook")))
    return tagged.join(F.broadcast(layouts), ["book", "sheet"], "inner")


def header_names(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Raw and normalized header names of each data sheet (its first row after the preamble)."""
    rows = data_sheet_rows(spark, cells).where(F.col("row_idx") == F.col("preamble_rows") + 1)
    cols = rows.select("workbook", "sheet", F.posexplode_outer("cells").alias("pos", "raw_name")).where(
        F.col("pos").isNotNull())
    named = cols.select("workbook", "sheet", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                        normalize_header(F.col("raw_name")).alias("column_name"))
    same = Window.partitionBy("workbook", "sheet", "column_name")
    return named.withColumn("collides", F.col("column_name").isNotNull() & (F.count("*").over(same) > 1))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header cells of every data sheet with their column names and collisions."""
    return header_names(spark, read_table(spark, data_dir, "sheet_cells"))


NORMALIZE_HEADERS_SQL = r"""
WITH h AS (
  SELECT workbook, sheet, cells FROM sheet_cells
  WHERE row_idx = 6 AND (
    (sheet = 'Table S1a.1' AND regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1) = '1a') OR
    (sheet = 'Table S2a.1' AND regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1) = '2a') OR
    (sheet = 'Table S3a.2' AND regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1) = '3a') OR
    (sheet = 'Table S7.1' AND regexp_extract(regexp_extract(workbook, '[^/]*$'), 'book-([^-./]+)', 1) = '7'))),
e AS (
  SELECT workbook, sheet, CAST(generate_subscripts(cells, 1) AS INT) AS position, unnest(cells) AS raw_name FROM h),
n AS (
  SELECT workbook, sheet, position, raw_name,
    upper(regexp_replace(regexp_replace(regexp_replace(raw_name, '[^\pL\pN_]+', '_', 'g'), '__+', '_', 'g'),
      '^_|_$', '', 'g')) AS column_name
  FROM e)
SELECT workbook, sheet, position, raw_name, column_name,
  column_name IS NOT NULL AND count(*) OVER (PARTITION BY workbook, sheet, column_name) > 1 AS collides
FROM n
"""


class HeaderCollision(ValueError):
    """Two header cells of a data sheet normalize to the same column name."""


def converted_records(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Cleaned feed records of every data sheet: ``(target, workbook, row_idx, fields)``.

    Preamble and footer rows are dropped by row number, the kept cells are sliced and
    padded, cells equal to the sentinel become NULL, whole numbers lose a ``.0`` and rows
    are routed to the history or ``_new`` target by year.
    """
    rows = data_sheet_rows(spark, cells)
    last = rows.groupBy("workbook", "sheet").agg(F.max("row_idx").alias("last_row"))
    body = rows.join(last, ["workbook", "sheet"]).where(
        (F.col("row_idx") > F.col("preamble_rows") + 1) & (F.col("row_idx") <= F.col("last_row") - F.col("footer_rows")))
    idx = F.sequence(F.lit(1), F.col("keep_columns"))

    def clean(i):
        cell = F.try_element_at(F.col("cells"), i)
        cell = F.when(cell == F.col("sentinel"), F.lit(None)).otherwise(cell)
        whole = F.regexp_replace(cell, r"^(-?[0-9]+)\.0$", "$1")
        return F.when(F.array_contains(F.col("integer_positions"), i), whole).otherwise(cell)

    fields = F.transform(idx, clean)
    with_fields = body.select("workbook", "row_idx", "feed", "year_position", fields.alias("fields"))
    year_text = F.try_element_at(F.col("fields"), F.col("year_position"))
    year = F.when(year_text.rlike(r"^-?[0-9]+$"), year_text.try_cast("int"))
    target = (F.when(F.col("year_position").isNull(), F.col("feed"))
              .when(year < 2019, F.col("feed"))
              .when(year > 2018, F.concat(F.col("feed"), F.lit("_new"))))
    return with_fields.select(target.alias("target"), "workbook", "row_idx", "fields").where(
        F.col("target").isNotNull())


def feed_headers(spark: SparkSession, cells: DataFrame) -> dict[str, list[str]]:
    """Normalized kept header names per feed; raises on collisions or disagreeing layouts.

    Only header rows reach the driver: at most one small list per workbook.
    """
    names = header_names(spark, cells)
    keep = {d.sheet: d.keep_columns for d in DATA_SHEETS}
    feed = {d.sheet: d.feed for d in DATA_SHEETS}
    per_sheet = names.groupBy("workbook", "sheet").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
    headers: dict[str, list[str]] = {}
    for row in per_sheet.collect():
        kept = [c.column_name for c in row.cols if c.position <= keep[row.sheet]]
        if len(set(kept)) != len(kept) or None in kept:
            raise HeaderCollision(f"{row.workbook} {row.sheet}: header names collide or are missing: {kept}")
        previous = headers.setdefault(feed[row.sheet], kept)
        if previous != kept:
            raise HeaderCollision(f"{row.workbook}: header {kept} differs from {previous}")
    return headers


def write_delimited(records: DataFrame, headers: dict[str, list[str]], out_dir: str) -> None:
    """Write each target as gzipped pipe-delimited text with one header line per file."""
    for target in sorted({t for f in headers for t in (f, f + "_new")}):
        feed = target[:-4] if target.endswith("_new") else target
        names = headers[feed]
        rows = records.where(F.col("target") == target).select(
            *[F.col("fields").getItem(i).alias(n) for i, n in enumerate(names)])
        rows.write.options(**WRITE_OPTIONS).mode("overwrite").csv(f"{out_dir}/{target}")


def convert_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned feed records of every workbook's data sheet, also written as delimited files."""
    cells = read_table(spark, data_dir, "sheet_cells")
    out_dir = out_dir or new_run_dir(spark, "converted")
    headers = feed_headers(spark, cells)
    records = converted_records(spark, cells)
    staged = f"{out_dir}/_records"
    records.write.parquet(staged)
    records = spark.read.parquet(staged)
    write_delimited(records, headers, out_dir)
    return records


CONVERT_WORKBOOKS_SQL = r"""
WITH layout(book, sheet, feed, footer_rows, keep_columns, sentinel, year_position) AS (
  VALUES ('1a', 'Table S1a.1', 'incidence', 20, 6, '. .', 3), ('2a', 'Table S2a.1', 'mortality', 18, 6, '. .', 3),
         ('3a', 'Table S3a.2', 'survival', 10, 9, 'n.p.', NULL), ('7', 'Table S7.1', 'incidence_territory', 17, 6, '. .', 3)),
r AS (
  SELECT c.workbook, c.sheet, c.row_idx, c.cells, l.*,
    max(c.row_idx) OVER (PARTITION BY c.workbook, c.sheet) AS last_row
  FROM sheet_cells c JOIN layout l
    ON l.sheet = c.sheet AND l.book = regexp_extract(regexp_extract(c.workbook, '[^/]*$'), 'book-([^-./]+)', 1)),
f AS (
  SELECT workbook, row_idx, feed, year_position,
    list_transform(range(1, keep_columns + 1), lambda i:
      CASE WHEN (year_position IS NOT NULL AND i IN (3, 6)) OR (year_position IS NULL AND i = 5)
           THEN regexp_replace(CASE WHEN cells[i] = sentinel THEN NULL ELSE cells[i] END, '^(-?[0-9]+)\.0$', '\1')
           ELSE CASE WHEN cells[i] = sentinel THEN NULL ELSE cells[i] END END) AS fields
  FROM r WHERE row_idx > 6 AND row_idx <= last_row - footer_rows),
y AS (
  SELECT *, CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS INT) END AS year FROM f)
SELECT CASE WHEN year_position IS NULL THEN feed WHEN year < 2019 THEN feed WHEN year > 2018 THEN feed || '_new' END
  AS target, workbook, row_idx, fields
FROM y WHERE year_position IS NULL OR year IS NOT NULL
"""


def read_delimited(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Typed scan of converted files: header line skipped, fields bound by position, and any
    value that does not fit its type fails the load."""
    options = dict(WRITE_OPTIONS, mode="FAILFAST", enforceSchema="true")
    options.pop("compression")
    return spark.read.schema(ddl).options(**options).csv(folder)


def workbooks_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workbooks to dashboard views: convert, load history, refresh, load the increment,
    refresh again; returns the row count of every stored table and view."""
    store = StarStore.fresh(spark, "workbooks")
    converted = store.path("converted")
    convert_workbooks(spark, data_dir, converted)
    raw = RawFeeds(store)
    loads = ((1, "", datetime(2024, 1, 15, tzinfo=timezone.utc)), (2, "_new", datetime(2024, 9, 7, tzinfo=timezone.utc)))
    for run, suffix, loaded_at in loads:
        for feed in CANCER_STAR.feeds:
            folder = f"{converted}/{feed.name}{suffix}"
            try:
                rows = read_delimited(spark, folder, feed.ddl)
            except Exception as err:
                if "PATH_NOT_FOUND" in str(err):
                    continue
                raise
            raw.append(feed.name, rows.withColumn("SOURCE_FILE", F.regexp_extract(
                F.input_file_name(), r"([^/]+/[^/]+)$", 1)).withColumn("LOADED_AT", F.lit(loaded_at)))
        StarRefresher(store, raw).run(run)
    return relation_counts(store)
