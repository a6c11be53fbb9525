"""Report workbooks: which sheet of which book holds a feed, and how its rows are laid out.

A decoded workbook is a DataFrame of ``(workbook, sheet, row_idx, cells)``, one row per sheet
row; blank rows are present with an empty list, so row numbers count them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataSheet:
    """Where a feed sits in its report book and how to cut it out."""

    book: str
    sheet: str
    feed: str
    preamble_rows: int
    footer_rows: int
    keep_columns: int
    sentinel: str
    integer_positions: tuple[int, ...]  # 1-based kept columns holding whole numbers
    year_position: int | None


# The data sheet of each report book: 5 preamble rows, the header, data, then footnotes.
DATA_SHEETS = (
    DataSheet("1a", "Table S1a.1", "incidence", 5, 20, 6, ". .", (3, 6), 3),
    DataSheet("2a", "Table S2a.1", "mortality", 5, 18, 6, ". .", (3, 6), 3),
    DataSheet("3a", "Table S3a.2", "survival", 5, 10, 9, "n.p.", (5,), None),
    DataSheet("7", "Table S7.1", "incidence_territory", 5, 17, 6, ". .", (3, 6), 3),
)


def book_code(workbook: Column) -> Column:
    """The code after ``book-`` in the workbook's file name (``1a``, ``2a``, ``3a``, ``7``)."""
    return F.regexp_extract(F.substring_index(workbook, "/", -1), r"book-([^-./]+)", 1)


def sheet_layouts(spark):
    """The data-sheet table as a small DataFrame, one row per book."""
    rows = [(d.book, d.sheet, d.feed, d.preamble_rows, d.footer_rows, d.keep_columns, d.sentinel,
             list(d.integer_positions), d.year_position) for d in DATA_SHEETS]
    return spark.createDataFrame(rows, "book string, sheet string, feed string, preamble_rows int, "
                                       "footer_rows int, keep_columns int, sentinel string, "
                                       "integer_positions array<int>, year_position int")
