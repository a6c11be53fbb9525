"""Typing pipe-delimited text records with column expressions only.

A record splits on ``|``; a double-quoted field may hold ``|`` and doubled quotes.  Values
come from ``from_csv`` (JVM-side), while the field count is taken from the line with its
quoted sections blanked out, since ``from_csv`` reads empty and missing fields alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r'"(?:[^"]|"")*"'
INTEGER = r"^-?[0-9]+(\.0)?\z"
DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
CSV_OPTIONS = {"sep": "|", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of ``|``-separated fields, separators inside quoted fields not counted."""
    return F.size(F.split(F.regexp_replace(line, QUOTED, "Q"), r"\|", -1))


def unbalanced_quote(line: Column) -> Column:
    """True when a quote is left after removing well-formed quoted sections."""
    return F.regexp_replace(line, QUOTED, "Q").contains('"')


def split_fields(line: Column, n: int) -> Column:
    """Struct ``f0..f{n-1}`` of field texts; empty fields are NULL."""
    schema = ", ".join(f"f{i} string" for i in range(n))
    return F.from_csv(line, schema, CSV_OPTIONS)


def typed_value(text: Column, kind: str) -> Column:
    """The field text as ``kind`` (int, bigint, double, string); NULL when it does not fit."""
    if kind in ("int", "bigint"):
        return F.when(text.rlike(INTEGER), F.regexp_replace(text, r"\.0\z", "").try_cast(kind))
    if kind == "double":
        return F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return text


def field_problem(text: Column, kind: str, limit: int | None, name: str) -> Column:
    """Reason the field text does not fit its column, or NULL when it fits (or is empty)."""
    if kind == "string":
        if limit is None:
            return F.lit(None).cast("string")
        return F.when(F.length(text) > limit, F.lit(f"{name} longer than {limit} characters"))
    return F.when(text.isNotNull() & typed_value(text, kind).isNull(), F.lit(f"{name} is not a valid {kind}"))


def _field_texts(line: Column, n: int) -> list[Column]:
    fields = split_fields(line, n)
    return [fields.getField(f"f{i}") for i in range(n)]


def parse_record(line: Column, columns: Sequence[tuple[str, str, int | None]]) -> tuple[list[Column], Column]:
    """Typed columns and the first reason a record is invalid (NULL for a valid record).

    ``columns`` are ``(name, type, max length)`` in field order.
    """
    n = len(columns)
    fields = list(zip(_field_texts(line, n), columns))
    values = [typed_value(t, kind).alias(name) for t, (name, kind, _) in fields]
    count = field_count(line)
    reason = (F.when(unbalanced_quote(line), F.lit("unbalanced quote"))
              .when(count != n, F.format_string(f"%d fields, expected {n}", count))
              .otherwise(F.coalesce(*[field_problem(t, kind, limit, name) for t, (name, kind, limit) in fields])))
    return values, reason


def record_failures(line: Column, columns: Sequence[tuple[str, str, int | None]]) -> tuple[Column, Column]:
    """Whether a record's types fail (its field count or a number), and whether a label is too long.

    Labels are measured only in records with the right number of fields.
    """
    n = len(columns)
    malformed = unbalanced_quote(line) | (field_count(line) != n)
    numbers, labels = [], []
    for text, (name, kind, limit) in zip(_field_texts(line, n), columns):
        (labels if kind == "string" else numbers).append(field_problem(text, kind, limit, name).isNotNull())
    return malformed | reduce(or_, numbers, F.lit(False)), ~malformed & reduce(or_, labels, F.lit(False))
