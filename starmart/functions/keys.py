"""Deterministic surrogate keys.

Dimension ids are the MD5 of the label, so a label maps to the same id in every batch and
no lookup join is needed to resolve it.  Fact ids hash the dimension ids, grain columns and
measures, joined with the row's data-type id as the separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for NULL inside a hashed row, so that (1, NULL) and (NULL, 1) differ.
NULL_MARK = "<null>"
# Doubles are hashed as fixed-point text with this many decimals.
DOUBLE_SCALE = 6


def hash_key(label: Column) -> Column:
    """Lower-case hex MD5 of the label's UTF-8 bytes; NULL stays NULL."""
    return F.md5(label)


def packed_key(key: Column) -> Column:
    """A key as bytes, an MD5 in half the space; ``unpacked_key`` gives any text back unchanged."""
    digest = F.unhex(key)
    other = F.concat(F.lit(bytes(17)), key.cast("binary"))  # longer than any digest
    return F.when((F.length(digest) == 16) & (F.lower(F.hex(digest)) == key), digest).otherwise(other)


def unpacked_key(packed: Column) -> Column:
    return F.when(F.length(packed) == 16, F.lower(F.hex(packed))).otherwise(F.substring(packed, 18, 2**31 - 1).cast("string"))


def value_text(value: Column, kind: str = "int", scale: int = DOUBLE_SCALE) -> Column:
    """Text of a value as it enters a row hash: integers plain, doubles fixed-point."""
    if kind == "double":
        return value.cast(f"decimal({12 + scale},{scale})").cast("string")
    return value.cast("string")


def row_hash_key(separator: Column, texts: Sequence[Column], nulls: str = "mark") -> Column:
    """MD5 of ``texts`` joined by ``separator`` (itself a column).

    ``nulls='mark'`` hashes NULL as ``<null>`` so every row gets an id; ``nulls='propagate'``
    gives a NULL id when any value is NULL.
    """
    if nulls == "mark":
        parts = [F.coalesce(t, F.lit(NULL_MARK)) for t in texts]
        return F.md5(F.call_function("concat_ws", separator, *parts))
    if nulls == "propagate":
        any_null = F.lit(False)
        for t in texts:
            any_null = any_null | t.isNull()
        return F.when(~any_null, F.md5(F.call_function("concat_ws", separator, *texts)))
    raise ValueError(f"nulls must be 'mark' or 'propagate', not {nulls!r}")
