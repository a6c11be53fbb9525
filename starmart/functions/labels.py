"""Label and header text functions, all JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "\u2013"
# Every Unicode white-space character: ASCII controls and space, NEL, no-break space,
# ogham space, the U+2000 block of spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic space.
WHITE_SPACE_RUN = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
                   r"\x{205F}\x{3000}]+")


def fold_label(label: Column) -> Column:
    """Folded form used to spot label variants.

    En dash becomes ``-``, every white-space character (no-break space included) becomes a
    space, runs of spaces collapse, both ends are trimmed and the result is lower-cased.
    """
    dashed = F.translate(label, EN_DASH, "-")
    spaced = F.regexp_replace(dashed, r"(?U)[\s   ]+", " ")
    return F.lower(F.trim(spaced))


# A run of characters other than Unicode letters, numbers and underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def normalize_header(name: Column) -> Column:
    """Column name from a header cell written for people.

    Runs of characters other than Unicode letters, digits and underscore become ``_``,
    repeated ``_`` collapse, one leading and one trailing ``_`` go, and the rest is
    upper-cased: ``Cancer group/site`` gives ``CANCER_GROUP_SITE``.
    """
    underscored = F.regexp_replace(name, NON_WORD_RUN, "_")
    collapsed = F.regexp_replace(underscored, r"__+", "_")
    trimmed = F.regexp_replace(collapsed, r"^_|_$", "")
    return F.upper(trimmed)
