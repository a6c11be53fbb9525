"""Declarative description of a star: feeds, dimensions, facts and dashboard views.

The classes are generic; ``CANCER_STAR`` at the bottom is the preset for the cancer
statistics feeds (incidence, mortality, survival and incidence by region).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """A raw feed: an append-only bag of typed, nullable rows.

    ``columns`` are the feed's own columns in file order as ``(name, spark type)``;
    the loader adds ``SOURCE_FILE`` and ``LOADED_AT``.  ``lengths`` are the declared
    ``VARCHAR`` limits of the label columns.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    lengths: tuple[tuple[str, int], ...]
    type_column: str
    group_column: str
    measure: str
    year_column: str | None
    sentinel: str

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    @property
    def raw_ddl(self) -> str:
        return self.ddl + ", `SOURCE_FILE` string, `LOADED_AT` timestamp"


@dataclass(frozen=True)
class Dimension:
    """A hash-keyed dimension: ``(id_column, label_column)`` with id = md5(label)."""

    name: str
    id_column: str
    label_column: str
    sources: tuple[tuple[str, str], ...]  # (feed name, feed column)


@dataclass(frozen=True)
class FactPart:
    """One hashed column of a fact: a dimension reference or a copied feed column."""

    column: str
    dimension: str | None = None
    kind: str = "int"  # text rendering for hashing: int, string or double


@dataclass(frozen=True)
class Fact:
    """A fact: ``id_column``, the separator dimension id, then ``parts`` in order.

    The row id is md5 of the parts' texts joined with the separator dimension's id,
    so identical rows share an id and a revised measure gives a new one.
    """

    name: str
    feed: str
    id_column: str
    separator: FactPart
    parts: tuple[FactPart, ...]
    partition_column: str


@dataclass(frozen=True)
class ViewColumn:
    column: str
    dimension: str | None = None


@dataclass(frozen=True)
class View:
    """A dashboard view: a fact with every dimension id replaced by its label."""

    name: str
    fact: str
    columns: tuple[ViewColumn, ...]


@dataclass(frozen=True)
class Star:
    feeds: tuple[Feed, ...]
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]
    views: tuple[View, ...]
    cutoff_year: int = 2019
    dimension_order: tuple[str, ...] = field(default=())

    def feed(self, name: str) -> Feed:
        return next(f for f in self.feeds if f.name == name)

    def dimension(self, name: str) -> Dimension:
        return next(d for d in self.dimensions if d.name == name)

    def fact(self, name: str) -> Fact:
        return next(f for f in self.facts if f.name == name)

    def view(self, name: str) -> View:
        return next(v for v in self.views if v.name == name)

    def fact_for_feed(self, feed: str) -> Fact:
        return next(f for f in self.facts if f.feed == feed)

    def dimensions_of_feed(self, feed: str) -> list[Dimension]:
        return [d for d in self.dimensions if any(s == feed for s, _ in d.sources)]

    def dimension_labels(self, feed: str) -> list[str]:
        """Feed columns that must be non-NULL for a row to enter the feed's fact."""
        fact = self.fact_for_feed(feed)
        parts = (fact.separator, *fact.parts)
        return [p.column for p in parts if p.dimension is not None]


# Declared label lengths of the raw tables (VARCHAR(n)).
_COUNT_LENGTHS = (("DATA_TYPE", 50), ("CANCER_GROUP_SITE", 255), ("SEX", 20), ("AGE_GROUP_YEARS", 50))
_TERRITORY_LENGTHS = (("DATA_TYPE", 50), ("CANCER_GROUP_SITE", 255), ("SEX", 20), ("STATE_OR_TERRITORY", 50))
_SURVIVAL_LENGTHS = (("SURVIVAL_TYPE", 50), ("CANCER_GROUP_SITE", 255), ("PERIOD_YEARS", 50), ("SEX", 20),
                     ("AGE_GROUP_YEARS", 50))

_COUNT_COLUMNS = (("DATA_TYPE", "string"), ("CANCER_GROUP_SITE", "string"), ("YEAR", "int"), ("SEX", "string"),
                  ("AGE_GROUP_YEARS", "string"), ("COUNT", "bigint"))

INCIDENCE = Feed("incidence", _COUNT_COLUMNS, _COUNT_LENGTHS, "DATA_TYPE", "AGE_GROUP_YEARS", "COUNT", "YEAR", ". .")
MORTALITY = Feed("mortality", _COUNT_COLUMNS, _COUNT_LENGTHS, "DATA_TYPE", "AGE_GROUP_YEARS", "COUNT", "YEAR", ". .")
SURVIVAL = Feed(
    "survival",
    (("SURVIVAL_TYPE", "string"), ("CANCER_GROUP_SITE", "string"), ("PERIOD_YEARS", "string"), ("SEX", "string"),
     ("YEARS_AFTER_DIAGNOSIS", "int"), ("AGE_GROUP_YEARS", "string"), ("SURVIVAL", "double"),
     ("CI_95_LOWER_BOUND", "double"), ("CI_95_UPPER_BOUND", "double")),
    _SURVIVAL_LENGTHS, "SURVIVAL_TYPE", "AGE_GROUP_YEARS", "SURVIVAL", None, "n.p.",
)
INCIDENCE_TERRITORY = Feed(
    "incidence_territory",
    (("DATA_TYPE", "string"), ("CANCER_GROUP_SITE", "string"), ("YEAR", "int"), ("SEX", "string"),
     ("STATE_OR_TERRITORY", "string"), ("COUNT", "bigint")),
    _TERRITORY_LENGTHS, "DATA_TYPE", "STATE_OR_TERRITORY", "COUNT", "YEAR", ". .",
)

_ALL4 = ("incidence", "mortality", "survival", "incidence_territory")

DATA_TYPE = Dimension("DATA_TYPE", "DATA_TYPE_ID", "DATA_TYPE_NAME",
                      (("incidence", "DATA_TYPE"), ("mortality", "DATA_TYPE"), ("survival", "SURVIVAL_TYPE"),
                       ("incidence_territory", "DATA_TYPE")))
CANCER_GROUP = Dimension("CANCER_GROUP", "CANCER_GROUP_ID", "CANCER_GROUP_SITE_NAME",
                         tuple((f, "CANCER_GROUP_SITE") for f in _ALL4))
SEX = Dimension("SEX", "SEX_ID", "SEX_TYPE", tuple((f, "SEX") for f in _ALL4))
AGE_GROUP = Dimension("AGE_GROUP", "AGE_GROUP_ID", "AGE_GROUP_YEARS",
                      tuple((f, "AGE_GROUP_YEARS") for f in ("incidence", "mortality", "survival")))
STATE_TERRITORY = Dimension("STATE_TERRITORY", "STATE_TERRITORY_ID", "STATE_OR_TERRITORY_NAME",
                            (("incidence_territory", "STATE_OR_TERRITORY"),))


def _count_fact(name: str, feed: str, group: FactPart) -> Fact:
    return Fact(
        name, feed, f"{name}_ID", FactPart("DATA_TYPE", "DATA_TYPE"),
        (FactPart("CANCER_GROUP_SITE", "CANCER_GROUP"), FactPart("YEAR"), FactPart("SEX", "SEX"), group,
         FactPart("COUNT")),
        "YEAR",
    )


INCIDENCE_FACT = _count_fact("INCIDENCE", "incidence", FactPart("AGE_GROUP_YEARS", "AGE_GROUP"))
MORTALITY_FACT = _count_fact("MORTALITY", "mortality", FactPart("AGE_GROUP_YEARS", "AGE_GROUP"))
TERRITORY_FACT = _count_fact("INCIDENCE_TERRITORY", "incidence_territory",
                             FactPart("STATE_OR_TERRITORY", "STATE_TERRITORY"))
SURVIVAL_FACT = Fact(
    "SURVIVAL", "survival", "SURVIVAL_ID", FactPart("SURVIVAL_TYPE", "DATA_TYPE"),
    (FactPart("CANCER_GROUP_SITE", "CANCER_GROUP"), FactPart("PERIOD_YEARS", kind="string"),
     FactPart("SEX", "SEX"), FactPart("YEARS_AFTER_DIAGNOSIS"), FactPart("AGE_GROUP_YEARS", "AGE_GROUP"),
     FactPart("SURVIVAL", kind="double"), FactPart("CI_95_LOWER_BOUND", kind="double"),
     FactPart("CI_95_UPPER_BOUND", kind="double")),
    "PERIOD_YEARS",
)

_LABELS_HEAD = (ViewColumn("DATA_TYPE_NAME", "DATA_TYPE"), ViewColumn("CANCER_GROUP_SITE_NAME", "CANCER_GROUP"))

INCIDENCE_VIEW = View("INCIDENCE_VIEW", "INCIDENCE", _LABELS_HEAD + (
    ViewColumn("AGE_GROUP_YEARS", "AGE_GROUP"), ViewColumn("SEX_TYPE", "SEX"), ViewColumn("YEAR"),
    ViewColumn("COUNT")))
MORTALITY_VIEW = View("MORTALITY_VIEW", "MORTALITY", INCIDENCE_VIEW.columns)
SURVIVAL_VIEW = View("SURVIVAL_VIEW", "SURVIVAL", _LABELS_HEAD + (
    ViewColumn("AGE_GROUP_YEARS", "AGE_GROUP"), ViewColumn("SEX_TYPE", "SEX"), ViewColumn("PERIOD_YEARS"),
    ViewColumn("YEARS_AFTER_DIAGNOSIS"), ViewColumn("SURVIVAL"), ViewColumn("CI_95_LOWER_BOUND"),
    ViewColumn("CI_95_UPPER_BOUND")))
TERRITORY_VIEW = View("INC_TERRITORY_VIEW", "INCIDENCE_TERRITORY", _LABELS_HEAD + (
    ViewColumn("STATE_OR_TERRITORY_NAME", "STATE_TERRITORY"), ViewColumn("SEX_TYPE", "SEX"),
    ViewColumn("YEAR"), ViewColumn("COUNT")))

CANCER_STAR = Star(
    feeds=(INCIDENCE, MORTALITY, SURVIVAL, INCIDENCE_TERRITORY),
    dimensions=(DATA_TYPE, CANCER_GROUP, SEX, AGE_GROUP, STATE_TERRITORY),
    facts=(INCIDENCE_FACT, MORTALITY_FACT, SURVIVAL_FACT, TERRITORY_FACT),
    views=(INCIDENCE_VIEW, MORTALITY_VIEW, SURVIVAL_VIEW, TERRITORY_VIEW),
)

# Stored relations in publication order: dimensions, then facts.
STORED_RELATIONS = tuple(d.name for d in CANCER_STAR.dimensions) + tuple(f.name for f in CANCER_STAR.facts)
VIEW_RELATIONS = tuple(v.name for v in CANCER_STAR.views)
