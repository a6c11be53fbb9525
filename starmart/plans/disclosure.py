"""Checks on what published tables give away about suppressed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.labels import EN_DASH
from starmart.plans.trends import ALL_AGES, last_published
from starmart.sources.feeds import read_table

#: A total comes first, then the members that add up to it.
SEXES = ("Persons", "Males", "Females")
AGES = (ALL_AGES, *[f"{a:02d}{EN_DASH}{a + 4:02d}" for a in range(0, 90, 5)], "90+")
TABLE = ["DATA_TYPE", "CANCER_GROUP_SITE", "YEAR"]


def _bit(sex: int, age: int) -> int:
    return 1 << (sex * len(AGES) + age)


#: The cells of every public sum as bits: each age group over the sexes, each sex over the age groups.
SUMS = ([sum(_bit(s, a) for s in range(len(SEXES))) for a in range(len(AGES))]
        + [sum(_bit(s, a) for a in range(len(AGES))) for s in range(len(SEXES))])


def _with_next_round(rounds: Column, present: Column) -> Column:
    """Append the cells known after one more round, unless the last round brought nothing new."""
    known = F.element_at(rounds, -1)

    def solved(cells: Column) -> Column:
        unknown = cells.bitwiseAND(F.bitwise_not(known))
        complete = cells.bitwiseAND(present) == cells
        return F.when(complete & (F.bit_count(unknown) == 1), unknown).otherwise(F.lit(0).cast("bigint"))

    sums = F.array(*[F.lit(s).cast("bigint") for s in SUMS])
    after = F.aggregate(sums, known, lambda sofar, cells: sofar.bitwiseOR(solved(cells)))
    done = (F.size(rounds) > 1) & (known == F.element_at(rounds, F.greatest(F.size(rounds) - 1, F.lit(1))))
    return F.when(done, rounds).otherwise(F.concat(rounds, F.array(after)))


def recoverable(cells: DataFrame) -> DataFrame:
    """Suppressed cells that follow from published sums, with the round of subtraction that gives each.

    ``cells`` has one row per cell with its COUNT, NULL where suppressed.  The 60 cells of a site and year become
    two 64-bit masks, present and known, so a single small aggregate shuffles and all rounds run within its row.
    """
    sexes, ages = (F.array(*[F.lit(x) for x in names]) for names in (SEXES, AGES))
    place = (F.array_position(sexes, F.col("SEX")) - 1) * len(AGES) + F.array_position(ages, F.col("AGE_GROUP_YEARS")) - 1
    placed = cells.where(F.col("SEX").isin(*SEXES) & F.col("AGE_GROUP_YEARS").isin(*AGES)).select(
        *TABLE, "COUNT", place.cast("int").alias("place")).withColumn("cell", F.expr("shiftleft(1L, place)"))
    nothing = F.lit(0).cast("bigint")
    tables = placed.groupBy(*TABLE).agg(
        F.bit_or("cell").alias("present"),
        F.bit_or(F.when(F.col("COUNT").isNotNull(), F.col("cell")).otherwise(nothing)).alias("known"))
    # Each round but the last adds a cell, so there are at most as many as cells.
    rounds = F.aggregate(F.sequence(F.lit(1), F.lit(len(SEXES) * len(AGES))), F.array("known"),
                         lambda sofar, _: _with_next_round(sofar, F.col("present")))
    solved = tables.where("present != known").select(*TABLE, rounds.alias("rounds")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(len(SEXES) * len(AGES) - 1))).alias("place"))
    step = F.expr("size(filter(rounds, known -> (known & shiftleft(1L, place)) = 0))")
    return solved.withColumn("step", step).where((F.col("step") > 0) & (F.col("step") < F.size("rounds"))).select(
        *TABLE, F.element_at(sexes, F.expr(f"int(place div {len(AGES)}) + 1")).alias("SEX"),
        F.element_at(ages, F.expr(f"int(place % {len(AGES)}) + 1")).alias("AGE_GROUP_YEARS"), "step")


def recoverable_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppressed incidence counts that readers could work out from the totals published last."""
    return recoverable(last_published(read_table(spark, data_dir, "incidence"), [*TABLE, "SEX", "AGE_GROUP_YEARS"], ["COUNT"]))
