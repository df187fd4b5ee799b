"""Whether a delay model may be released: bands of projects, and measures against a policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every band that a population must have, by family.
REQUIRED_BANDS = {
    "planned duration": ("below 60 days", "below 365 days", "365 days or more"),
    "planned value": ("none", "below 1 million", "below 10 million", "10 million or more"),
    "item count": ("below 20", "below 50", "50 or more"),
    "missing features": ("none", "some"),
}
# Rows that each band needs, and rows of each class in it, by population.
SMALLEST_BAND = {"development": (50, 4), "holdout": (20, 2)}


def project_bands(days: Column, value: Column, items: Column, missing: Column) -> dict[str, Column]:
    """The band of a project in each family; null where the project fits in none."""
    def below(x: Column, limits: tuple[float, ...], names: tuple[str, ...]) -> Column:
        out = F.lit(names[-1])
        for limit, name in reversed(list(zip(limits, names))):
            out = F.when(x < limit, name).otherwise(out)
        return out

    names = REQUIRED_BANDS
    return {
        "planned duration": F.when(days > 0, below(days, (60, 365), names["planned duration"])),
        "planned value": F.when(value <= 0, "none").when(
            value.isNotNull(), below(value, (1e6, 1e7), names["planned value"][1:])),
        "item count": F.when((items >= 1) & (items == F.floor(items)),
                             below(items, (20, 50), names["item count"])),
        "missing features": F.when(missing == 0, "none").when(missing > 0, "some"),
    }


def band_support(projects: DataFrame, bands: dict[str, Column], label: str, classes: int = 3) -> DataFrame:
    """(split, family, band, n, rarest, enough) for every required band and any row without one."""
    long = projects.select("split", F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("family"), b.alias("band")) for f, b in bands.items()])).alias("x")) \
        .select("split", "label", "x.*")
    counted = long.groupBy("split", "family", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.least(*[F.count_if(F.col("label") == c) for c in range(classes)]).alias("rarest"))
    wanted = projects.sparkSession.createDataFrame(
        [(s, f, b, *least) for s, least in SMALLEST_BAND.items() for f, names in REQUIRED_BANDS.items()
         for b in names], "split string, family string, band string, least_rows int, least_class int")
    joined = wanted.join(counted, ["split", "family", "band"], "full")
    return joined.select("split", "family", "band", F.coalesce("n", F.lit(0)).alias("n"),
                         F.coalesce("rarest", F.lit(0)).alias("rarest"), F.coalesce(
                             (F.col("n") >= F.col("least_rows")) & (F.col("rarest") >= F.col("least_class")),
                             F.lit(False)).alias("enough"))


def against_policy(measures: DataFrame, policy: DataFrame) -> DataFrame:
    """(subject, status, measured, lowest, highest) for each row of the policy.

    A measure passes inside its limits.  It fails outside them or when it is missing; a subject
    for which the policy sets no limit only warns.
    """
    inside = F.col("measured").between(F.coalesce("lowest", F.lit(float("-inf"))),
                                       F.coalesce("highest", F.lit(float("inf"))))
    return policy.join(measures, "subject", "left").select(
        "subject", F.when(F.col("lowest").isNull() & F.col("highest").isNull(), "warn")
        .when(inside, "pass").otherwise("fail").alias("status"), "measured", "lowest", "highest")
