"""Exact medians of columns too large to sort or to hold in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators.ordering import running_totals
from litmine.session import materialize

# A sketch is off by at most one rank in ACCURACY; the range searched is ten times as wide.
ACCURACY, MARGIN = 10_000, 0.001
FEW_GROUPS = 100_000


def exact_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, n, median): the median of the non-null values of each column and group.

    A quantile sketch first narrows each group to the few values around its middle. Of all
    others only their number counts, so one value in 500 is ordered at all, and these are spread
    over many tasks. NaN is the largest value. A group without values has ``n`` 0 and no median.
    """
    keys = [*by, "feature"]
    items = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                                for c in columns))).alias("x")
    values = df.select(*by, items).select(*by, "x.*")
    size = F.nanvl("v", F.lit(float("inf")))
    groups = materialize(values.groupBy(*keys).agg(
        F.count("v").alias("n"), F.percentile_approx(size, [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY).alias("near")))
    its = groups.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("n").alias("_n"), "near")
    if groups.count() <= FEW_GROUPS:
        its = F.broadcast(its)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    # Values below the range share one row per group, without a value.
    counted = (values.join(its, same).where(size <= F.col("near")[1])
               .groupBy(*keys, "_n", F.when(size >= F.col("near")[0], F.col("v")).alias("v"))
               .agg(F.count("*").alias("times")))
    lined = running_totals(counted, keys, [F.col("v").asc_nulls_first()], {"end": F.col("times")})
    in_middle = ((F.col("end") >= F.floor((F.col("_n") + 1) / 2))
                 & (F.col("end") - F.col("times") < F.floor(F.col("_n") / 2) + 1))
    medians = (lined.where(in_middle).groupBy(*(F.col(k).alias(f"_{k}") for k in keys))
               .agg(F.avg("v").alias("median")))
    return groups.join(medians, same, "left").select(*keys, "n", "median")
