"""Ordered work that stays balanced when one group holds a large share of the rows.

A plain ``row_number().over(partitionBy(key))`` sends every row of a key to one task. Here
the rows are range-partitioned on (key, order) instead, so a hot key is split over many
partitions; each partition numbers its own rows, and a small table of per-partition
counts supplies the offset of each partition within its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from litmine.session import materialize


def _as_order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` within each key group, in ``order``.

    ``order`` must be a total order within a group (end it in a unique column) for the
    result to be deterministic.
    """
    keys = list(keys)
    order = _as_order(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = {f"_v_{name}": expr for name, expr in values.items()}
    ranged = (
        df.select("*", *[e.alias(n_) for n_, e in vals.items()])
        .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # Read twice below. Without a written copy each reading would draw its own range bounds.
    ranged = materialize(ranged)
    local_w = (Window.partitionBy("_pid", *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*", *[F.sum(c).over(local_w).alias(f"_l{c}") for c in vals])
    totals = local.groupBy("_pid", *keys).agg(*[F.max(f"_l{c}").alias(f"_t{c}") for c in vals])
    before = (Window.partitionBy(*keys).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_t{c}").over(before), F.lit(0)).alias(f"_o{c}") for c in vals],
    )
    cond = [local["_pid"] == offsets["_o_pid"]] + [
        local[k].eqNullSafe(offsets[f"_o_{i}"]) for i, k in enumerate(keys)]
    joined = local.join(offsets, cond, "inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_l{c}") + F.col(f"_o{c}")).alias(name)
          for name, c in zip(values.keys(), vals.keys())],
    )
    return out


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    out: str = "seq", partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its key group (all rows when no keys)."""
    res = running_totals(df, keys, order, {out: F.lit(1).cast("long")}, partitions)
    return res.withColumn(out, F.col(out).cast("long"))


def sort_rows(df: DataFrame, column: str, tie: str, ascending: bool = True, out: str = "position") -> DataFrame:
    """Number the rows from 1 in the order of ``column`` as a reader expects it.

    Numbers sort by value and false before true. Text sorts by letters first, then accents, then
    case (the root order of the Unicode Collation Algorithm). Missing values and empty text come
    last in both directions. Equal ones follow ``tie``, ascending.
    """
    key = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        key = F.collate(F.when(key != "", key), "UNICODE")
    order = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    return sequence_within(df, [], [order, F.col(tie).asc()], out)


def best_per_group(df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``rank_by`` tuple in each group, by partial aggregation.

    ``max`` of a struct is combined map-side, so a hot group costs no more than any other.
    """
    packed = F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(rank_by)],
                      *[F.col(p) for p in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
