"""Exact k-nearest-neighbour votes without pairing every query with every training row.

The training rows of a target are cut into cells of about equally many rows, each time across the
feature in which they are spread widest. The search has two passes:

1. **Bound.** Each query is compared with the cell in which it would stand. The k-th smallest
   distance found is an upper bound r on its true k-th neighbour distance.
2. **Exact.** Each query is compared with every cell whose bounding box comes within r of it, and
   the k nearest rows are kept by (distance, ord).

A sample decides where the cuts lie, nothing else: every training row is in a cell, and boxes
enclose all rows of their cell. Cells that many queries ask for are searched by several tasks.

Training rows with equal feature vectors are cut to their k smallest ``ord`` first (with a
ranking that splits a hot vector over many tasks), since no query can use more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.operators.ordering import sequence_within
from litmine.session import materialize

_EPS = 1e-9  # more than rounding adds
SAMPLE_ROWS = 20_000
LEAST_SAMPLED = 16
QUERIES_PER_TASK = 20_000
DISTANCES_AT_ONCE = 2_000_000


@dataclass
class Cells:
    """Nested cuts of a target's training rows; what no cut divides further (feature -1) is a cell."""
    feature: np.ndarray
    at: np.ndarray
    child: np.ndarray  # the one with values up to ``at``; the other follows it

    @classmethod
    def cut(cls, points: np.ndarray, most: int) -> Cells:
        """Cells that hold at most ``most`` of the points, unless these are all equal."""
        feature, at, child, todo = [-1], [0.0], [0], [(0, points)]
        while todo:
            node, part = todo.pop()
            if len(part) <= most:
                continue
            spread = np.ptp(np.quantile(part, (0.1, 0.9), axis=0), axis=0)
            widest = int((spread if spread.any() else np.ptp(part, axis=0)).argmax())
            values = part[:, widest]
            below = values[values < values.max()]
            if not len(below):
                continue
            feature[node], at[node], child[node] = widest, min(np.median(values), below.max()), len(feature)
            for side in (values <= at[node], values > at[node]):
                todo.append((len(feature), part[side]))
                feature.append(-1)
                at.append(0.0)
                child.append(0)
        return cls(np.array(feature), np.array(at), np.array(child))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell in which each point stands."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while (inner := self.feature[node] >= 0).any():
            above = points[rows, self.feature[node]] > self.at[node]
            node = np.where(inner, self.child[node] + above, node)
        return node


def _learn_cells(train: DataFrame, features: list[str], rows: int) -> dict[str, Cells]:
    sizes = {r["target"]: r["count"] for r in train.groupBy("target").count().collect()}
    shares = {target: min(1.0, SAMPLE_ROWS / n) for target, n in sizes.items()}
    sample = train.sampleBy("target", shares, seed=42).select("target", *features).toPandas()
    return {target: Cells.cut(part[features].to_numpy(float), rows if shares[target] == 1 else max(LEAST_SAMPLED, int(rows * shares[target])))
            for target, part in sample.groupby("target")}


def _in_cells(df: DataFrame, cells: dict[str, Cells], features: list[str]) -> DataFrame:
    """Adds ``cell``; rows of targets without cells are left out."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for target, part in frame.groupby("target"):
                if target in cells:
                    yield part.assign(cell=cells[target].find(part[features].to_numpy(float)))

    return df.mapInPandas(place, f"{_ddl(df)}, cell long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _boxes(train: DataFrame, features: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The cells of each target, with the smallest and the largest value of each feature in them."""
    ends = train.groupBy("target", "cell").agg(*(F.min(f).alias(f"low_{f}") for f in features),
                                               *(F.max(f).alias(f"high_{f}") for f in features)).toPandas()
    return {target: (part["cell"].to_numpy(), *(part[[f"{end}_{f}" for f in features]].to_numpy(float) for end in ("low", "high")))
            for target, part in ends.groupby("target")}


def cells_within_reach(queries: DataFrame, boxes: dict, features: list[str]) -> DataFrame:
    """Each query with every ``cell`` that may hold a row whose squared distance is at most ``r2``."""
    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for target, part in frame.groupby("target"):
                cells, low, high = boxes[target]
                step = max(1, DISTANCES_AT_ONCE // len(cells))
                for start in range(0, len(part), step):
                    some = part.iloc[start:start + step]
                    gap = np.zeros((len(some), len(cells)))
                    for i, f in enumerate(features):
                        value = some[f].to_numpy(float)[:, None]
                        gap += np.maximum(np.maximum(low[:, i] - value, value - high[:, i]), 0.0) ** 2
                    query, cell = np.nonzero(gap <= some["r2"].to_numpy()[:, None] * (1 + _EPS))
                    yield some.iloc[query].assign(cell=cells[cell])

    return queries.mapInPandas(meet, _ddl(queries))


def _compare(queries: DataFrame, train: DataFrame, with_cell: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``with_cell`` to the queries that ask for a cell and the cell's training rows."""
    keys = ["target", "cell"]
    shares = F.broadcast(queries.groupBy(*keys).agg(F.ceil(F.count("*") / QUERIES_PER_TASK).alias("shares")))
    asking = queries.join(shares, keys).withColumn("share", F.pmod(F.xxhash64("q_ord"), "shares")).drop("shares")
    asked = train.join(shares, keys).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    return asking.groupBy(*keys, "share").cogroup(asked.groupBy(*keys, "share")).applyInArrow(with_cell, schema)


def _points(table: pa.Table, features: list[str]) -> np.ndarray:
    return np.stack([table[f].to_numpy() for f in features], axis=1)


def _at_least(points: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Squared distances of some points at a time to all rows, never more than the true ones."""
    own, theirs = (points ** 2).sum(axis=1), (rows ** 2).sum(axis=1)
    step = max(1, DISTANCES_AT_ONCE // max(len(rows), 1))
    for start in range(0, len(points), step):
        some = slice(start, start + step)
        yield start, (own[some, None] + theirs) * (1 - 1e-12) - 2 * (points[some] @ rows.T)


def _sq_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(((a[..., i] - b[..., i]) ** 2 for i in range(a.shape[-1])), np.zeros(1))


def _nearest(candidates: DataFrame, k: int) -> DataFrame:
    """The k nearest candidates of each query, ties to the smaller ``ord``."""
    order = Window.partitionBy("target", "q_ord").orderBy("d2", "ord")
    return candidates.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k)


def knn_votes(train: DataFrame, queries: DataFrame, features: list[str], k: int = 7,
              bucket_rows: int = 4096) -> DataFrame:
    """(target, ord, p_yes, predicted) for every query row.

    ``train``: target, ord, label (0/1) and the numeric ``features`` (no NULLs).
    ``queries``: target, ord and the same features. Distances are Euclidean over the raw
    feature values; ties go to the smaller training ``ord``. ``p_yes`` is the share of yes
    among the k nearest (fewer when a target has fewer training rows); NULL when a target
    has no training rows. Cells hold about ``bucket_rows`` training rows.
    """
    numbers = [F.col(f).cast("double").alias(f) for f in features]
    train = train.where("target is not null").select("target", F.col("ord").cast("long").alias("ord"), F.col("label").cast("int").alias("label"), *numbers)
    # No query can use more than k copies of one feature vector.
    train = sequence_within(train, ["target", *features], [F.col("ord")], out="_dup")
    train = materialize(train.filter(F.col("_dup") <= k).drop("_dup"))
    cells = _learn_cells(train, features, max(bucket_rows, 2 * k))
    train = materialize(_in_cells(train, cells, features))
    q = materialize(queries.select("target", F.col("ord").cast("long").alias("q_ord"), *numbers))

    def bound(asking: pa.Table, rows: pa.Table) -> pa.Table:
        points, known = _points(asking, features), _points(rows, features)
        r2 = np.full(len(points), np.inf)
        if len(known) >= k:
            for start, least in _at_least(points, known):
                some = slice(start, start + len(least))
                near = np.argpartition(least, k - 1, axis=1)[:, :k]
                r2[some] = _sq_distance(points[some, None], known[near]).max(axis=1)
        return asking.drop_columns(["share"]).append_column("r2", pa.array(r2))

    def within(asking: pa.Table, rows: pa.Table) -> pa.Table:
        points, known, r2 = _points(asking, features), _points(rows, features), asking["r2"].to_numpy()
        ords, found = rows["ord"].to_numpy(), []
        for start, least in _at_least(points, known):
            query, row = np.nonzero(least <= r2[start:start + len(least), None])
            query += start
            d2 = _sq_distance(points[query], known[row])
            order = np.lexsort((ords[row], d2, query))
            query, row, d2 = query[order], row[order], d2[order]
            kept = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (d2 <= r2[query])
            found.append((query[kept], row[kept], d2[kept]))
        query, row, d2 = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 3
        near, whose = rows.select(["ord", "label"]).take(row), asking.select(["target", "q_ord"]).take(query)
        return pa.table([*whose.columns, *near.columns, pa.array(d2, pa.float64())], ["target", "q_ord", "ord", "label", "d2"])

    standing = _in_cells(q, cells, features)
    bounded = materialize(_compare(standing, train, bound, f"{_ddl(standing)}, r2 double"))
    met = materialize(cells_within_reach(bounded, _boxes(train, features), features))
    candidates = _compare(met, train, within, "target string, q_ord long, ord long, label int, d2 double")
    votes = _nearest(candidates, k).groupBy("target", "q_ord").agg(F.avg("label").alias("p_yes"))
    out = q.select("target", "q_ord").join(votes, ["target", "q_ord"], "left")
    return out.select("target", F.col("q_ord").alias("ord"), "p_yes",
                      (F.col("p_yes") > 0.5).alias("predicted"))
