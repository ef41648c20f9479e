"""Fits tree learners to labelled tables: all outcomes, folds and families at once.

A pass over the binned table serves every learner that is being fitted for an outcome, so the number
of Spark jobs depends on the depth and number of trees, not on families and folds. Tables below a checked
size skip the passes: each learner then gets a copy of the bins and runs to its end inside one
task. Both ways give the same trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.operators.binned_trees import MISSING, Binning, Rows
from litmine.session import materialize

SMALL_ROWS = 1_000_000
REMEMBERED_PASSES = 20
ROWS_PER_TASK = 500_000
MANY_TASKS = 64
PIECE = 100_000  # sums
_BLOCKS = "target string, ords binary, labels binary, folds binary, bins binary, memory map<int, binary>"


@dataclass
class Fit:
    """One learner for one outcome; it learns from all rows outside of ``fold``."""
    family: str
    target: str
    fold: int
    weights: tuple[float, float]  # of rows labelled no and yes
    fill: np.ndarray  # for each feature, the bin that stands in for a missing number
    learner: object
    error: str | None = None

    def __post_init__(self):
        self.learner.weights = self.weights

    def filled(self, bins: np.ndarray) -> np.ndarray:
        bins = bins.copy()
        for feature in np.flatnonzero(self.fill >= 0):
            column = bins[:, feature]
            column[column == MISSING] = self.fill[feature]
        return bins

    def rows(self, block: _Block, number: int) -> Rows:
        train = block.folds != self.fold
        label = block.labels[train]
        memory = {"margin": pickle.loads(block.memory[number])} if number in block.memory else {}
        return Rows(self.filled(block.bins[train]), label.astype(float), np.array(self.weights)[label], block.ords[train], memory)

    def run(self, rows: Rows) -> None:
        while not self.learner.done:
            self.learner.advance(self.learner.partial(rows))
        self.close()

    def close(self) -> None:
        for tree in self.learner.grown:
            tree.close()


class _Block:
    """Some labelled rows of one outcome."""

    def __init__(self, row: dict):
        self.row, self.target, self.memory = row, row["target"], dict(row["memory"] or [])
        self.ords = np.frombuffer(row["ords"], np.int64)
        self.labels = np.frombuffer(row["labels"], np.uint8)
        self.folds = np.frombuffer(row["folds"], np.int32)
        self.bins = np.frombuffer(row["bins"], np.uint8).reshape(len(self.ords), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        yield from map(_Block, batch.to_pylist())


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes one block of all those of an outcome. What was remembered of them is left out."""
    found: dict[str, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["target"], []).append(row)
    for target, rows in found.items():
        whole = {name: b"".join(row[name] for row in rows) for name in ("ords", "labels", "folds", "bins")}
        columns = [pa.array([target]), *(pa.array([part], pa.binary()) for part in whole.values()),
                   pa.array([None], pa.map_(pa.int32(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names=["target", *whole, "memory"])


def large_blocks(blocks: DataFrame) -> DataFrame:
    """The same rows in few large blocks, dealt evenly to the tasks. Trees go faster through large blocks."""
    size = blocks.agg(F.sum(F.octet_length("labels"))).first()[0] or 0
    tasks = max(blocks.sparkSession.sparkContext.defaultParallelism, size // ROWS_PER_TASK + 1)
    return materialize(blocks.repartition(tasks).mapInArrow(_join, _BLOCKS))


def bin_rows(rows: DataFrame, binning: Binning) -> DataFrame:
    """Blocks of binned rows from (target, ord, label, fold) and the features."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            bins = binning.apply(lambda name: frame[name].to_numpy(float))
            found = []
            for target, places in frame.groupby("target").indices.items():
                part = frame.iloc[places]
                found.append((target, part["ord"].to_numpy(np.int64).tobytes(), part["label"].to_numpy(np.uint8).tobytes(),
                              part["fold"].to_numpy(np.int32).tobytes(), bins[places].tobytes(), None))
            columns = list(zip(*found)) or [[]] * 6
            types = [pa.string(), *[pa.binary()] * 4, pa.map_(pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["target", "ords", "labels", "folds", "bins", "memory"])

    kept = rows.select("target", "ord", "label", "fold", *binning.codes, *(F.col(n).cast("double") for n in binning.numbers))
    return kept.mapInArrow(cut, _BLOCKS)


def plan_fits(rows: DataFrame, medians: DataFrame, binning: Binning, folds: list[int],
              learners: dict[str, tuple[Callable[[], object], bool]]) -> list[Fit]:
    """A fit for each family, outcome and fold.

    ``learners`` gives each family's new learner and whether its classes are balanced by weight.
    ``medians`` has the training medians by (target, mfold); with fold -1 all rows are learned from.
    """
    counts = rows.groupBy("target", "fold", "label").count().toPandas()
    middle = {(m["target"], m["mfold"]): m for m in medians.collect()}
    fits = []
    for target, part in counts.groupby("target"):
        for fold in folds:
            train = part[part["fold"] != fold].groupby("label")["count"].sum()
            no, yes = (int(train.get(label, 0)) for label in (0, 1))
            balanced = tuple((no + yes) / (2.0 * max(n, 1)) for n in (no, yes))
            row = middle[target, fold]
            values = np.array([row[f"_med_{n}"] if row[f"_med_{n}"] is not None else 0.0 for n in binning.numbers], float)
            fill = np.array([-1] * len(binning.codes) + [int(binning.number_bins(n, values[i:i + 1])[0])
                                                         for i, n in enumerate(binning.numbers)])
            fits += [Fit(family, target, fold, balanced if weighted else (1.0, 1.0), fill, new())
                     for family, (new, weighted) in learners.items()]
    return fits


def fit_all(blocks: DataFrame, fits: list[Fit], small_rows: int = SMALL_ROWS) -> list[Fit]:
    """Runs every learner to its end. A learner that fails keeps the reason in ``error``."""
    blocks = blocks.persist()
    try:
        size = blocks.agg(F.sum(F.octet_length("labels"))).first()[0] or 0
        return _fit_in_tasks(blocks, fits) if size <= small_rows else _fit_in_passes(blocks, fits)
    finally:
        blocks.unpersist()


def _fit_in_tasks(blocks: DataFrame, fits: list[Fit]) -> list[Fit]:
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast((blocks.orderBy("ords").toArrow().to_pylist(), fits))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, fits = shared.value
        for batch in batches:
            for number in batch.column("id").to_pylist():
                fit = fits[number]
                parts = [fit.rows(_Block(row), number) for row in rows if row["target"] == fit.target]
                try:
                    fit.run(Rows(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("bins", "label", "weight", "keys"))))
                except Exception as reason:  # reported with the fit; the other families go on
                    fit.error = str(reason)[:200]
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([pickle.dumps(fit)], pa.binary())],
                                                 names=["number", "fit"])

    done = spark.range(0, len(fits), 1, max(1, len(fits))).mapInArrow(train, "number long, fit binary").toArrow()
    shared.unpersist()
    return [pickle.loads(fit) for _, fit in sorted(zip(done["number"].to_pylist(), done["fit"].to_pylist()))]


def _fit_in_passes(blocks: DataFrame, fits: list[Fit]) -> list[Fit]:
    """Each outcome has passes of its own, so that the tasks of one run while another decides on its splits."""
    blocks = large_blocks(blocks)
    targets = sorted({fit.target for fit in fits})

    def grow(target: str) -> None:
        _grow(blocks.where(F.col("target") == target), [fit for fit in fits if fit.target == target])

    with ThreadPoolExecutor(max(1, len(targets))) as pool:
        list(pool.map(grow, targets))
    return fits


def _grow(blocks: DataFrame, fits: list[Fit]) -> None:
    passes, many = 0, blocks.rdd.getNumPartitions() > MANY_TASKS
    while active := {i: fit for i, fit in enumerate(fits) if not fit.learner.done}:
        for number, sums in _sums(blocks, active, many).items():
            active[number].learner.advance(sums)
        passes += 1
        if passes % REMEMBERED_PASSES == 0:
            # Only learners whose trees build on each other look at all finished ones.
            growing = {i: fit for i, fit in active.items() if not fit.learner.done and not hasattr(fit.learner, "asking")}
            if growing:
                blocks = materialize(blocks.mapInArrow(_remember(growing), _BLOCKS))


def _sums(blocks: DataFrame, active: dict[int, Fit], many: bool) -> dict[int, np.ndarray]:
    """What each learner wants to know, added up over all blocks.

    Those of a forest are large. They travel in pieces of some nodes each, and the task that adds up a
    piece also judges its splits."""
    active = {i: replace(fit, learner=fit.learner.asking()) if hasattr(fit.learner, "asking") else fit for i, fit in active.items()}
    judges = {i: fit.learner for i, fit in active.items() if hasattr(fit.learner, "judge")}

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(_blocks(batches))
        for number, fit in active.items():
            parts = [fit.learner.partial(fit.rows(block, number)) for block in blocks if fit.target == block.target]
            if parts:
                total = sum(parts[1:], parts[0])
                step = max(1, PIECE * len(total) // total.size)
                for first in range(0, len(total), step):
                    yield line(number, first, total[first:first + step])

    def line(number: int, first: int, sums: np.ndarray) -> pa.RecordBatch:
        if sums.dtype.kind == "i":
            sums = sums.astype(np.min_scalar_type(sums.max()))
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([first], pa.int32()),
                                           pa.array([pickle.dumps(sums)], pa.binary())], names=["number", "first", "sums"])

    def total(parts: pa.Table) -> tuple[int, int, np.ndarray]:
        sums = 0
        for part in parts["sums"]:
            part = pickle.loads(part.as_buffer())
            sums = sums + (part.astype(np.int64) if part.dtype.kind == "u" else part)
        return parts["number"][0].as_py(), parts["first"][0].as_py(), sums

    def add(parts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([line(*total(parts))])

    def judge(parts: pa.Table) -> pa.Table:
        number, first, sums = total(parts)
        return pa.Table.from_batches([line(number, first, judges[number].judge(sums, first) if number in judges else sums)])

    schema = "number int, first int, sums binary"
    found = blocks.mapInArrow(partial, schema)
    if many:  # add up in two steps, so that no task gets all parts
        found = found.groupBy("number", "first", F.spark_partition_id() % MANY_TASKS).applyInArrow(add, schema)
    found = found.groupBy("number", "first").applyInArrow(judge, schema).toArrow().sort_by([("number", "ascending"), ("first", "ascending")])
    pieces: dict[int, list[np.ndarray]] = {}
    for row in found.to_pylist():
        pieces.setdefault(row["number"], []).append(pickle.loads(row["sums"]))
    return {number: np.concatenate(parts) for number, parts in pieces.items()}


def _remember(active: dict[int, Fit]) -> Callable:
    """Writes what the trees so far say of each row beside it, so that later passes start from there."""
    def remember(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            memories = []
            for row in batch.to_pylist():
                block, memory = _Block(row), {}
                for number, fit in active.items():
                    if fit.target == block.target:
                        rows = fit.rows(block, number)
                        fit.learner.partial(rows)
                        if "margin" in rows.memory:
                            memory[number] = pickle.dumps(rows.memory["margin"])
                memories.append(list(memory.items()))
            yield batch.set_column(5, "memory", pa.array(memories, pa.map_(pa.int32(), pa.binary())))
    return remember


def predict_held_out(blocks: DataFrame, fits: list[Fit]) -> DataFrame:
    """Each row's probability of yes (target, model, fold, ord, label, probability) by the fits that did not see it.

    Forests of many folds take much memory, so a task gets only those of one family and outcome,
    with their trees as arrays."""
    names = ["target", "model", "fold", "ord", "label", "probability"]

    def predictor(fits: list[Fit]) -> Callable:
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(_join(batches)):
                for fit in fits:
                    held = block.folds == fit.fold
                    if fit.target == block.target and held.any():
                        n = int(held.sum())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([fit.target] * n), pa.array([fit.family] * n), pa.array(np.full(n, fit.fold, np.int32)),
                             pa.array(block.ords[held]), pa.array(block.labels[held].astype(np.int32)),
                             pa.array(fit.learner.predict(fit.filled(block.bins[held])))], names=names)
        return predict

    together: dict[tuple[str, str], list[Fit]] = {}
    for fit in fits:
        fit.close()
        together.setdefault((fit.family, fit.target), []).append(fit)
    return reduce(DataFrame.unionByName, [
        blocks.where(F.col("target").isin([fit.target for fit in some[:1]])).mapInArrow(predictor(some), "target string, model string, fold int, ord long, label int, probability double")
        for some in together.values() or [[]]])


def probability(fit: Fit, binning: Binning) -> Column:
    """The probability of yes for rows that have the features as columns."""
    fit.close()

    @F.pandas_udf("double")
    def predict(values: pd.DataFrame) -> pd.Series:
        bins = binning.apply(lambda name: values[name].to_numpy(float))
        return pd.Series(fit.learner.predict(fit.filled(bins)))

    return predict(F.struct(*binning.codes, *(F.col(n).cast("double").alias(n) for n in binning.numbers)))
