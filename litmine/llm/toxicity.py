"""Toxicity scores from a sparse logistic regression on hashed words.

The features of a text are its words, its pairs of neighbouring words and its pairs with one
word between, each hashed to one of 2**20 slots and counted once. The weights are learned with
FTRL-proximal: every slot has a learning rate of its own, and the L1 penalty leaves most slots
at exactly zero, so that the weights are a few thousand numbers that each task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.frames import schema_with
from litmine.llm.words import PUNCTUATION, WHITE_SPACE, Texts, text_chunks, words_of

SLOTS = 1 << 20
_PAIR = np.uint64(0x9FB21C651E98DF25)
_SKIP = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Weights:
    """Non-zero weights by slot, and the weight that every text has."""

    slots: np.ndarray
    values: np.ndarray
    bias: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The row and the slot of every feature of some texts; repeats are still in."""
    words = words_of(texts, separators=WHITE_SPACE + PUNCTUATION)
    row, h = words.rows(), words.hashes
    rows, hashes = [row], [h]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        together = row[gap:] == row[:-gap]
        rows.append(row[gap:][together])
        hashes.append((h[:-gap] * factor + h[gap:])[together])
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(44)).astype(np.int32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_examples: int = 20_000, passes: int = 4) -> Weights:
    """Learn weights from the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0.

    At most ``max_examples`` labelled rows are used, picked by a hash of their key; this bounds
    the one task that fits the weights. Rows with another or no label, and labels without a
    text, are left out. Without examples every score is one half.
    """
    examples = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
                .select(F.col(key).alias("key_"), F.col(label).cast("int").alias("label_"))
                .orderBy(F.xxhash64("key_"), "label_").limit(max_examples))
    texts = (docs.select(F.col(key).alias("key_"), F.col(text).alias("text_"))
             .join(F.broadcast(examples), "key_"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labelled = batch.column("key_").cast(pa.string()), batch.column("label_")
            for chunk in text_chunks(batch.column("text_")):
                rows, slots = _features(chunk)
                pairs = np.unique(rows.astype(np.int64) << 20 | slots)
                parts = np.split((pairs & (SLOTS - 1)).astype(np.int32),
                                 np.searchsorted(pairs >> 20, np.arange(1, len(chunk))))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(chunk.first, len(chunk)), labelled.slice(chunk.first, len(chunk)),
                     pa.array([p.tobytes() for p in parts], pa.binary())],
                    names=["key", "label", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted((k or "", y, s) for b in batches for k, y, s in zip(
            b.column("key").to_pylist(), b.column("label").to_pylist(), b.column("slots").to_pylist()))
        slots, values = _follow_the_leader(
            [(np.frombuffer(s, np.int32), y) for _, y, s in examples], passes)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(values, pa.float64())],
                                         names=["slot", "value"])

    encoded = texts.mapInArrow(encode, "key string, label int, slots binary")
    table = encoded.repartition(1).mapInArrow(fit, "slot int, value double").toPandas()
    bias = table.loc[table["slot"] == SLOTS, "value"].sum()
    table = table[table["slot"] < SLOTS]
    return Weights(table["slot"].to_numpy(np.int32), table["value"].to_numpy(), float(bias))


def _follow_the_leader(examples: list[tuple[np.ndarray, int]], passes: int, alpha: float = 10.0,
                       beta: float = 1.0, l1: float = 6.0) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over the examples; slot ``SLOTS`` is the bias, which has no penalty."""
    seen = np.zeros(SLOTS + 1, np.int32)
    for slots, _ in examples:
        seen[slots] += 1
    often = seen * passes > l1  # each sight moves a slot by at most 1, so others stay at zero under the penalty
    examples = [(np.append(s[often[s]], SLOTS), y) for s, y in examples]
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    penalty = np.full(SLOTS + 1, l1)
    penalty[SLOTS] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -pull * alpha / (beta + np.sqrt(n[at]))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            gradient = _probability(w.sum()) - label
            total = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / alpha * w
            n[at] = total
    final = weights(np.arange(SLOTS + 1))
    found = np.flatnonzero(final)
    return found, final[found]


def _probability(total: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(total, -40, 40)))


def score_toxicity(docs: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, high: likely toxic) to each row; null and empty texts get the
    score of a text without words. A column ``score`` in ``docs`` is replaced."""
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS)
        table[weights.slots] = weights.values
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            totals = np.full(len(batch), weights.bias)
            for chunk in text_chunks(column):
                rows, slots = _features(chunk)
                hit = table[slots] != 0
                pairs = np.unique(rows[hit].astype(np.int64) << 20 | slots[hit])
                totals[chunk.first:chunk.first + len(chunk)] += np.bincount(
                    pairs >> 20, table[pairs & (SLOTS - 1)], minlength=len(chunk))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_probability(totals))],
                                             names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, schema_with(kept, score="double"))
