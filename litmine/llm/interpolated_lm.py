"""Language-model scores of texts by deleted interpolation of word bigrams and words.

The probability of a token after its predecessor is a mixture of the bigram's relative
frequency and a smoothed word frequency. The weight of the bigram depends on how often the
predecessor was seen: contexts fall into buckets by powers of two, and each bucket's weight is
learned by expectation-maximisation. Its held-out counts come from deletion: every training
token is predicted from the counts of all others. Only this learning rounds what a bigram says
about a token, so that all held-out counts fit a small table; scores use the exact counts.

Counts cover all training texts and are exact. They are joined to the documents chunk by chunk
(:mod:`litmine.llm.corpus_grams`), so no table of n-grams has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.corpus_grams import (SHORTENED, bucket_count, corpus_totals, numbered_chunks,
                                      pack, pack_counts, totals_of, unpack, unpack_counts)
from litmine.llm.words import Texts, mix, words_of
from litmine.session import materialize

ADDED = 0.1
_END = np.uint64(0x5DEECE66D)
_NEXT = np.uint64(0xA0761D6478BD642F)
_CONTEXTS, _LEVELS, _FINENESS, _LOWEST = 32, 1024, 16, -50


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each row, its words and one end; all are odd 48-bit numbers."""
    words = words_of(texts)
    hashes = np.insert(words.hashes >> SHORTENED, words.first[1:], _END)
    return hashes | np.uint64(1), words.first + np.arange(len(words.first))


def _distinct(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words (odd) and bigrams (even), and the places of all words, then bigrams."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = _END | np.uint64(1)
    pairs = (mix(before * _NEXT + tokens) >> SHORTENED) & ~np.uint64(1)
    return np.unique(np.concatenate((tokens, pairs)), return_inverse=True)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` by a model of those for which ``learn`` is true.

    Returns key, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies)
    and ``score`` (log10 probability by the mixture). Null and empty texts are a lone end.
    Without training texts both scores take every token as equally likely.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    buckets = bucket_count(rows, "text")

    def grams(batch: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        tokens, first = _tokens(texts)
        distinct, place = _distinct(tokens, first)
        counted = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(first))
        return distinct, np.bincount(place, np.tile(counted, 2), minlength=len(distinct)).astype(np.int64)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch, texts in numbered_chunks(batches, "text"):
            tokens, first = _tokens(texts)
            vocabulary, place = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column("key").to_pylist()], pa.list_(batch.column("key").type)),
                 pa.array([batch.column("learn").to_pylist()]), pa.array([pack_counts(np.diff(first))]),
                 pa.array([pack(vocabulary)]), pa.array([pack_counts(place)])],
                names=["chunk", "keys", "learn", "sizes", "vocabulary", "places"])

    key_type = dict(rows.dtypes)["key"]
    chunks = rows.mapInArrow(sequences, f"chunk long, keys array<{key_type}>, learn array<boolean>, "
                                        "sizes binary, vocabulary binary, places binary")

    def describe(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            known = sum(int(unpack_counts(t)[0]) for t in answers["totals"].to_pylist())
            return _statistics(schema, np.array([-1]), np.array([known]))
        row = chunk.slice(0, 1).to_pylist()[0]
        first = np.concatenate(([0], np.cumsum(unpack_counts(row["sizes"]))))
        tokens = unpack(row["vocabulary"])[unpack_counts(row["places"])]
        distinct, place = _distinct(tokens, first)
        totals = totals_of(distinct, answers, buckets)[place]
        word, pair = totals[:len(tokens)], totals[len(tokens):]
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[first[:-1]] = word[first[1] - 1]  # the end token stands before every first word
        ratio = np.divide(pair, before * (word + ADDED), out=np.zeros(len(word)), where=before > 0)
        learned = np.repeat(np.array(row["learn"]), np.diff(first))
        deleted, times = np.unique(_codes(pair[learned] - 1, before[learned] - 1, word[learned] - 1),
                                   return_counts=True)
        documents = pa.table([
            pa.array(row["keys"], schema.field("key").type), pa.array(row["learn"]),
            pa.array(np.diff(first)), pa.array(np.add.reduceat((word > 0).astype(np.int64), first[:-1])),
            pa.array(np.add.reduceat(np.log10(word + ADDED), first[:-1])),
            pa.array([c.tobytes() for c in np.split(_with_context(ratio, before), first[1:-1])], pa.binary()),
            pa.nulls(len(row["keys"]), pa.int64()), pa.nulls(len(row["keys"]), pa.int64())], schema=schema)
        return pa.concat_tables([documents, _statistics(schema, deleted.astype(np.int64), times)])

    from pyspark.sql.pandas.types import to_arrow_schema
    spark_schema = (rows.select("key", "learn").schema.add("n_tokens", "long").add("n_known", "long")
                    .add("log_counts", "double").add("ratios", "binary")
                    .add("code", "long").add("times", "long"))
    schema = pa.schema([f.with_nullable(True) for f in to_arrow_schema(spark_schema)])
    for field in spark_schema.fields:
        field.nullable = True
    described = materialize(
        chunks.groupBy("chunk").cogroup(corpus_totals(rows, "text", buckets, grams).groupBy("chunk"))
        .applyInArrow(describe, spark_schema))

    statistics = described.where("code is not null").groupBy("code").agg(F.sum("times").alias("times")).toPandas()
    vocabulary = int(statistics.loc[statistics["code"] < 0, "times"].sum())
    statistics = statistics[statistics["code"] >= 0]
    held_out = np.zeros(_CONTEXTS * _LEVELS)
    held_out[statistics["code"].to_numpy(np.int64)] = statistics["times"].to_numpy(float)
    train_tokens = int(held_out.sum())
    mass = train_tokens + ADDED * (vocabulary + 1)
    weights = _weights(held_out.reshape(_CONTEXTS, _LEVELS), mass)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = batch.column("log_counts").to_numpy() - batch.column("n_tokens").to_numpy() * np.log10(mass)
            gained = [_gain(np.frombuffer(r.as_buffer(), "<u4"), weights, mass) for r in batch.column("ratios")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_tokens"), batch.column("n_known"),
                 pa.array(np.full(len(batch), train_tokens)), pa.array(base), pa.array(base + gained)],
                names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    result = described.where("code is null").select("key", "n_tokens", "n_known", "log_counts", "ratios")
    return result.mapInArrow(finish, f"`{key}` {key_type}, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")


def _statistics(schema: pa.Schema, codes: np.ndarray, times: np.ndarray) -> pa.Table:
    empty = [pa.nulls(len(codes), f.type) for f in schema]
    return pa.table([*empty[:-2], pa.array(codes), pa.array(times)], schema=schema)


def _with_context(ratio: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Ratios as 32-bit floats whose last five bits hold the context's bucket instead.

    A ratio keeps 18 binary digits, so a token's log10 probability is off by 0.000002 at most.
    """
    bits = ratio.astype("<f4").view("<u4")
    return bits & ~np.uint32(_CONTEXTS - 1) | _context(before)


def _gain(ratios: np.ndarray, weights: np.ndarray, mass: float) -> float:
    """How much more probable (log10) the mixture makes tokens than their frequencies alone."""
    weight = weights[ratios & np.uint32(_CONTEXTS - 1)]
    ratio = (ratios & ~np.uint32(_CONTEXTS - 1)).view("<f4") * mass
    return float(np.log10(1 - weight + weight * ratio).sum())


def _context(before: np.ndarray) -> np.ndarray:
    """The bucket of a context that was seen ``before`` times; 0 if never."""
    return np.minimum(np.log2(np.maximum(before, 0.5)).astype(np.int64) + 1, _CONTEXTS - 1).astype(np.uint8)


def _codes(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The context's bucket and, in sixteenths of a power of two, how much likelier the bigram
    makes the token than the word's count alone; level 0 where the bigram was never seen."""
    level = np.zeros(len(before), np.int64)
    both = (before > 0) & (pair > 0)
    ratio = np.log2(pair[both] / (before[both] * (word[both] + ADDED)))
    level[both] = np.clip(np.round((ratio - _LOWEST) * _FINENESS), 1, _LEVELS - 1)
    return (_context(before).astype(np.int64) * _LEVELS + level).astype(np.uint16)


def _weights(held_out: np.ndarray, mass: float, rounds: int = 100) -> np.ndarray:
    """The weight of the bigram for each context bucket, from held-out counts by bucket and level."""
    ratio = 2.0 ** (np.arange(_LEVELS) / _FINENESS + _LOWEST) * mass
    ratio[0] = 0.0
    weight = np.full((_CONTEXTS, 1), 0.5)
    weight[0] = 0.0  # contexts that were never seen
    total = held_out.sum(axis=1, keepdims=True)
    weight[total == 0] = 0.0
    for _ in range(rounds):
        owed = weight * ratio / (1 - weight + weight * ratio)
        weight = np.clip((held_out * owed).sum(axis=1, keepdims=True) / np.maximum(total, 1.0), 0, 0.999)
    return weight.ravel()
