"""Exact counts of word n-grams over a whole corpus, brought back to where they are needed.

Each task asks for the n-grams of a chunk of documents once, whatever number of documents
contains them. The questions are dealt out by a hash of the n-gram and summed there, and each
chunk gets its answers in the order in which it asked. A very frequent n-gram therefore costs
one entry for each chunk, and no table of all n-grams has to fit anywhere.

N-grams travel as the upper 48 bits of their hashes, sorted, as differences whose bytes are
grouped by significance; this takes about half the space of the plain numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.words import Texts, text_chunks

SHORTENED = np.uint64(16)
BUCKET_BYTES = 8 << 20
_NUMBER = 6


def pack(ascending: np.ndarray) -> bytes:
    """Ascending 48-bit numbers as bytes."""
    steps = np.diff(ascending.astype("<u8"), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8)[:, :_NUMBER].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(_NUMBER, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :_NUMBER] = planes.T
    return np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Numbers from 0 as bytes, in any order: first their width, then as many bytes for each."""
    width = 4 if len(counts) == 0 or counts.max() < 2**32 else 8
    return bytes([width]) + counts.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    if not len(data):
        return np.zeros(0, np.int64)
    width = memoryview(data)[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}")[:, 0].astype(np.int64)


def numbered_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, pa.RecordBatch, Texts]]:
    """Chunks of a task's rows, each with a number that another reading of the rows repeats."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_chunks(batch.column(text)):
            yield number, batch.slice(texts.first, len(texts)), texts
            number += 1


def _bucket_bounds(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among ascending n-grams; buckets are ranges of equal width."""
    bucket = (grams >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for which the n-grams of one take a few tens of megabytes."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(16, size // BUCKET_BYTES)


def corpus_totals(docs: DataFrame, text: str, buckets: int,
                  grams: Callable[[pa.RecordBatch, Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Answers (chunk, bucket, totals) to the questions of all chunks of ``docs``.

    ``grams`` gives the distinct ascending n-grams of a chunk and how often each counts.
    A row with chunk -1 tells for each bucket how many odd n-grams have a positive total.
    The rows of ``docs`` must come in the same order whenever they are read, as they do from
    files.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, texts in numbered_chunks(batches, text):
            found, counts = grams(rows, texts)
            first = _bucket_bounds(found, buckets)
            asked = np.flatnonzero(np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(asked), number)), pa.array(asked, pa.int32()),
                 pa.array([pack(found[first[b]:first[b + 1]]) for b in asked], pa.binary()),
                 pa.array([pack_counts(counts[first[b]:first[b + 1]]) for b in asked], pa.binary())],
                names=["chunk", "bucket", "grams", "counts"])

    def add_up(asked: pa.Table) -> pa.Table:
        parts = [unpack(g.as_buffer()) for c in asked["grams"].chunks for g in c]
        counts = [unpack_counts(g.as_buffer()) for c in asked["counts"].chunks for g in c]
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        known = int(((totals > 0) & (distinct % np.uint64(2) == 1)).sum())
        ends = np.cumsum([len(p) for p in parts])[:-1]
        bucket = asked["bucket"][0].as_py()
        return pa.table({
            "chunk": pa.array([*asked["chunk"].to_pylist(), -1], pa.int64()),
            "bucket": pa.array([bucket] * (len(parts) + 1), pa.int32()),
            "totals": pa.array([*map(pack_counts, np.split(totals[place], ends)),
                                pack_counts(np.array([known]))], pa.binary())})

    return (docs.mapInArrow(ask, "chunk long, bucket int, grams binary, counts binary")
            .groupBy("bucket").applyInArrow(add_up, "chunk long, bucket int, totals binary"))


def totals_of(grams: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The corpus totals of a chunk's distinct ascending n-grams."""
    first = _bucket_bounds(grams, buckets)
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()))
    totals = np.zeros(len(grams), np.int64)
    for b in np.flatnonzero(np.diff(first)):
        answer = unpack_counts(by_bucket.get(int(b), b""))
        if len(answer) != first[b + 1] - first[b]:
            raise RuntimeError("the documents changed between two readings; write them to a table first")
        totals[first[b]:first[b + 1]] = answer
    return totals
