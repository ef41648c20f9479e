"""Finds passages of test items in training documents, also edited or paraphrased ones.

Items are cut into segments of up to 64 words. The rare three-word runs of a segment are its
*seeds*. Where a document has a seed, the words around it are aligned with the segment
(Smith-Waterman: local alignment with mismatches and gaps), and the alignment's score tells how
much of the segment is there. Passages with too few of the segment's words to reach the score are
not aligned.

A copy with enough of the segment's words still has a certain number of its runs, whichever words
were replaced or left out. One run fewer than that can therefore be spared: each segment does
without the runs that are most frequent in the documents, such as "one of the". Short segments
need all their runs.

Documents are filtered by a table of fixed size before anything is joined, so only passages
around possible seeds are shuffled, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.llm.slot_filter import may_contain, slot_filter
from litmine.llm.words import PUNCTUATION, WHITE_SPACE, Texts, Words, text_chunks, words_of
from litmine.session import materialize

SEED_WORDS, SEGMENT_WORDS, STRIDE = 3, 64, 32
FILTER_BITS = (0, 22)
MISMATCH, GAP = -0.5, -0.5
_MIX = np.uint64(0xE7037ED1A0B428DB)


def _plain_words(texts: Texts) -> Words:
    return words_of(texts, separators=WHITE_SPACE + PUNCTUATION)


def _seeds(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all three-word runs; the last two positions have none."""
    total = hashes[:-2] * _MIX + hashes[1:-1]
    return ((total * _MIX + hashes[2:]) >> np.uint64(1)).astype(np.int64)


def item_segments(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Segments (item, segment, words, grams) of all items with at least three words.

    A repeated item gives equal segments. Shorter, empty and null items have none: too little
    is left of them to be recognised.
    """
    rows = items.select(F.col(key).alias("item"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = _plain_words(texts)
                found = []
                for i in range(len(texts)):
                    own = words.hashes[words.first[i]:words.first[i + 1]]
                    parts = -(-len(own) // SEGMENT_WORDS) if len(own) >= SEED_WORDS else 0
                    found += [(texts.first + i, k, part.view(np.int64), _seeds(part))
                              for k, part in enumerate(np.array_split(own, parts) if parts else [])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([f[1] for f in found], pa.int32()),
                     *(pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (2, 3))],
                    names=["item", "segment", "words", "grams"])

    kind = dict(rows.dtypes)["item"]
    return rows.mapInArrow(cut, f"item {kind}, segment int, words array<long>, grams array<long>")


def _hits(words: Words, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three-word runs that pass the filter and their places."""
    if len(words.hashes) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _seeds(words.hashes)
    inside = np.ones(len(grams) + 3, bool)
    for k in (1, 2):  # runs that would reach into the next row
        inside[np.maximum(words.first[1:-1] - k, 0)] = False
    place = np.flatnonzero(inside[:len(grams)] & may_contain(wanted, grams, FILTER_BITS))
    return grams[place], place


def _needed(words: Column, least: float) -> Column:
    """The alignment score that a segment of so many words must reach."""
    return F.greatest(least * words, F.least(words, F.lit(8)))


def rare_seeds(docs: DataFrame, segments: DataFrame, least: float, text: str = "text") -> DataFrame:
    """(gram, item, segment): the runs by which copies of the segments are found in ``docs``.

    Runs that no document has are left out, and of the others the most frequent ones, as many as
    every copy with a score of ``least`` can spare. A score of s from n words, with words replaced
    or left out, leaves at least 2s - n - 2 runs intact.
    """
    grams = segments.select("item", "segment", F.size("words").alias("size"), F.explode("grams").alias("gram"))
    wanted = slot_filter(grams.select("gram"), FILTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found, times = np.unique(_hits(_plain_words(texts), wanted)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["gram", "times"])

    counts = (docs.select(F.col(text).alias("text")).mapInArrow(count, "gram long, times long")
              .groupBy("gram").agg(F.sum("times").alias("times")))
    own = grams.groupBy("item", "segment", "size", "gram").agg(F.count("*").alias("places")).join(counts, "gram")
    frequent_first = Window.partitionBy("item", "segment", "size").orderBy(F.desc("times"), "gram")
    spared = F.sum("places").over(frequent_first)
    return (own.select("gram", "item", "segment", "size", spared.alias("spared"))
            .where(F.col("spared") >= F.ceil(2 * _needed(F.col("size"), least) - F.col("size") - 2))
            .select("gram", "item", "segment").distinct())


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", least: float = 0.6) -> DataFrame:
    """Pairs (key, item_key, score) of documents and the test items that they contain.

    ``score`` is the best alignment of a segment of the item divided by its length: 1 for an
    exact copy, less for each word changed, added or left out. Pairs with a score of ``least``
    or more are returned once each; segments under 13 words need eight matching words, or all.
    Case and punctuation do not count. Rows of ``docs`` with the same key count as one
    document. Null and empty texts, and items under three words, match nothing.
    """
    segments = materialize(item_segments(items, item_key, item_text))
    seeds = materialize(rare_seeds(docs, segments, least, text))
    wanted = slot_filter(seeds.select("gram"), FILTER_BITS)
    kind, item_kind = dict(docs.dtypes)[key], dict(items.dtypes)[item_key]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = _plain_words(texts)
                found, place = _hits(words, wanted)
                row = np.searchsorted(words.first, place, "right") - 1
                block = (place - words.first[row]) // STRIDE
                _, start = np.unique(row << 32 | block, return_index=True)
                around = [words.hashes[max(words.first[r], words.first[r] + STRIDE * b - SEGMENT_WORDS - 8):
                                       min(words.first[r + 1], words.first[r] + STRIDE * (b + 1) + SEGMENT_WORDS + 8)]
                          for r, b in zip(row[start], block[start])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(texts.first + row[start])), pa.array(block[start]),
                     pa.array([s for s in np.split(found, start[1:])] if len(start) else [], pa.list_(pa.int64())),
                     pa.array([a.view(np.int64) for a in around], pa.list_(pa.int64()))],
                    names=["key", "block", "grams", "passage"])

    near = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(passages, f"key {kind}, block long, grams array<long>, passage array<long>"))
    meetings = (near.select("key", "block", "passage", F.explode(F.array_distinct("grams")).alias("gram"))
                .join(seeds, "gram").groupBy("key", "block", F.xxhash64("passage"), "item", "segment")
                .agg(F.first("passage").alias("passage"))
                .join(segments.select("item", "segment", "words").distinct(), ["item", "segment"]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                words, around = part.column("words").to_pylist(), part.column("passage").to_pylist()
                size = np.array([len(w) for w in words])
                needed = np.maximum(least * size, np.minimum(size, 8))
                shared = np.array([sum(map(set(a).__contains__, w)) for w, a in zip(words, around)])
                score = np.zeros(len(words))
                possible = np.flatnonzero(shared >= needed)  # a score is at most the number of matching words
                score[possible] = align_all([words[k] for k in possible], [around[k] for k in possible])
                enough = score >= needed
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("item"), pa.array(score / size)],
                    names=["key", "item", "score"]).filter(pa.array(enough))

    return (meetings.select("key", "item", "words", "passage")
            .mapInArrow(align, f"key {kind}, item {item_kind}, score double")
            .groupBy(F.col("key").alias(key), F.col("item").alias(item_key)).agg(F.max("score").alias("score")))


def align_all(segments: list[list[int]], passages: list[list[int]]) -> np.ndarray:
    """The best local alignment score of each segment with its passage; a match counts 1."""
    longest = max(map(len, segments), default=0), max(map(len, passages), default=0)
    left = np.zeros((len(segments), longest[0]), np.int64)
    right = np.ones((len(segments), longest[1]), np.int64)
    for k, (segment, passage) in enumerate(zip(segments, passages)):
        left[k, :len(segment)] = segment
        right[k, :len(passage)] = passage
    slope = GAP * np.arange(longest[1] + 1, dtype=np.float32)
    row = np.zeros((len(segments), longest[1] + 1), np.float32)
    best = np.zeros(len(segments))
    for i in range(longest[0]):
        reached = np.zeros_like(row)
        reached[:, 1:] = row[:, :-1] + np.where(left[:, i:i + 1] == right, np.float32(1), np.float32(MISMATCH))
        np.maximum(reached, row + GAP, out=reached)
        np.maximum(reached, 0, out=reached)
        row = np.maximum.accumulate(reached - slope, axis=1) + slope  # gaps within the passage
        best = np.maximum(best, row.max(axis=1))
    return best
