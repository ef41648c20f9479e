"""Ranked lexical search of a whole corpus for many queries at once.

The documents are indexed in segments: for each term of the queries, which documents of the
segment have it and how often. A segment answers a query in two parts. The postings of its short
lists are added up term by term. The sums, ordered by document, are then one more list beside
the long ones, with a bound of its own. All lists are gone through together in the order of
documents, and stretches or single documents whose bounds cannot reach the best found so far are
skipped without a look at the long lists.

Scores are whole numbers, so that equal documents get equal scores on every machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litmine.llm.words import text_chunks, words_of
from litmine.session import materialize

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SEGMENT_BYTES = 16 << 20
QUERY_BYTES = 8 << 20
LONG = 8  # a list is long if it has more than one in eight documents of the segment
STRETCH = 512
PARTS = 32


class _Queries:
    """The terms of some queries: a sorted vocabulary, and for each query its terms and their repeats."""

    def __init__(self, rows: list):
        texts = pa.array([row["text"] for row in rows], pa.string())
        found = [(chunk.first, words_of(chunk, separators=SEPARATORS)) for chunk in text_chunks(texts)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.hashes for _, w in found)]))
        terms: dict = {}
        for first, words in found:
            for i, part in enumerate(np.split(words.hashes, words.first[1:-1])):
                terms.setdefault(rows[first + i]["item"], Counter()).update(
                    np.searchsorted(self.vocabulary, part).tolist())
        self.items = [item for item, counts in terms.items() if counts]
        self.terms = [np.array(sorted(terms[item].items()), np.int64).T for item in self.items]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each item, as (item, ``rank`` from 1, key, ``score``).

    Terms are runs of letters, digits and all characters beyond ASCII; A to Z count as lower
    case. Scores follow BM25 with k1 = 1.2 and b = 0.25, in whole numbers. Only scores above 0
    count; equal ones come in the order of the key, nulls last. Null or empty texts have no
    terms: such items get no rows, such documents are never found. Several rows with the same
    item are one query with all their terms; each row of ``docs`` is a document of its own. Other
    columns play no part. Items of any number are worked off in groups of a few megabytes.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    groups = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for number in range(groups):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == number) if groups > 1 else asked
        best = _best_of_segments(rows, _Queries(part.collect()), top, dict(asked.dtypes)["item"])
        found = best if found is None else found.unionByName(best)
    order = [F.col("score").desc(), F.col("key").asc_nulls_last()]
    # First in parts, so that an item's candidates of a very large corpus never meet in one task.
    part = Window.partitionBy("item", "part").orderBy(*order)
    found = found.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _best_of_segments(rows: DataFrame, queries: _Queries, top: int, item_type: str) -> DataFrame:
    """Candidates (item, key, score, part), the best of each task."""
    key_type = dict(rows.dtypes)["key"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text"), SEGMENT_BYTES):
                yield _segment(batch.slice(texts.first, len(texts)), queries.vocabulary)

    segments = materialize(rows.mapInArrow(
        index, f"keys array<{key_type}>, sizes array<int>, terms array<int>, holders array<int>, "
               "documents binary, times binary"))
    sizes = segments.select(F.explode("sizes").alias("size")).where("size > 0")
    documents, words = sizes.agg(F.count("*"), F.sum(F.col("size").cast("long"))).first()
    counted = (segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
               .groupBy("t.terms").agg(F.sum(F.col("t.holders").cast("long")).alias("holders")).toPandas())
    holders = np.zeros(len(queries.vocabulary), np.int64)
    holders[counted["terms"].to_numpy(np.int64)] = counted["holders"].to_numpy(np.int64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries.items]
        for batch in batches:
            for row in range(len(batch)):
                segment = _Segment(batch.slice(row, 1), weights, documents, words)
                for (terms, repeats), heap in zip(queries.terms, best):
                    segment.search(terms, repeats, heap)
        rows = [(item, key, score) for item, heap in zip(queries.items, best) for score, key in heap.found]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    result = f"item {item_type}, key {key_type}, score long"
    schema = to_arrow_schema(StructType.fromDDL(result))
    return segments.mapInArrow(search, result).withColumn("part", F.spark_partition_id() % PARTS)


def _segment(documents: pa.RecordBatch, vocabulary: np.ndarray) -> pa.RecordBatch:
    """The index of some documents in the order of their keys; postings are sorted by term and document."""
    documents = documents.take(pc.sort_indices(documents.column("key")))
    padded = np.append(vocabulary, np.uint64(0))
    sizes, codes = [], []
    for texts in text_chunks(documents.column("text")):
        words = words_of(texts, separators=SEPARATORS)
        term = np.searchsorted(vocabulary, words.hashes)
        asked = (padded[term] == words.hashes) & (term < len(vocabulary))
        sizes.append(np.diff(words.first))
        codes.append(term[asked] * len(documents) + texts.first + words.rows()[asked])
    found, times = np.unique(np.concatenate(codes), return_counts=True)
    term, document = np.divmod(found, len(documents))
    terms, holders = np.unique(term, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(documents)], documents.column("key")),
         *(pa.array([a], pa.list_(pa.int32())) for a in (np.concatenate(sizes), terms, holders)),
         *(pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in (document, times))],
        names=["keys", "sizes", "terms", "holders", "documents", "times"])


class _Best:
    """The best documents found so far for one query."""

    def __init__(self, top: int):
        self.top, self.found, self.least = top, [], 1

    def add(self, scores: np.ndarray, documents: np.ndarray, keys: pa.Array) -> None:
        order = np.lexsort((documents, -scores))[:self.top]
        self.found += [(int(scores[i]), keys[int(documents[i])].as_py()) for i in order]
        self.found.sort(key=lambda f: (-f[0], f[1] is None, 0 if f[1] is None else f[1]))
        del self.found[self.top:]
        if len(self.found) == self.top:
            self.least = self.found[-1][0]  # an equal score can still win by its key


class _Segment:
    """An index with what each of its postings adds to a score."""

    def __init__(self, row: pa.RecordBatch, weights: np.ndarray, documents: int, words: int):
        self.keys = row.column("keys")[0].values
        self.terms = row.column("terms")[0].values.to_numpy()
        holders = row.column("holders")[0].values.to_numpy()
        self.first = np.concatenate(([0], np.cumsum(holders)))
        self.documents = np.frombuffer(row.column("documents")[0].as_buffer(), np.int32)
        times = np.frombuffer(row.column("times")[0].as_buffer(), np.int32).astype(np.int64)
        sizes = row.column("sizes")[0].values.to_numpy().astype(np.int64)
        damping = 75 + 25 * sizes * documents // max(words, 1)
        self.gains = np.repeat(weights[self.terms], holders) * (
            1_000_000_000 * times // (1000 * times + 12 * damping[self.documents]))
        self.stretches = np.arange(0, len(sizes) + STRETCH, STRETCH)
        self.peaks: dict[int, np.ndarray] = {}

    def _peaks(self, place: int) -> np.ndarray:
        """The greatest gain of a list in each stretch of documents."""
        if place not in self.peaks:
            holders = self.documents[self.first[place]:self.first[place + 1]]
            first = np.searchsorted(holders, self.stretches)
            filled = np.flatnonzero(np.diff(first))
            peaks = np.zeros(len(first) - 1, np.int64)
            peaks[filled] = np.maximum.reduceat(self.gains[self.first[place]:self.first[place + 1]], first[filled])
            self.peaks[place] = peaks
        return self.peaks[place]

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: _Best) -> None:
        places = np.searchsorted(self.terms, terms)
        here = np.append(self.terms, -1)[places] == terms
        sums, long = np.zeros((len(self.stretches) - 1) * STRETCH, np.int64), []
        for place, repeat in zip(places[here], repeats[here]):
            first, end = self.first[place], self.first[place + 1]
            if (end - first) * LONG > len(self.keys):
                long.append((repeat * self._peaks(place), place, repeat))
            else:
                sums[self.documents[first:end]] += repeat * self.gains[first:end]
        bound = sums.reshape(-1, STRETCH).max(axis=1) + sum(peaks for peaks, _, _ in long)
        for stretch in np.flatnonzero(bound >= best.least):
            if bound[stretch] >= best.least:
                self._search_stretch(stretch, sums, long, best)

    def _search_stretch(self, stretch: int, sums: np.ndarray, long: list, best: _Best) -> None:
        start = stretch * STRETCH
        open_ = sum(peaks[stretch] for peaks, _, _ in long)  # what the lists not yet looked at can add
        documents = start + np.flatnonzero(sums[start:start + STRETCH] + open_ >= best.least)
        scores = sums[documents]
        for peaks, place, repeat in sorted(long, key=lambda entry: -entry[0][stretch]):
            holders = self.documents[self.first[place]:self.first[place + 1]]
            at = np.minimum(np.searchsorted(holders, documents), len(holders) - 1)
            scores = scores + np.where(holders[at] == documents, repeat * self.gains[self.first[place] + at], 0)
            open_ -= peaks[stretch]
            able = scores + open_ >= best.least
            documents, scores = documents[able], scores[able]
        if len(documents):
            best.add(scores, documents, self.keys)
