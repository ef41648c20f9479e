"""Finds all texts whose word n-gram sets have a Jaccard similarity of at least a threshold.

The join filters by prefixes. All n-grams are ordered by how many documents have them, rarest
first. Two similar sets must share an n-gram among the first few of each (the *prefix*), so
only documents that share one are compared:

* an n-gram that one document alone has joins nothing. A document whose whole prefix consists
  of such n-grams is done without any comparison; most are;
* the sizes of two sets (length filter), the places of the shared n-gram in both (positional
  filter) and the sizes of the parts into which the hash range cuts both sets (suffix filter)
  bound what they can share;
* what remains is compared once per pair, on the whole sets.

Documents with equal sets are one class and take part once. In a large group of near copies,
most members first meet only the most typical member. Pairs that are already connected are not
compared again, so that finding a group of n similar texts needs about n comparisons.

Linked documents are always in one group. The links are then counted group by group: a large one
is cut into blocks, and each task compares two blocks with one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.corpus_grams import (SHORTENED, bucket_count, corpus_totals, numbered_chunks,
                                      pack, totals_of, unpack)
from litmine.llm.slot_filter import may_contain, slot_filter
from litmine.llm.words import Texts, ngrams_of, words_of
from litmine.operators.components import connected_components
from litmine.session import materialize

PARTS = 64
BLOCK_ROWS = 256
BLOCK_GRAMS = 2_000_000
_COLUMNS = 1 << 13


def _sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each row as ascending 48-bit numbers, and the row of each; and a
    fingerprint of each row's set."""
    grams, first = ngrams_of(words_of(texts), n)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[new], rows[new]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * (grams | np.uint64(1)), dtype=np.uint64)))
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return grams >> SHORTENED, rows, total[bounds[1:]] - total[bounds[:-1]]


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``n_links`` and ``component_id``.

    A document's set has its distinct ``n``-word sequences, lower-cased from A to Z; a shorter
    text has its whole sequence as its only one. Two documents are linked if their sets share
    at least ``percent`` of their union. ``component_id`` is the smallest key that links lead
    to, and ``n_links`` counts all other documents that a document is linked with, copies included.
    Texts without words have an empty set and no links. Keys are whole numbers; rows of equal key
    should have equal texts.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = materialize(_prefixes(rows, n, percent))
    classes = described.where("size > 0").groupBy("print", "size").agg(
        F.min("id").alias("first"), F.countDistinct("id").alias("copies"))
    copied = described.select("id", "print", "size").join(classes, ["print", "size"], "left")
    members = materialize(copied.select("id", "size", F.coalesce("first", "id").alias("first"),
                                        F.coalesce("copies", F.lit(1)).alias("copies")))

    sharing = described.where("shingles is not null")
    firsts = members.where("id = first").select("id", "copies").distinct()
    postings = sharing.select("id", "size", "lonely", F.explode("prefix").alias("p")).select(
        "id", "size", "lonely", F.col("p.gram").alias("gram"), F.col("p.place").alias("place"))
    postings = postings.join(firsts, "id", "left_semi").dropDuplicates(["id", "gram"])
    shared = postings.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    postings = materialize(postings.join(shared, "gram"))

    sets = sharing.select("id", "shingles", "parts")
    links = _verify(_typical_pairs(postings, percent), sets, percent)
    known = connected_components(links)
    more = _verify(_unconnected_pairs(postings, known, percent), sets, percent)
    groups = materialize(connected_components(links.unionByName(more)).join(firsts.withColumnRenamed("id", "node"), "node"))
    counts = _count_links(groups, sets.select("id", "shingles"), percent).withColumnRenamed("id", "first")
    groups = groups.select(F.col("node").alias("first"), "component")
    return (members.join(groups, "first", "left").join(counts, "first", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "first").alias("component_id")))


def _shared_grams(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``x`` shares with each of ``y``."""
    shared = np.intersect1d(np.concatenate(x), np.concatenate(y))
    places = []
    for sets in (x, y):
        grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(shared, grams), max(len(shared) - 1, 0))
        known = shared[column] == grams if len(shared) else np.zeros(len(grams), bool)
        order = np.argsort(column[known], kind="stable")
        places.append((rows[known][order], column[known][order]))
    both = np.zeros((len(x), len(y)))
    for first in range(0, len(shared), _COLUMNS):
        width = min(_COLUMNS, len(shared) - first)
        tables = []
        for (rows, column), size in zip(places, both.shape):
            part = slice(*np.searchsorted(column, (first, first + width)))
            table = np.zeros((size, width), np.float32)
            table[rows[part], column[part] - first] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return both


def _count_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, n_links): for each set in a component, how many documents of other sets are similar enough.

    ``groups`` has the component and the number of copies of each set's first document (node).
    """
    held = _only(sets, groups.select("node")).join(groups.withColumnRenamed("node", "id"), "id")
    held = materialize(held.withColumn("grams", F.octet_length("shingles") / 6))
    large = held.groupBy("component").agg(F.count("*").alias("rows"), F.sum("grams").alias("grams")).select(
        "component", F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    # Small components share tasks; each pair of blocks of a large one has its own.
    buckets = int((held.agg(F.sum("grams")).first()[0] or 0) // BLOCK_GRAMS) + 16
    cut = held.drop("grams").join(large, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = cut.withColumn("other", other).select(
        "id", "component", "copies", "block", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("blocks") > 1, F.col("component")).alias("large"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).alias("bucket"))

    def count(rows: pa.Table) -> pa.Table:
        ids, component, copies, block = (rows[c].to_numpy() for c in ("id", "component", "copies", "block"))
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        order = np.argsort(component, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            x, y = part[block[part] == i], part[block[part] == j]
            if not len(x) or not len(y):
                continue
            grams = {k: unpack(rows["shingles"][int(k)].as_buffer()) for k in part}
            size = {k: len(g) for k, g in grams.items()}
            both = _shared_grams([grams[k] for k in x], [grams[k] for k in y])
            union = np.array([size[k] for k in x])[:, None] + np.array([size[k] for k in y]) - both
            linked = (both > 0) & (100 * both >= percent * union) & (x[:, None] != y)
            found.append((ids[x], linked @ copies[y]))
            if i != j:
                found.append((ids[y], copies[x] @ linked))
        names, counts = (np.concatenate([np.zeros(0, np.int64), *values]) for values in (list(zip(*found)) or [(), ()]))
        return pa.table({"id": names, "n_links": counts})

    return (dealt.groupBy("bucket", "large", "i", "j").applyInArrow(count, "id long, n_links long")
            .groupBy("id").agg(F.sum("n_links").alias("n_links")))


def _prefixes(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Each row's set size and fingerprint. Rows that share an n-gram of their prefix with
    another also get the set, the shared part of the prefix and what the filters need."""
    buckets = bucket_count(rows, "text")

    def grams(_: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_sets(texts, n)[0], return_counts=True)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch, texts in numbered_chunks(batches, "text"):
            grams, rows, prints = _sets(texts, n)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(texts), number)), batch.column("id"), pa.array(np.diff(bounds)),
                 pa.array(prints.view(np.int64)),
                 pa.array([pack(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["chunk", "id", "size", "print", "shingles"])

    kind = pa.struct([("gram", pa.int64()), ("place", pa.int32())])

    def select(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        size = chunk["size"].to_numpy()
        packed = chunk["shingles"].to_pylist()
        grams = np.concatenate([np.zeros(0, np.uint64), *map(unpack, packed)])
        first = np.concatenate(([0], np.cumsum(size)))
        distinct, place = np.unique(grams, return_inverse=True)
        times = totals_of(distinct, answers, buckets)[place] if len(chunk) else place
        lone = np.concatenate(([0], np.cumsum(times == 1)))
        lonely = lone[first[1:]] - lone[first[:-1]]
        length = size - (percent * size + 99) // 100 + 1
        prefix, parts = [None] * len(size), [None] * len(size)
        for i in np.flatnonzero((lonely < length) & (size > 0)):
            own, often = grams[first[i]:first[i + 1]], times[first[i]:first[i + 1]]
            order = np.lexsort((own, often))[lonely[i]:length[i]]
            prefix[i] = [{"gram": int(g), "place": int(k)} for k, g in enumerate(own[order], lonely[i])]
            parts[i] = np.bincount((own * np.uint64(PARTS) >> np.uint64(48)).astype(np.int64),
                                   minlength=PARTS).astype(np.int32).tobytes()
        return pa.table([
            chunk["id"], chunk["size"], chunk["print"], pa.array(lonely, pa.int64()),
            pa.array([None if p is None else s for p, s in zip(prefix, packed)], pa.binary()),
            pa.array(parts, pa.binary()), pa.array(prefix, pa.list_(kind))],
            names=["id", "size", "print", "lonely", "shingles", "parts", "prefix"])

    chunks = rows.mapInArrow(sets, "chunk long, id long, size long, print long, shingles binary")
    return (chunks.groupBy("chunk").cogroup(corpus_totals(rows, "text", buckets, grams).groupBy("chunk"))
            .applyInArrow(select, "id long, size long, print long, lonely long, shingles binary, "
                                  "parts binary, prefix array<struct<gram: long, place: int>>"))


def _may_match(percent: int) -> Column:
    """Length and positional filter for postings x and y of one n-gram.

    At the first n-gram that two sets share, everything in common follows in both. Later shared
    n-grams need not pass, since the pair is found at the first.
    """
    reach = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return (100 + percent) * reach >= percent * (F.col("x.size") + F.col("y.size"))


def _may_share_enough(x: bytes, y: bytes, percent: int) -> bool:
    """Suffix filter: in each part of the hash range, sets share at most the smaller count."""
    x, y = np.frombuffer(x, np.int32), np.frombuffer(y, np.int32)
    return (100 + percent) * int(np.minimum(x, y).sum()) >= percent * int(x.sum() + y.sum())


def _typical_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each document with the most typical one that it shares a prefix n-gram with.

    The fewer n-grams of its own a document has, the more typical it is of a group.
    """
    typical = postings.groupBy("gram").agg(
        F.min(F.struct("lonely", "id", "size", "place")).alias("y"))
    pairs = (postings.alias("x").join(typical, "gram").where("x.id <> y.id")
             .where(_may_match(percent)))
    return (pairs.groupBy("x.id").agg(F.min(F.struct("y.lonely", "y.id")).alias("y"))
            .select(F.least("id", "y.id").alias("a"), F.greatest("id", "y.id").alias("b")).distinct())


def _unconnected_pairs(postings: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a prefix n-gram, pass the filters and are not connected yet.

    Among the documents of one n-gram, those of the most frequent component meet only the
    others and not each other.
    """
    placed = materialize(postings.join(known.withColumnRenamed("node", "id"), "id", "left")
                         .withColumn("component", F.coalesce("component", "id")))
    main = (placed.groupBy("gram", "component").agg(F.count("*").alias("times")).groupBy("gram")
            .agg(F.max(F.struct("times", "component")).alias("m"), F.count("*").alias("components"))
            .where("components > 1").select("gram", F.col("m.component").alias("main")))
    open_ = placed.join(main, "gram")
    others = open_.where("component <> main")
    pairs = others.alias("x").join(open_.alias("y"), [
        F.col("x.gram") == F.col("y.gram"), F.col("x.component") != F.col("y.component"),
        (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")),
        _may_match(percent)])
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _only(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets of the given documents, and perhaps a few others, without a join."""
    wanted = slot_filter(ids)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted, batch.column("id").to_numpy())))

    return sets.mapInArrow(needed, sets.schema)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    pairs = materialize(pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                both = 0
                if _may_share_enough(x["parts"], y["parts"], percent):
                    x, y = unpack(x["shingles"]), unpack(y["shingles"])
                    both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sets = _only(sets, pairs.select(F.explode(F.array("a", "b"))))
    left = sets.select(F.col("id").alias("a"), F.struct("shingles", "parts").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.struct("shingles", "parts").alias("right"))
    return materialize(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long").distinct())
