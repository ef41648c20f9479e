"""Passages that stand in an earlier document, found by relative Lempel-Ziv parsing.

The corpus is its own reference. Every run of :data:`WINDOW` words is indexed in one of many
reference blocks, under the document with the smallest key that has it and its place there. A
document is parsed against all blocks from left to right: a factor begins at the first run that
an earlier document has, and grows word by word for as long as that document goes on alike. The
runs that reach over the end of a factor are looked up like all others, because a third document
may have them, so neighbouring factors can overlap. Each factor is a duplicate passage.

Documents travel in groups of a few megabytes. A group asks each reference block only once for a
run, however many of its documents have it, and nothing is asked by pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.words import Texts, Words, running_hashes, text_chunks, words_of

WINDOW = 13
GROUP_BYTES = 6 << 20
REFERENCE_BYTES = 8 << 20
NO_KEY = np.iinfo(np.int64).max


def _packed(numbers: np.ndarray) -> bytes:
    """Steps between numbers, their bytes grouped by significance, which compresses well."""
    return np.diff(numbers.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: list[bytes]) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    parts = [np.cumsum(np.frombuffer(d, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]) for d in data]
    return np.concatenate([np.zeros(0, np.int64), *parts])


class _Group:
    """Words and windows of some documents, which come by ascending key.

    ``row`` and ``place`` tell of each window the document and the number of its first word.
    ``asked`` lists the windows, the first of each content, to look up in the reference blocks;
    ``bounds`` says where those of each block begin. Numbers are kept short to save memory.
    """

    def __init__(self, column: pa.Array, blocks: int):
        self.chunks, self.words, sizes, hashes = [], [], [], []
        for chunk in text_chunks(column):
            words = words_of(chunk, fold=False)
            self.chunks.append(chunk)
            self.words.append([a.astype(np.int32) for a in (words.first, words.start, words.end)])
            sizes.append(np.diff(words.first))
            hashes.append(self._window_hashes(words))
        self.sizes = np.concatenate(sizes)
        self.hashes = np.concatenate(hashes)
        del hashes, words
        count = np.maximum(self.sizes - WINDOW + 1, 0)
        self.row = np.repeat(np.arange(len(count), dtype=np.int32), count)
        self.place = (np.arange(len(self.row)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
        self.order = np.argsort(self.hashes, kind="stable").astype(np.int32)
        self.begins = np.ones(len(self.order), bool)
        np.not_equal(self.hashes[self.order[1:]], self.hashes[self.order[:-1]], out=self.begins[1:])
        asked = np.sort(self.order[self.begins])
        block = ((self.hashes[asked] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
        self.asked = asked[np.argsort(block, kind="stable")]
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(block, minlength=blocks))))

    @staticmethod
    def _window_hashes(words: Words) -> np.ndarray:
        size = np.diff(words.first)
        count = np.maximum(size - WINDOW + 1, 0)
        start = np.arange(count.sum()) + np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)
        return Texts.span_hashes(running_hashes(words.hashes), start, start + WINDOW)

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each window's content, and the first window of each content."""
        content = np.empty(len(self.order), np.int32)
        content[self.order] = np.cumsum(self.begins) - 1
        return content, self.order[self.begins]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Some megabytes of documents by ascending key, with a number that another reading repeats."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_chunks(batch.column("text"), GROUP_BYTES):
            rows = batch.slice(texts.first, len(texts))
            yield number, rows.take(pa.array(np.argsort(rows.column("key").to_numpy(), kind="stable")))
            number += 1


def find_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Duplicate passages of every row of ``docs``, and what is left of its text without them.

    ``key`` holds whole numbers. Returns it with ``n_words``, ``n_removed``, ``passages`` (first
    word and number of words, and the earlier document and its first word) and ``kept`` (the
    other words, joined by single spaces). Words are separated by white space and compared as
    they are. A passage has :data:`WINDOW` words or more. Repeats within one document and rows
    with the same key don't count; rows without a key come after all others. Null and empty texts
    have no words and an empty ``kept``. Other columns of ``docs`` play no part. The rows must come
    in the same order whenever they are read, as they do from files.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("key"),
                       F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(16, size // REFERENCE_BYTES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, documents in _groups(batches):
            keys, group = documents.column("key").to_numpy(), _Group(documents.column("text"), blocks)
            parts = [(b, group.asked[group.bounds[b]:group.bounds[b + 1]])
                     for b in np.flatnonzero(np.diff(group.bounds))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(parts), pa.int64()), pa.array([b for b, _ in parts], pa.int32()),
                 # The block gives the leading bits away, so seven bytes of a hash are enough.
                 pa.array([group.hashes[a].view(np.uint8).reshape(-1, 8)[:, :7].tobytes() for _, a in parts], pa.binary()),
                 pa.array([_packed(keys[group.row[a]]) for _, a in parts], pa.binary()),
                 pa.array([_packed(group.place[a]) for _, a in parts], pa.binary())],
                names=["number", "block", "hashes", "keys", "places"])

    def look_up(asked: pa.Table) -> pa.Table:
        """For each window that an earlier document of another group has, where it stands."""
        parts = [np.frombuffer(h, np.uint8).reshape(-1, 7) for h in asked["hashes"].to_pylist()]
        hashes = np.zeros((sum(map(len, parts)), 8), np.uint8)
        hashes[:, :7] = np.concatenate(parts)
        hashes = hashes.view(np.uint64)[:, 0]
        keys, places = _unpacked(asked["keys"].to_pylist()), _unpacked(asked["places"].to_pylist())
        order = np.lexsort((places, keys, hashes))
        begins = np.concatenate(([True], np.diff(hashes[order]) != 0))
        earliest = np.empty(len(order), np.int64)
        earliest[order] = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        found = keys[earliest] < keys
        answers = []
        end = 0
        for number, part in zip(asked["number"].to_pylist(), parts):
            hit = np.flatnonzero(found[end:end + len(part)])
            source = earliest[end + hit]
            end += len(part)
            if len(hit):
                answers.append((number, _packed(hit), _packed(keys[source]), _packed(places[source])))
        columns = list(zip(*answers)) or [[]] * 4
        return pa.table({
            "number": pa.array(columns[0], pa.int64()),
            "block": pa.array([asked["block"][0].as_py()] * len(answers), pa.int32()),
            "found": pa.array(columns[1], pa.binary()), "keys": pa.array(columns[2], pa.binary()),
            "places": pa.array(columns[3], pa.binary())})

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, documents in _groups(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(documents)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["number", "documents"])

    def parse(bundled: pa.Table, answers: pa.Table) -> pa.Table:
        documents = pa.ipc.open_stream(bundled["documents"][0].as_buffer()).read_all().combine_chunks()
        keys = documents["key"].to_numpy()
        group = _Group(documents["text"].combine_chunks(), blocks)
        content, first = group.contents()
        source_key, source_place = keys[group.row[first]], group.place[first]
        for answer in answers.to_pylist():
            asked = group.asked[group.bounds[answer["block"]]:group.bounds[answer["block"] + 1]]
            found = content[asked[_unpacked([answer["found"]])]]
            source_key[found] = _unpacked([answer["keys"]])
            source_place[found] = _unpacked([answer["places"]])
        return _factors(group, keys, source_key[content], source_place[content])

    asked = rows.mapInArrow(ask, "number long, block int, hashes binary, keys binary, places binary")
    answers = asked.groupBy("block").applyInArrow(
        look_up, "number long, block int, found binary, keys binary, places binary")
    parsed = (rows.mapInArrow(bundle, "number long, documents binary").groupBy("number")
              .cogroup(answers.groupBy("number"))
              .applyInArrow(parse, "key long, n_words long, n_removed long, passages array<struct<start: long, "
                                   "words: long, source: long, source_start: long>>, kept string"))
    return parsed.select(F.when(F.col("key") != int(NO_KEY), F.col("key")).cast(docs.schema[key].dataType).alias(key),
                         "n_words", "n_removed", "passages", "kept")


def _factors(group: _Group, keys: np.ndarray, source_key: np.ndarray, source_place: np.ndarray) -> pa.Table:
    """Parses the documents of a group, given the earliest place of every window's content."""
    known = source_key < keys[group.row]
    goes_on = np.zeros(len(known), bool)
    goes_on[1:] = (known[1:] & known[:-1] & (np.diff(group.row) == 0) & (np.diff(source_key) == 0)
                   & (np.diff(source_place) == 1))
    start = np.flatnonzero(known & ~goes_on)
    last = np.flatnonzero(known & ~np.append(goes_on[1:], False))
    row, size = group.row[start], last - start + WINDOW
    before = np.cumsum(group.sizes) - group.sizes
    word = before[row] + group.place[start]
    depth = np.zeros(int(group.sizes.sum()) + 1, np.int64)
    np.add.at(depth, word, 1)
    np.add.at(depth, word + size, -1)
    removed = np.cumsum(depth)[:-1] > 0
    total = np.concatenate(([0], np.cumsum(removed)))
    passages = pa.StructArray.from_arrays(
        [pa.array(a, pa.int64()) for a in (group.place[start], size, source_key[start], source_place[start])],
        names=["start", "words", "source", "source_start"])
    kept, end = [], 0
    for chunk, words in zip(group.chunks, group.words):
        kept += _joined(chunk, *words, ~removed[end:end + words[0][-1]])
        end += words[0][-1]
    return pa.table({
        "key": pa.array(keys), "n_words": pa.array(group.sizes),
        "n_removed": pa.array(total[before + group.sizes] - total[before]),
        "passages": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(keys) + 1)), pa.int32()), passages),
        "kept": pa.array(kept, pa.string())})


def _joined(texts: Texts, first: np.ndarray, start: np.ndarray, end: np.ndarray, keep: np.ndarray) -> list[str]:
    """The kept words of each row, joined by single spaces."""
    start, end = start[keep], end[keep]
    first = np.concatenate(([0], np.cumsum(keep)))[first]
    # One byte more for each word: the space after it, or nothing at the end of the texts.
    size = end - start + 1
    bounds = np.concatenate(([0], np.cumsum(size)))
    take = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)
    data = np.append(texts.data, np.uint8(32))[take]
    data[bounds[1:] - 1] = 32
    data = data.tobytes()
    return [data[a:max(a, b - 1)].decode() for a, b in zip(bounds[first[:-1]], bounds[first[1:]])]
