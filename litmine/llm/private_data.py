"""Finds personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are recognised by their form;
they are the *protected entities*. Other words can reveal an entity without looking like one: a
name or a nickname that stands beside the same address again and again and hardly anywhere else.
Such words are found by information theory:

* every entity's surroundings are gathered over the whole corpus. A word counts as evidence
  only if it meets the entity in at least three surroundings that differ. Copies of a text
  neither add to them nor take away from them. Surroundings that share most of their words are
  near copies and count as one; those that share only a phrase differ;
* the share of a word's occurrences that stand beside the entity tells how many bits are still
  missing to know the entity from the word. Under half a bit, the word is removed; up to one
  bit, it is generalised to a placeholder. Occurrences between the same words count once, so
  that copies do not weigh here either.

Words are looked up by a filter of fixed size, and only its hits are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.slot_filter import may_contain, slot_filter
from litmine.llm.words import PUNCTUATION, WHITE_SPACE, Texts, Words, mix, text_chunks, words_of
from litmine.operators.components import connected_components
from litmine.session import materialize

KINDS = ("email", "ip", "card", "phone")
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]",
                "generalised": "[TERM]", "removed": ""}
AROUND = 60
LEAST_SURROUNDINGS = 3
NEAR_COPY, MARKS = 0.6, 16
WINDOW_WORDS, WINDOW_SAMPLE = 8, 64
MOST_MISSING_BITS, REMOVED_BELOW_BITS = 1.0, 0.5
SPANS = "array<struct<kind: string, start: int, end: int>>"

# A run of digits, or of an address's first part, that leads to no match from its start leads to
# none from its middle either. So matches begin only where a run does, which keeps long runs fast.
_forms = {kind: re.compile(form) for kind, form in FORMS.items()} | {"ip": re.compile("(?<![0-9])" + FORMS["ip"].replace("+", "++", 1))}
_address = re.compile(FORMS["email"].replace("+@", "++@"))
_new_address = re.compile("(?<![A-Za-z0-9._%+-])" + _address.pattern)
_digit = re.compile("[0-9]")
_WINDOW = np.uint64(0xA0761D6478BD642F)
_not_digits = re.compile("[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _accepted(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found.split("."))
    digits = _not_digits.sub("", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    if kind != "email":
        yield from _forms[kind].finditer(text)
        return
    end = 0
    # The rest of a run can begin an address right after the one before.
    while found := _address.match(text, end) or _new_address.search(text, end):
        yield found
        end = found.end()


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all protected entities in code points, by kind and then start."""
    numbers = _digit.search(text) is not None
    looked_for = (kind for kind, needed in zip(KINDS, ("@" in text, numbers, numbers, numbers and "+" in text)) if needed)
    return [(kind, m.start(), m.end()) for kind in looked_for for m in _matches(kind, text)
            if _accepted(kind, m.group())]


def _places(texts: Texts, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of some words, and the code points of the row where they start and end."""
    characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    row = np.searchsorted(words.first, at, "right") - 1
    offset = characters[texts.bounds[row]]
    return row, characters[words.start[at]] - offset, characters[words.end[at]] - offset


def _windows(words: Words, at: np.ndarray) -> np.ndarray:
    """A hash of each of some words together with the eight words before and after it."""
    row = np.searchsorted(words.first, at, "right") - 1
    total = np.zeros(len(at), np.uint64)
    for k in range(-WINDOW_WORDS, WINDOW_WORDS + 1):
        inside = (at + k >= words.first[row]) & (at + k < words.first[row + 1])
        total = total * _WINDOW + np.where(inside, words.hashes[np.where(inside, at + k, at)], np.uint64(0))
    return mix(total).view(np.int64)


def _surroundings(docs: DataFrame, text: str) -> DataFrame:
    """For each occurrence of an entity, the words up to sixty characters before and after it,
    and the window of each."""
    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [value.as_py() or "" for value in batch.column(text)]
            found = [(value, spans) for value in values if (spans := entity_spans(value))]
            for chunk in text_chunks(pa.array([value for value, _ in found], pa.string())):
                words = words_of(chunk, separators=WHITE_SPACE + PUNCTUATION)
                everything = np.arange(len(words.hashes))
                _, starts, ends = _places(chunk, words, everything)
                windows, terms = _windows(words, everything), words.hashes.view(np.int64)
                rows = []
                for r, (value, spans) in enumerate(found[chunk.first:chunk.first + len(chunk)]):
                    own = slice(words.first[r], words.first[r + 1])
                    for _, start, end in spans:
                        first, after = np.searchsorted(starts[own], (start - AROUND, end))
                        before, last = np.searchsorted(ends[own], (start, end + AROUND), "right")
                        near = own.start + np.concatenate((np.arange(first, before), np.arange(after, last)))
                        rows.append((value[start:end].lower(), terms[near], windows[near]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0] for row in rows], pa.string()),
                     *(pa.array([row[k] for row in rows], pa.list_(pa.int64())) for k in (1, 2))],
                    names=["entity", "terms", "windows"])

    return (docs.select(text).mapInArrow(observe, "entity string, terms array<long>, windows array<long>")
            .where(F.size("terms") > 0).withColumn("entity", F.xxhash64("entity")))


def _different(near: DataFrame) -> DataFrame:
    """Distinct (entity, terms, context) of surroundings; near copies have the same context.

    Of each surrounding, pairs of smallest hashes are its marks. Near copies agree in some of
    them, and each is compared with one other surrounding of the entity for each mark.
    """
    def smallest(seed: int) -> Column:
        return F.array_min(F.transform("terms", lambda term: F.xxhash64(term, F.lit(seed))))

    marks = F.array(*(F.xxhash64(F.lit(k), smallest(2 * k), smallest(2 * k + 1)) for k in range(MARKS)))
    seen = materialize(near.select("entity", F.array_sort(F.array_distinct("terms")).alias("terms")).distinct()
                       .withColumn("node", F.xxhash64("entity", "terms")))
    marked = materialize(seen.select("*", F.explode(marks).alias("mark")))
    first = (marked.groupBy("entity", "mark").agg(F.min(F.struct("node", "terms")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    shared = F.size(F.array_intersect("terms", "first.terms"))
    copies = (marked.join(first, ["entity", "mark"]).where(F.col("node") != F.col("first.node"))
              .where(shared >= NEAR_COPY * (F.size("terms") + F.size("first.terms") - shared))
              .select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct())
    return (seen.join(connected_components(copies), "node", "left")
            .select("entity", "terms", F.coalesce("component", "node").alias("context")))


def _occurrences(docs: DataFrame, text: str, likely: DataFrame, sample: int = 1) -> DataFrame:
    """(term, times): in how many different windows each likely term stands. With ``sample``,
    only the windows of about one hash in so many count."""
    wanted = slot_filter(likely.select("term"))

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(text)):
                words = words_of(chunk, separators=WHITE_SPACE + PUNCTUATION)
                terms = words.hashes.view(np.int64)
                at = np.flatnonzero(may_contain(wanted, terms))
                windows = _windows(words, at)
                kept = windows % sample == 0
                yield pa.RecordBatch.from_arrays([pa.array(terms[at[kept]]), pa.array(windows[kept])],
                                                 names=["term", "window"])

    return (docs.select(text).mapInArrow(observe, "term long, window long").distinct()
            .groupBy("term").agg(F.count("*").alias("times")))


def revealing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, missing_bits) of the words, as hashes, that reveal a protected entity."""
    near = materialize(_surroundings(docs, text))
    evident = (_different(near).select("entity", "context", F.explode("terms").alias("term")).distinct()
               .groupBy("entity", "term").agg(F.count("*").alias("contexts"))
               .where(F.col("contexts") >= LEAST_SURROUNDINGS).select("entity", "term"))
    together = (near.select("entity", F.explode(F.arrays_zip("terms", "windows")).alias("t"))
                .select("entity", F.col("t.terms").alias("term"), F.col("t.windows").alias("window")).distinct()
                .groupBy("entity", "term").agg(F.count("*").alias("together")))
    likely = materialize(evident.join(together, ["entity", "term"]).groupBy("term").agg(F.max("together").alias("together")))

    # Common words are left out by a part of their windows: if that is too many, all are.
    most = F.col("together") * 2 ** MOST_MISSING_BITS
    part = _occurrences(docs, text, likely, WINDOW_SAMPLE)
    likely = materialize(likely.join(part, "term", "left").where(F.coalesce("times", F.lit(0)) <= most).drop("times"))
    missing = F.log2(F.col("times") / F.col("together"))
    return (likely.join(_occurrences(docs, text, likely), "term").where(F.col("times") <= most)
            .select("term", missing.alias("missing_bits")))


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, ``text_hash``, ``spans``) for each row of ``docs``.

    A span has a kind and the code points where it starts and ends (exclusive). Kinds are those
    of :data:`KINDS` and, for revealing words outside such spans, ``generalised`` or ``removed``.
    Null and empty texts have no spans. ``text_hash`` tells rows of equal key apart.
    """
    terms = materialize(revealing_terms(docs, text))
    wanted = slot_filter(terms.select("term"))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [entity_spans(value.as_py() or "") for value in batch.column("text")]
            possible = [[] for _ in spans]
            for chunk in text_chunks(batch.column("text")):
                words = words_of(chunk, separators=WHITE_SPACE + PUNCTUATION)
                hits = np.flatnonzero(may_contain(wanted, words.hashes.view(np.int64)))
                row, starts, ends = _places(chunk, words, hits)
                for r, term, start, end in zip((chunk.first + row).tolist(), words.hashes[hits].view(np.int64).tolist(),
                                               starts.tolist(), ends.tolist()):
                    if not any(start < e and s < end for _, s, e in spans[r]):
                        possible[r].append({"term": term, "start": start, "end": end})
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text_hash"),
                 pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans], _span_type),
                 pa.array(possible, _possible_type)], names=["key", "text_hash", "spans", "possible"])

    kind = dict(rows.dtypes)["key"]
    found = materialize(rows.mapInArrow(
        detect, f"key {kind}, text_hash long, spans {SPANS}, possible array<struct<term: long, start: int, end: int>>"))
    action = F.when(F.col("missing_bits") < REMOVED_BELOW_BITS, "removed").otherwise("generalised")
    more = (found.select("key", "text_hash", F.explode("possible").alias("p"))
            .select("key", "text_hash", "p.*").join(terms, "term")
            .groupBy("key", "text_hash")
            .agg(F.array_sort(F.collect_set(F.struct(action.alias("kind"), "start", "end"))).alias("more")))
    return found.join(more, ["key", "text_hash"], "left").select(
        F.col("key").alias(key), "text_hash",
        F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans"))


_span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_possible_type = pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every private span of the text replaced by its placeholder.

    Of overlapping spans, the one that starts first decides, and all of them go. Null stays null.
    """
    spans = (find_private(docs, key, text).where(F.size("spans") > 0)
             .select(F.col(key).alias("key_"), F.col("text_hash").alias("hash_"), F.col("spans").alias("spans_"))
             .dropDuplicates(["key_", "hash_"]))
    joined = docs.join(spans, [docs[key].eqNullSafe(spans["key_"]), F.xxhash64(docs[text]) == spans["hash_"]], "left")
    joined = joined.select(*(docs[c] for c in docs.columns), "spans_")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value if not spans else _replaced(value, spans) for value, spans in zip(
                batch.column(at).to_pylist(), batch.column("spans_").to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names, at = docs.columns, docs.columns.index(text)
    return joined.mapInArrow(replace, docs.schema)


def _replaced(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], PLACEHOLDERS[span["kind"]]]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]
