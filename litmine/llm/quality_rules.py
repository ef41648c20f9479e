"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Every document gets a few *signals*, shares between 0 and 1 that are high in junk. For each
stratum (language) and signal, a rule rejects the documents whose signal reaches a cutoff.
The cutoffs are learned from labelled documents:

* cutoffs are tried from the most lenient to the strictest. One stays allowed while an exact
  binomial test shows that good documents reach it more rarely than the allowed rate; the
  first failure ends the sequence, so trying many cutoffs needs no correction of its own;
* the error probability is divided among all pairs of stratum and signal (Bonferroni), and
  the allowed rate among the signals of a stratum, so all guarantees hold together;
* among the allowed cutoffs, the most lenient one that catches the most bad documents is
  taken. Where none is allowed or none catches anything, the stratum has no such rule.

Only histograms of the labelled documents are gathered, whose size depends on the number of
strata and not on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.frames import schema_with
from litmine.llm.words import (WHITE_SPACE, Texts, byte_class, ngrams_of, per_row,
                               text_chunks, words_of)
from litmine.session import materialize

SYMBOLS = b"#*$%&|<>"
SIGNALS = ("symbol_share", "repeat_share", "duplicate_line_share", "shouting_share")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_shouted")
STEPS = 100
REPEAT_WINDOW = 5
MOST_BROADCAST_STRATA = 10_000  # about a megabyte; more strata are joined by a shuffle


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of :data:`MEASURES` (long) to each row of ``docs``.

    Words are runs without white space. ``word_chars`` counts code points in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those equal to an earlier line, ``n_repeat_words`` the words in five-word
    windows that occur at least twice in the text, and ``n_shouted`` capitals A to Z and
    exclamation marks. Null and empty texts count zero everywhere. Columns of these names in
    ``docs`` are replaced.
    """
    kept = docs.drop(*MEASURES)
    schema = schema_with(kept, **dict.fromkeys(MEASURES, "long"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            parts = [_measure(chunk) for chunk in text_chunks(column)]
            counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in counts)],
                names=[*batch.schema.names, *MEASURES])

    return kept.mapInArrow(measured, schema)


def _measure(texts: Texts) -> np.ndarray:
    words = words_of(texts, fold=False)
    in_word = ~byte_class(WHITE_SPACE)[texts.data]
    starts_character = (texts.data & 0xC0) != 0x80
    lines, repeated_lines = _lines(texts, words.start)
    capitals = bytes(range(ord("A"), ord("Z") + 1)) + b"!"
    return np.stack([
        np.diff(words.first),
        per_row(in_word & starts_character, texts.bounds),
        per_row(byte_class(SYMBOLS)[texts.data], texts.bounds),
        lines, repeated_lines,
        per_row(_repeated_words(texts, words), words.first),
        per_row(byte_class(capitals)[texts.data], texts.bounds)])


def _keyed(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Hashes that differ between rows: the row stands in the upper bits."""
    bits = np.uint64(max(1, n_rows.bit_length()))
    return (rows.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)


def _lines(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines with a word, and how many of those repeat an earlier line."""
    breaks = np.flatnonzero(texts.data == ord("\n"))
    start = np.union1d(texts.bounds[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.minimum(np.append(start[1:], len(texts.data)), len(texts.data))
    closed = np.zeros(len(texts.data) + 1, bool)
    closed[breaks + 1] = True
    end = end - closed[end]
    has_word = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, start)
    start, end = start[has_word], end[has_word]
    row = np.searchsorted(texts.bounds, start, "right") - 1
    keys = np.sort(_keyed(texts.span_hashes(texts.prefix_hashes(False), start, end), row, len(texts)))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(64 - max(1, len(texts).bit_length()))
    return (np.bincount(row, minlength=len(texts)),
            np.bincount(again.astype(np.int64), minlength=len(texts)))


def _repeated_words(texts: Texts, words) -> np.ndarray:
    """For each word, whether it lies in a window that occurs twice or more in its text."""
    grams, first = ngrams_of(words, REPEAT_WINDOW)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    keys = _keyed(grams, rows, len(texts))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    start = (np.arange(len(keys)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first)))[twice]
    covered = np.zeros(len(words.hashes) + REPEAT_WINDOW, bool)
    for k in range(REPEAT_WINDOW):
        covered[start + k] = True
    return covered[:len(words.hashes)]


def signals() -> dict[str, Column]:
    """The signals as expressions over the measured counts; each is between 0 and 1."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.least(F.try_divide(F.col(part), F.col(whole)), F.lit(1.0)), F.lit(0.0))

    return {"symbol_share": share("n_symbols", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "shouting_share": share("n_shouted", "word_chars")}


def fails_base_rules() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_cutoffs(labelled: DataFrame, good: str = "quality", stratum: str = "lang",
                  rate: float = 0.01, error: float = 0.1) -> DataFrame:
    """Cutoffs (stratum, signal, cutoff) from measured documents with a label.

    ``good`` is 1 for good and 0 for bad documents; other values are left out. All rules of
    a stratum together reject at most the share ``rate`` of its good documents; this holds
    for all strata at once with probability 1 - ``error``. A null stratum is one of its own.
    Without labelled rows there are no cutoffs.
    """
    steps = F.explode(F.array(*(
        F.struct(F.lit(name).alias("signal"), F.ceil(value * STEPS).cast("int").alias("step"))
        for name, value in signals().items())))
    counts = (labelled.where(F.col(good).isin(0, 1))
              .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), steps.alias("s"))
              .groupBy("stratum", "s.signal", "s.step")
              .agg(F.sum("good").cast("long").alias("good"),
                   F.sum(1 - F.col("good")).cast("long").alias("bad")))
    strata = counts.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    counts = counts.crossJoin(strata)
    schema = schema_with(counts.select("stratum"), signal="string", cutoff="double")

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        tests = int(frame["strata"].iloc[0]) * len(SIGNALS)
        cutoff = _choose_cutoff(frame, rate / len(SIGNALS), error / tests)
        found = frame[["stratum", "signal"]].head(0 if cutoff is None else 1)
        return found.assign(cutoff=cutoff)

    return counts.groupBy("stratum", "signal").applyInPandas(choose, schema)


def _choose_cutoff(frame: pd.DataFrame, rate: float, error: float) -> float | None:
    good = np.bincount(frame["step"], frame["good"], minlength=STEPS + 1)
    bad = np.bincount(frame["step"], frame["bad"], minlength=STEPS + 1)
    total, rejected, caught, best = int(good.sum()), 0, 0, None
    for step in range(STEPS, 0, -1):
        rejected += int(good[step])
        if binomial_at_most(rejected, total, rate) > error:
            break
        if bad[step]:
            caught += int(bad[step])
            best = step
    return None if best is None else (best - 1) / STEPS


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p) where k < n * p, exact up to rounding; else 1.

    Below the mean the terms fall towards zero, so the sum ends after about as many terms as
    the standard deviation, whatever ``n`` is.
    """
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > 1e-17 * total and k >= 0:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is kept if it passes the base rules and none of its signals exceeds the
    cutoff of its stratum. Strata without cutoffs have only the base rules.
    """
    limits = (cutoffs.groupBy("stratum")
              .agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("limits_"))
              .withColumnRenamed("stratum", "stratum_"))
    limits = materialize(limits)
    if limits.count() <= MOST_BROADCAST_STRATA:
        limits = F.broadcast(limits)
    rejected = F.lit(False)
    for name, value in signals().items():
        rejected = rejected | F.coalesce(value > F.col("limits_")[name], F.lit(False))
    joined = measured.join(limits, measured[stratum].eqNullSafe(limits["stratum_"]), "left")
    return (joined.withColumn("base_failed", fails_base_rules())
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("stratum_", "limits_"))
