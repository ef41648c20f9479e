"""The corpus pipeline from raw documents to tokens, and limits of its helpers. All texts are made up."""

import random
import time

import numpy as np
import pytest

import corpus_pipeline
from litmine.llm.corpus_grams import pack_counts, unpack_counts
from litmine.llm.private_data import entity_spans


def _prose(seed, size=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(size))


@pytest.fixture
def folder(spark, tmp_path):
    leaked = _prose(900, 30)
    texts = {i: _prose(i) for i in range(1, 40)} | {
        50: _prose(1) + " more", 51: f"{_prose(51)} {leaked} {_prose(52)}", 52: "too short", 53: None, 54: "",
        55: _prose(55) + " write to someone@mail.example.org " + _prose(56), 56: "same old words again " * 40}
    # Columns with the names of measures and verdicts must come through unchanged.
    rows = [(i, text, "en", "web", len(text or ""), -i, False, "mine") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words long, "
                                "kept boolean, base_failed string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_drops_what_each_stage_is_for(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(1, 40), 55}
    assert "[EMAIL]" in found[55].text and "example.org" not in found[55].text
    assert all((r.n_words, r.kept, r.base_failed) == (-i, False, "mine") and r.token_ids for i, r in found.items())


def test_stages_accept_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_counts_have_no_limit():
    for counts in ([], [0, 7], [3, 2**32, 2**50]):
        assert unpack_counts(pack_counts(np.array(counts, np.int64))).tolist() == counts


@pytest.mark.parametrize("text", ["7" * 1_000_000 + "@", "a" * 1_000_000 + " @", "a.b-" * 250_000 + "@x"])
def test_long_unbroken_runs_are_searched_quickly(text):
    start = time.perf_counter()
    assert entity_spans(text) == []
    assert time.perf_counter() - start < 5


def test_addresses_can_touch():
    assert entity_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
