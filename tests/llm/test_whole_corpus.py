"""Ranked search, hash trees, shared passages and language-model scores against brute force. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.llm import hash_tree, interpolated_lm, ranked_search, shared_passages

ODD = [None, "", " \t\n", "one", "Ärger ärger A-b c_d", "tab\tand  two\n\nbreaks ", "long " * 40_000, "x" * 300_000]
# Further columns have the names that the operators use for their own.
COLUMNS = "doc_id long, text string, source string, key string, node string, path string, score string, kept string"


def _texts():
    rng = random.Random(5)
    passage = [" ".join(f"w{rng.randrange(60)}" for _ in range(n)) for n in (12, 13, 14, 40)]
    for i in range(120):
        words = [f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.randrange(60))]
        words.insert(rng.randrange(len(words) + 1), passage[i % 4])
        if i % 9 == 0:
            words += passage
        yield " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *_texts(), "the same text for all of them " * 3]
    texts += texts[-1:] * 30
    rows = [(7 * i % 1009, text, None if i % 5 == 0 else f"s{i % 3}" if i % 7 else f"é{i}", *"knpsk") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4, "doc_id").checkpoint()


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_ranked_search_equals_scoring_every_document(spark, docs, monkeypatch):
    items = [(1, "w1 w2 W3, w3 w399"), (2, None), (3, "--"), (4, "ärger one"), (4, "unheard-of"), (None, "same text w7"), (5, "w5")]
    items = spark.createDataFrame(items, "item_id int, text string").withColumn("key", F.lit("k"))
    texts = {r.doc_id: Counter(_terms(r.text)) for r in docs.collect()}
    n, words = sum(map(bool, texts.values())), sum(sum(t.values()) for t in texts.values())
    holders = Counter(term for t in texts.values() for term in t)
    asked = {}
    for r in items.collect():
        asked.setdefault(r.item_id, Counter()).update(_terms(r.text))
    expected = set()
    for item, terms in asked.items():
        scores = []
        for key, text in texts.items():
            damping = 75 + 25 * sum(text.values()) * n // words
            score = sum(repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                        * (10**9 * text[term] // (1000 * text[term] + 12 * damping)) for term, repeats in terms.items() if text[term])
            scores += [(-score, key)] * (score > 0)
        expected |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:20], 1)}
    assert {tuple(r) for r in ranked_search.rank_documents(docs, items).collect()} == expected
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    monkeypatch.setattr(ranked_search, "STRETCH", 8)
    assert {tuple(r) for r in ranked_search.rank_documents(docs, items).collect()} == expected


def test_search_finds_rows_without_key_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    found = ranked_search.rank_documents(docs, items, top=3).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 2), (2, 2), (3, None)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def _tree(nodes):
    """The top of some nodes and, for each, its siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        nodes = [hashlib.sha256("".join(nodes[i:i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def _leaf(*values):
    fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return hashlib.sha256("".join(fields).encode()).hexdigest()


def _manifest(rows, frame):
    """Checks the manifest of (doc_id, source, text) rows against the tree built in memory."""
    groups = {}
    for key, source, text in sorted(rows, key=lambda r: (r[0], _leaf(*r))):
        groups.setdefault(source, []).append((key, _leaf(key, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([leaf for _, leaf in groups[name]]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    expected = sorted((key, leaf, trees[name][0], root, path + upper) for name, upper in zip(names, above)
                      for (key, leaf), path in zip(groups[name], trees[name][1]))
    manifest = hash_tree.build_manifest(frame, hash_tree.leaf_hash(F.col("doc_id"), F.col("source"), F.col("text")),
                                        text=F.length("text"))
    found = manifest.withColumn("folded", hash_tree.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == expected
    assert {r.folded for r in found} == {root}


def test_manifest_equals_a_tree_in_memory(docs):
    _manifest([(r.doc_id, r.source, r.text) for r in docs.collect()], docs)


@pytest.mark.parametrize("size", [1, 16, 17, 256, 257, 4097])
def test_manifest_of_one_large_group(spark, size):
    rows = [(i, None, "same") for i in range(size)]
    _manifest(rows, spark.createDataFrame(rows, "doc_id long, source string, text string"))


def test_changed_rows_do_not_lead_to_the_root(docs):
    leaf = hash_tree.leaf_hash(F.col("text"))
    manifest = hash_tree.build_manifest(docs, leaf, changed=hash_tree.leaf_hash(hash_tree.lower_ascii(F.col("text"))))
    wrong = manifest.where(hash_tree.folded_root(F.col("changed"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7 * 4]  # the only text with capitals
    assert hash_tree.build_manifest(docs.limit(0), leaf).count() == 0


def test_passages_equal_looking_up_every_window(docs, monkeypatch):
    monkeypatch.setattr(shared_passages, "GROUP_BYTES", 3000)
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i:i + 13]), key)
    removed = 0
    for r in shared_passages.find_passages(docs).collect():
        text = words[r.doc_id]
        gone = {k for i in range(len(text) - 12) if first[tuple(text[i:i + 13])] < r.doc_id for k in range(i, i + 13)}
        assert (r.n_words, r.n_removed) == (len(text), len(gone))
        assert r.kept == " ".join(word for i, word in enumerate(text) if i not in gone)
        for p in r.passages:
            assert p.source < r.doc_id and p.words >= 13
            assert text[p.start:p.start + p.words] == words[p.source][p.source_start:p.source_start + p.words]
        removed += len(gone)
    assert removed > 1000
    assert shared_passages.find_passages(docs.limit(0)).count() == 0


def test_rows_without_key_come_after_all_others(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (None, text)], "doc_id int, text string")
    found = shared_passages.find_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 20), (0, 20), (3, 0), (3, 0)]


def test_language_model_scores_equal_the_formula(spark, monkeypatch):
    weight = 0.3
    monkeypatch.setattr(interpolated_lm, "_weights", lambda held_out, mass: np.where(np.arange(32) > 0, weight, 0.0))
    rnd = random.Random(8)
    texts = {i: " ".join(rnd.choices("abcdefghij", weights=range(1, 11), k=rnd.randrange(40))) for i in range(60)}
    texts |= {61: "a b new a", 62: "", 63: "j " * 5000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    learned = [[None, *t.split(), None] for i, t in texts.items() if i % 5]
    words = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    mass = sum(words.values()) + 0.1 * (len(words) + 1)
    for row in interpolated_lm.score_texts(frame, F.col("doc_id") % 5 != 0).collect():
        tokens = [None, *texts[row.doc_id].split(), None]
        expected = base = 0.0
        for before, word in zip(tokens, tokens[1:]):
            plain, seen = (words[word] + 0.1) / mass, words[before]
            base += math.log10(plain)
            expected += math.log10((1 - weight) * plain + weight * pairs[before, word] / seen if seen else plain)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(expected, abs=2e-6 * len(tokens))
