"""The corpus operators against brute force and exact round trips. All texts are made up."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.llm import (byte_bpe, decontaminate, interpolated_lm, ngram_join, private_data, quality_rules,
                         quoted_replies, token_counts, toxicity, url_rules)

ODD = [None, "", " \n\t", "one", "A b C d e", "a b c d e", "é ß\nñ é ß", "x " * 3000, "tab\tand  two\n\nbreaks ", "a b c d e"]
WORDS = "alpha beta gamma delta omega sigma kappa theta lambda epsilon zeta iota".split()


def _text(seed: int, size: int) -> str:
    digest = hashlib.sha512(str(seed).encode()).digest() * (size // 64 + 1)
    return " ".join(WORDS[b % len(WORDS)] + str(b % 7) for b in digest[:size])


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *(_text(i, 60) for i in range(20)), *(_text(3, 60).replace("alpha", "changed", k % 2) + f" end{k}" for k in range(6))]
    rows = [(i, text, "en", "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _words(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_classes_equal_all_pairs(docs, empty):
    sets = {}
    for row in docs.collect():
        words = _words(row.text)
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.similar_classes(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.similar_classes(empty).count() == 0


@pytest.mark.parametrize("block_rows", [256, 5])
def test_similar_documents_count_every_link(spark, monkeypatch, block_rows):
    """Near copies of one made-up text, and copies of some: each counts all that it resembles."""
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    texts = [" ".join(_text(7, 60).split()[:60 - k % 12]) + f" end{k}" for k in range(24)]
    texts += [texts[0], texts[5], _text(8, 60), _text(8, 60), _text(9, 60), ""]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    expected = {a: sum(a != b and bool(x) and 100 * len(x & y) >= 80 * len(x | y) for b, y in enumerate(sets))
                for a, x in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").checkpoint()
    assert {r.doc_id: r.n_links for r in ngram_join.similar_classes(docs).collect()} == expected


def test_byte_bpe_equals_the_library_and_round_trips(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        codec = byte_bpe.ByteBpe.from_file(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(docs)).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(empty).count() == 0
    piece = byte_bpe.GrowingPiece(codec, b" there")
    piece.append(b"fore")
    piece.replace(3, 4, b"xy")
    assert piece.ids() == list(codec.encode_piece(piece.data.decode()))


def test_token_counts_equal_the_library(docs):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(library.encode(row.text or ""))


def test_language_model_counts_training_texts_only(docs, empty):
    rows = interpolated_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    texts = {r.doc_id: [*_words(r.text), None] for r in docs.collect()}
    seen = Counter(w for i, words in texts.items() if i % 4 for w in words)
    assert {r.train_tokens for r in rows} == {sum(seen.values())}
    assert {r.doc_id: r.n_known for r in rows} == {i: sum(w in seen for w in words) for i, words in texts.items()}
    assert all(r.score <= 0 for r in rows)
    assert interpolated_lm.score_texts(empty, F.lit(True)).count() == 0


def test_toxicity_learns_a_marking_word(spark):
    # "grobian" stands for an insult; the texts are made up.
    rows = [(i, _text(i, 40) + (" grobian" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(frame, frame.where("doc_id < 300"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 300"), weights).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 95
    assert toxicity.score_toxicity(frame.limit(1).withColumn("text", F.lit(None).cast("string")), weights).first().score < 0.5


def test_toxicity_learns_from_two_texts():
    examples = [(np.array([k % 50], np.int32), 0) for k in range(400)] + [(np.array([77], np.int32), 1)] * 2
    slots, values = toxicity._follow_the_leader(examples, passes=4)
    assert values[slots == 77].sum() > 0


def test_leaks_are_found_after_edits(spark, docs):
    item = _text(77, 40)
    edited = item.split()
    edited[10], edited[25] = "other", "words"
    rows = [(1, _text(5, 90) + " " + item.upper() + ". " + _text(6, 90)), (2, _text(8, 50) + " " + " ".join(edited)),
            (3, _text(9, 200)), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id int, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_by_any_intact_run(spark):
    # Made-up copy: an edit in each stretch of six words leaves only short runs intact.
    item = _text(78, 40)
    edited = item.split()
    for k in (5, 11, 17, 23, 29, 35, 38):
        edited[k] = f"edit{k}"
    rows = [(1, " ".join([_text(10, 60), *edited, _text(11, 60)])), (2, _text(12, 200))]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id int, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_url_rules_take_the_longest(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.EXAMPLE.com/en/x?y"), (2, "http://badexample.com/en/"), (3, "http://example.com"),
                                   (4, None), (4, "no address")], "page_id long, url string")
    found = [(r.page_id, r.rule, r.verdict) for r in url_rules.judge_addresses(pages, rules).orderBy("page_id").collect()]
    assert found == [(1, "example.com/en/", "block"), (2, "com/", "allow"), (3, None, "allow"), (4, None, "allow"), (4, None, "allow")]


def test_private_data_is_replaced(spark):
    # The address, card and phone numbers are made up; "zorro" stands beside one address only.
    texts = [f"{_text(i, 12)} zorro ab.c@mail.example.org {_text(i + 50, 12)}" for i in range(6)]
    texts += ["é 4111 1111 1111 1111 and 1.2.3.4 or 1.2.3.400, +1 (555) 010-9999", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in private_data.redact(frame).collect()}
    assert redacted[6] == "é [CARD] and [IP] or 1.2.3.400, [PHONE]" and redacted[7] is None and redacted[8] == ""
    assert all("zorro" not in redacted[i] and "[EMAIL]" in redacted[i] for i in range(6))


def test_copies_do_not_hide_a_revealing_name(spark):
    # Made-up address and name; one text with both and one with the name alone are copied often.
    texts = [f"{_text(i, 12)} zorro ab.c@mail.example.org {_text(i + 50, 12)}" for i in range(10)]
    texts += texts[:1] * 300 + [f"{_text(90, 12)} zorro {_text(91, 12)}"] * 300
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert private_data.redact(frame).where("text like '%zorro%'").count() == 0


def test_surroundings_differ_despite_a_common_phrase(spark):
    # Made-up addresses and names. Each name has three texts, which share a phrase; "nearby" has near copies of one text.
    phrase = "please write soon to"
    texts = [f"{_text(100 + 3 * n + i, 6)} {phrase} name{n}x n{n}@mail.example.org {_text(400 + 3 * n + i, 5)}"
             for n in range(40) for i in range(3)]
    copy = _text(99, 14).split()
    texts += [" ".join([*copy[:7], "nearby", "near@mail.example.org", *copy[7:7 + i], f"edit{i}", *copy[8 + i:]]) for i in range(5)]
    redacted = private_data.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert redacted.where("text rlike 'name[0-9]+x'").count() == 0
    assert redacted.where("text like '%nearby%'").count() == 5


def test_replies_are_linked_to_the_quoted_message(spark):
    rows = [(1, 0, "Hello there"), (1, 1, "> hello   there\nFine"), (1, 2, ">Fine\n>> Hello there\nGood"), (1, None, None)]
    found = quoted_replies.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("user")))
    assert [(r.turn, r.reply_to, r.depth, r.text) for r in found.collect() if r.turn is not None] == [
        (0, None, 0, "Hello there"), (1, 0, 1, "Fine"), (2, 1, 2, "Good")]


def test_repeated_lines_count_for_all_their_writers(spark):
    # Made-up chat turns.
    rows = [(1, 0, "ok\nthanks\nfirst"), (1, 1, "ok\nthanks\nsecond"), (1, 2, "ok"), (1, 3, "> ok\n> thanks\n> second\nyes"),
            (2, 0, "a\nb\nc"), (2, 1, "a"), (2, 2, "b"), (2, 3, "> a\n> b\n> c\nyes"), (2, 4, "> a\na"), (2, 5, "> yes\n> a")]
    found = quoted_replies.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("user")))
    assert {(r.conv_id, r.turn): r.reply_to for r in found.collect() if r.reply_to is not None} == {
        (1, 3): 1, (2, 3): 0, (2, 4): 1, (2, 5): 4}


def test_long_threads_lead_to_their_first_message(spark):
    rows = [(c, t, f"> line {t - 1}\nline {t}" if t else "line 0") for c, size in ((1, 40), (2, 1), (3, 2), (4, 7)) for t in range(size)]
    found = quoted_replies.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("user")))
    assert sorted((r.conv_id, r.turn, r.thread, r.depth) for r in found.collect()) == [(c, t, 0, t) for c, t, _ in rows]
    assert quoted_replies.link_replies(found.limit(0)).count() == 0


def test_quality_cutoffs_spare_good_documents(spark, docs):
    rows = [(i, (_text(i, 50) if i % 5 else "### ".join(_text(i, 50).split())), "en", int(i % 5 > 0)) for i in range(5000)]
    measured = quality_rules.measure_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int"))
    judged = quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, rate=0.02)).where("not base_failed")
    wrong = judged.where("kept <> (quality = 1)").count()
    assert wrong == 0 and judged.count() > 1000
    odd = quality_rules.measure_texts(docs).where("doc_id in (0, 1, 2)").collect()
    assert all(r.n_words == r.n_lines == 0 for r in odd)


@pytest.mark.parametrize("k,n,p,expected", [(0, 100, 0.01, 0.99 ** 100), (1, 50, 0.1, 0.9 ** 50 + 5 * 0.9 ** 49), (5, 10, 0.1, 1.0)])
def test_binomial_tail(k, n, p, expected):
    assert quality_rules.binomial_at_most(k, n, p) == pytest.approx(expected)


def test_frequent_runs_are_no_seeds(spark):
    # Made-up texts: "one of the" is in all of them, an edited copy of the item in one.
    item = _text(79, 30) + " one of the " + _text(80, 27)
    edited = [w if k % 5 else f"edit{k}" for k, w in enumerate(item.split())]
    rows = [(i, f"{_text(100 + i, 30)} one of the {_text(200 + i, 30)}") for i in range(50)]
    frame = spark.createDataFrame([*rows, (50, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "one of the"), (9, None)], "item_id int, text string")
    segments = decontaminate.item_segments(items)
    common = int(segments.where("item = 8").first().grams[0])
    seeds = decontaminate.rare_seeds(frame, segments, 0.6).collect()
    assert {s.item for s in seeds if s.gram == common} == {8}  # an item without any other run
    found = decontaminate.find_leaks(frame, items).collect()
    assert {r.doc_id for r in found if r.item_id == 7} == {50}
    assert {r.doc_id for r in found if r.item_id == 8} >= set(range(50))
