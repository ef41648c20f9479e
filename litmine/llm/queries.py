"""The corpus operators applied to whole tables of a folder of Parquet files.

Each function takes a session and the folder. It calls one operator with the settings for
production and reduces the operator's texts, spans and token lists to columns that are easy to
compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm import (byte_bpe, decontaminate, hash_tree, interpolated_lm, ngram_join, private_data,
                         quality_rules, ranked_search, shared_passages, token_counts, toxicity, url_rules)
from litmine.session import materialize

# Host, path and verdict of the rules for the pages table.
ADDRESS_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                 ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """A fixed share of the documents, chosen by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word sequences."""
    return ngram_join.similar_classes(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of held-out documents are not used."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~_held_out(5))
    weights = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, weights).select(
        "doc_id", _held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with changes, and how much of it."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents).select("doc_id", "token_ids"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_rules.judge_addresses(_table(spark, folder, "pages"), rules)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = private_data.find_private(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS),
        F.sha2(listed(of(*private_data.KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; held-out documents are not learned from."""
    documents = _table(spark, folder, "documents")
    scores = interpolated_lm.score_texts(documents, ~_held_out(10))
    return scores.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(quality_rules.measure_texts(documents).drop("text"))
    cutoffs = quality_rules.learn_cutoffs(measured.join(_table(spark, folder, "labels"), "doc_id"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the hash tree, and whether it still leads to the root after a
    fifth of the texts have been put in lower case."""
    documents = _table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return hash_tree.leaf_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.when(_held_out(5), leaf(hash_tree.lower_ascii(F.col("text"))))
    manifest = hash_tree.build_manifest(documents, leaf(F.col("text")), changed=changed)
    folded = manifest.withColumn("folded_root", hash_tree.folded_root(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", hash_tree.proof_hash(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of an earlier one, and a digest of the rest."""
    found = shared_passages.find_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
