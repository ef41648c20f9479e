"""Prepares a corpus for training: five stages from raw documents to tokens.

Each stage works on what the one before it kept, written as Parquet. ``run`` applies all of
them to the documents of a folder and returns the encoded ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm import byte_bpe, decontaminate, ngram_join, private_data, quality_rules
from litmine.session import materialize, scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality rules reject.

    Null and empty texts have too few words and go. Columns keep their values, whatever their names."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    counts = materialize(quality_rules.measure_texts(docs.select("doc_id", "lang", "text")).drop("text"))
    cutoffs = quality_rules.learn_cutoffs(counts.join(labels, "doc_id"))
    # Own names for all columns, because the rules add some and need those of other columns.
    own = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    renamed = docs.select("lang", *(F.col(f"`{name}`").alias(alias) for name, alias in own.items()))
    judged = quality_rules.judge(quality_rules.measure_texts(renamed, own["text"]), cutoffs)
    return judged.where("kept").select(*(F.col(alias).alias(name) for name, alias in own.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of similar ones.

    Documents without words are similar to none and stay."""
    classes = ngram_join.similar_classes(docs)
    dropped = classes.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that contain a benchmark item. Null and empty texts contain none."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontaminate.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data, and words that reveal it, by placeholders. Null and empty texts stay."""
    return private_data.redact(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text; null and empty texts have none."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", redact_private_data),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents of ``folder`` that every stage keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
