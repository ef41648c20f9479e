"""Typed records straight from papers, and an audit of the evidence table against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.functions import rules as R
from litmine.operators import curate as C
from litmine.operators import extract as X
from litmine.operators.typed import gestational_day, typed_records

AS_EXTRACTED = ("study_id", "source", "confidence", "notes")


def typed_extraction(papers: DataFrame) -> DataFrame:
    """``pos`` and the 41 fields of each paper's record: numbers, booleans and texts, null
    where the paper says nothing. Ligand and payload are then the text ``none``."""
    def typed(name: str) -> Column:
        value = F.col(name)
        if name in AS_EXTRACTED:
            return value
        if name in ("doi", "pmid", "pmcid", "year"):
            value = F.nullif(X.utrim(value), F.lit(""))
        value = F.nullif(value, F.lit(S.NOT_MENTIONED))
        if name == "year":
            return R.extract(value, r"^([0-9]{4})(?![0-9])").try_cast("int")
        if name in S.NUMERIC_FIELDS:
            return value.try_cast("double")
        return value == "TRUE" if name in S.BOOLEAN_FIELDS else value

    return X.extract_records(papers).select("pos", *(typed(name).alias(name) for name in S.RECORD_FIELDS))


def audit_records(records: DataFrame, papers: DataFrame) -> DataFrame:
    """(ord, field, recorded, stated, verdict) for seven fields of each record with a paper.

    The verdict is ``agree`` or ``differ`` where both the record and its paper have a value, else
    ``only_record``, ``only_paper`` or ``neither``. A record's paper is the one kept for its PMID.
    """
    recorded = typed_records(records).select(
        "ord", C.trimmed_pmid(F.col("pmid")).alias("pmid"), "translocation_detected", "translocation_pct",
        "placental_accumulation", "surface_charge_cat", "zeta_potential_mV", "exposure_duration_h",
        gestational_day(F.col("gestational_stage")).alias("gestational_day"))
    papers = C.distinct_papers(papers)
    sources = C.dedupe_papers(papers).join(recorded.select("pmid"), "pmid", "left_semi")
    texts = X.with_paper_text(papers.drop("pmid").join(sources, "pos"))
    text = F.col("text")
    crossing, charge = X.assert_translocation(text), X.measure_charge(text)
    stated = texts.select("pmid", F.struct(
        crossing["translocation_detected"].alias("translocation_detected"),
        crossing["translocation_pct"].cast("double").alias("translocation_pct"),
        X.assert_accumulation(text).alias("placental_accumulation"),
        charge["surface_charge_cat"].alias("surface_charge_cat"),
        charge["zeta_potential_mV"].cast("double").alias("zeta_potential_mV"),
        X.measure_duration(text).cast("double").alias("exposure_duration_h"),
        gestational_day(X.classify_stage(text)).alias("gestational_day")).alias("stated"))

    def compared(field: str) -> Column:
        ours, theirs = F.col(field), F.col(f"stated.{field}")
        verdict = (F.when(ours.isNull() & theirs.isNull(), "neither").when(theirs.isNull(), "only_record")
                   .when(ours.isNull(), "only_paper").when(ours == theirs, "agree").otherwise("differ"))
        return F.struct(F.lit(field).alias("field"), ours.cast("string").alias("recorded"),
                        theirs.cast("string").alias("stated"), verdict.alias("verdict"))

    fields = [c for c in recorded.columns if c not in ("ord", "pmid")]
    return (recorded.join(stated, "pmid").select("ord", F.explode(F.array(*map(compared, fields))).alias("f"))
            .select("ord", "f.*"))


def agreement(audit: DataFrame) -> DataFrame:
    """How many records of an audit have each verdict, per field."""
    return audit.groupBy("field", "verdict").agg(F.count("*").alias("n_records"))
