"""Jobs that mine harvested papers field by field (one row per distinct paper)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions import rules as R
from litmine.operators import curate as C
from litmine.operators import extract as X
from litmine.schema import NOT_MENTIONED
from litmine.sources import tables


def _papers_text(spark: SparkSession, folder: str) -> DataFrame:
    return X.with_paper_text(C.distinct_papers(tables.papers(spark, folder)))


def material_per_paper(spark: SparkSession, folder: str) -> DataFrame:
    df = _papers_text(spark, folder)
    m = X.classify_material(F.col("text"))
    return df.select("pos", m["core_material"].alias("core_material"),
                     m["material_class"].alias("material_class"))


def size_per_paper(spark: SparkSession, folder: str) -> DataFrame:
    df = _papers_text(spark, folder)
    return df.select("pos", X.measure_size(F.col("text")).alias("size_nm"))


def _joined(df: DataFrame, col, name: str, default=NOT_MENTIONED) -> DataFrame:
    return df.select("pos", R.join_labels(col, default).alias(name))


def size_methods_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_size_methods(F.col("text")), "size_method")


def shape_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return df.select("pos", X.classify_shape(F.col("text")).alias("shape"))


def coatings_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_coatings(F.col("text")), "surface_coating")


def ligands_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_ligands(F.col("text")), "targeting_ligand", "none")


def payloads_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_payloads(F.col("text")), "therapeutic_payload", "none")


def charge_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    c = X.measure_charge(F.col("text"))
    return df.select("pos", c["surface_charge_cat"].alias("surface_charge_cat"),
                     c["zeta_potential_mV"].alias("zeta_potential_mV"))


def study_models_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_study_models(F.col("text")), "model_type")


def cell_lines_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    c = X.tag_cell_lines(F.col("text"))
    return df.select("pos",
                     R.join_labels(c["cell_line_maternal"], NOT_MENTIONED).alias("cell_line_maternal"),
                     R.join_labels(c["cell_line_fetal"], NOT_MENTIONED).alias("cell_line_fetal"))


def species_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_species(F.col("text")), "species")


def stage_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return df.select("pos", X.classify_stage(F.col("text")).alias("gestational_stage"))


def route_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return df.select("pos", X.classify_route(F.col("text")).alias("exposure_route"))


def dose_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    d = X.measure_dose(F.col("text"), F.col("text_cased"))
    return df.select("pos", d["dose_value"].alias("dose_value"), d["dose_unit"].alias("dose_unit"))


def duration_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return df.select("pos", X.measure_duration(F.col("text")).alias("exposure_duration_h"))


def translocation_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    t = X.assert_translocation(F.col("text"))
    return df.select("pos", t["translocation_detected"].alias("translocation_detected"),
                     t["translocation_pct"].alias("translocation_pct"))


def accumulation_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return df.select("pos", X.assert_accumulation(F.col("text")).alias("placental_accumulation"))


def toxicity_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    t = X.assert_toxicity(F.col("text"))
    return df.select("pos", t["cytotoxicity_observed"].alias("cytotoxicity_observed"),
                     t["cytotoxicity_type"].alias("cytotoxicity_type"))


def detection_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_detection(F.col("text")), "detection_method")


def indirect_effects_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_indirect_effects(F.col("text")), "indirect_effects")


def organs_per_paper(spark, folder):
    df = _papers_text(spark, folder)
    return _joined(df, X.tag_organs(F.col("text")), "maternal_organ_distribution")


def brief_records_of_added_batch(spark, folder):
    """The brief-pack record of each paper of the added batch (first occurrence per PMID)."""
    papers = C.distinct_papers(tables.papers(spark, folder))
    first = C.dedupe_added_batch(papers).select("pos")
    return X.extract_records_brief(papers.join(first, "pos", "left_semi"))


def material_crossing_rates(spark, folder):
    """For each material named by relevant papers: papers, and the share that report
    crossing the placenta (among papers where crossing is stated either way)."""
    papers = C.screen_relevant(tables.papers(spark, folder))
    df = X.with_paper_text(papers)
    t = F.col("text")
    m = X.classify_material(t)
    tr = X.assert_translocation(t)
    per = df.select(m["core_material"].alias("core_material"),
                    tr["translocation_detected"].alias("crossed"))
    return (per.groupBy("core_material")
            .agg(F.count("*").alias("papers"),
                 F.count("crossed").alias("n_known"),
                 F.round(F.avg(F.col("crossed").cast("double")), 3).alias("crossing_rate")))
