"""Jobs that build, score and rank candidate experiment designs with the closed-form scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import design as D
from litmine.operators.findings import nearest_records
from litmine.operators.frontier import unbeaten_designs
from litmine.operators.typed import typed_records
from litmine.sources import tables

GRID_COLUMNS = ["design_id", "surface_coating", "targeting_ligand", "therapeutic_payload",
                "size_nm", "surface_charge_cat", "gd", "dose_value", "zeta_potential_mV"]


def _scored(spark, folder, preset="analysis") -> DataFrame:
    return D.scored_grid(tables.study_records(spark, folder), tables.grid_factors(spark, folder), preset)


def preset_grid(spark: SparkSession, folder: str, preset: str = "analysis") -> DataFrame:
    return D.design_grid(tables.grid_factors(spark, folder), preset).select(*GRID_COLUMNS)


def liposome_grid(spark, folder):
    return preset_grid(spark, folder, "liposome")


def gold_grid(spark, folder):
    return preset_grid(spark, folder, "gold")


def closed_form_grid_scores(spark, folder, preset: str = "analysis"):
    return _scored(spark, folder, preset).select("design_id", "accum", "trans", "tox", "score")


def design_scores(spark, folder, preset: str = "analysis"):
    return _scored(spark, folder, preset).select("design_id", "score")


def best_designs(spark, folder, preset: str = "analysis", k: int = 20):
    return D.top_designs(_scored(spark, folder, preset), k).select("rank", "design_id", "score")


def best_distinct_designs(spark, folder, preset: str = "analysis", k: int = 15):
    return D.top_distinct_designs(_scored(spark, folder, preset), k).select(
        "rank", "design_id", "score")


def day_averaged_scores(spark, folder, preset: str = "gold"):
    return D.collapse_factor(_scored(spark, folder, preset)).select(
        "surface_coating", "targeting_ligand", "therapeutic_payload", "size_nm",
        "surface_charge_cat", "dose_value", "zeta_potential_mV", "score", "accum", "trans", "tox")


def level_ranking(spark, folder, preset: str = "analysis"):
    return D.rank_levels(_scored(spark, folder, preset), tables.grid_factors(spark, folder), preset)


def best_design_per_coating(spark, folder, preset: str = "analysis"):
    return D.best_per_coating(_scored(spark, folder, preset)).select(
        "surface_coating", "rank", "design_id", "score", "accum", "trans", "tox")


def coating_ligand_matrix(spark, folder, preset: str = "analysis"):
    return D.interaction_matrix(_scored(spark, folder, preset))


def scaled_outcome_matrices(spark, folder):
    """Share of each outcome per coating and ligand, scaled so that 1 is the best cell."""
    cells = D.outcome_cells(typed_records(tables.study_records(spark, folder)))
    return D.scale_matrix(cells, F.col("measure") != "placental_accumulation", by=("measure",))


def untested_pairs(spark, folder):
    """Coating and ligand pairs that nobody has tried on gold, best predicted score first."""
    return D.untested_pairs(_scored(spark, folder), tables.study_records(spark, folder),
                            tables.measured_designs(spark, folder), tables.design_requests(spark, folder))


def outcome_lookup(spark, folder, preset: str = "analysis"):
    return D.prediction_lookup(_scored(spark, folder, preset))


def design_grades(spark, folder, preset: str = "analysis"):
    return D.grade_designs(_scored(spark, folder, preset))


def day_and_dose_modifiers(spark, folder):
    return D.level_modifiers(tables.study_records(spark, folder)).select(
        "factor", "level", "accum_pct", "trans_pct", "tox_pct")


def one_factor_sweep(spark, folder):
    return D.sensitivity_sweep(tables.study_records(spark, folder), tables.grid_factors(spark, folder))


def sweep_ranges(spark, folder):
    return D.sensitivity_ranges(one_factor_sweep(spark, folder))


def observed_versus_predicted(spark, folder):
    return D.compare_observed(tables.measured_designs(spark, folder), _scored(spark, folder))


def answered_requests(spark, folder):
    raw = tables.study_records(spark, folder)
    gf = tables.grid_factors(spark, folder)
    lookup = D.prediction_lookup(D.scored_grid(raw, gf, "analysis"))
    return D.request_answers(tables.design_requests(spark, folder), lookup,
                             D.level_modifiers(raw), D.size_labels(gf))


def unbeaten_gold_designs(spark, folder):
    """Gold designs that no other design beats, however the three outcomes are weighed."""
    return unbeaten_designs(_scored(spark, folder, "gold")).select("design_id", "accum", "trans", "tox", "score")


def evidence_for_requests(spark, folder):
    """The gold records closest to each requested design, to judge its prediction by."""
    requests = tables.design_requests(spark, folder).dropDuplicates(["request_id"])
    return nearest_records(requests, typed_records(tables.study_records(spark, folder)))
