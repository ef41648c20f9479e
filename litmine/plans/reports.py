"""Nested report documents and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.operators import curate as C
from litmine.operators import design as D
from litmine.operators import explore as E
from litmine.operators import fulltext as FT
from litmine.plans import design, explore, modelling
from litmine.session import scratch_path
from litmine.sources import tables

# Sections of the published report: the job that fills each and the columns that name its entries.
REPORT_SECTIONS = {
    "day_rates": (explore.outcome_rates_by_day, ["gd"]),
    "band_rates": (explore.outcome_rates_by_band, ["band"]),
    "heatmap": (design.coating_ligand_matrix, ["surface_coating", "targeting_ligand"]),
    "best_per_coating": (design.best_design_per_coating, ["surface_coating"]),
    "sensitivity": (design.one_factor_sweep, ["factor", "level"]),
    "comparison": (design.observed_versus_predicted, ["name"]),
}


def _nest(df: DataFrame, order: list | None = None) -> F.Column:
    """A whole (bounded) result as an array of structs, in a stable order."""
    packed = df.select(F.struct(*df.columns).alias("s"))
    arr = packed.agg(F.collect_list("s").alias("a")).scalar()
    return F.sort_array(arr) if order is None else arr


def design_report(spark: SparkSession, folder: str, preset: str = "analysis",
                  k: int = 20) -> DataFrame:
    """One JSON-ready row per optimisation run: top designs, the top design, level
    rankings and scorer metrics, from the closed-form scorer."""
    raw = tables.study_records(spark, folder)
    gf = tables.grid_factors(spark, folder)
    scored = D.scored_grid(raw, gf, preset)
    top = D.top_designs(scored, k).select("rank", "design_id", "surface_coating",
                                          "targeting_ligand", "therapeutic_payload", "size_nm",
                                          "surface_charge_cat", "accum", "trans", "tox", "score")
    levels = D.rank_levels(scored, gf, preset)
    metrics = modelling.closed_form_fold_metrics(spark, folder).filter(F.col("fold").isNull())
    return spark.range(1).select(
        F.lit(preset).alias("preset"),
        F.try_element_at(_nest(top), F.lit(1)).alias("top_design"),
        _nest(top).alias("top_designs"),
        _nest(levels.select("factor", "rank", "level", "mean_score")).alias("level_rankings"),
        _nest(metrics.select("target", "model", "accuracy", "auc", "f1", "acc_std"))
        .alias("model_metrics"))


def gold_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The gold analysis document: scorer metrics, day and band rates, the coating x ligand
    matrix, best design per coating, sweeps and their ranges, the lookup and modifiers."""
    raw = tables.study_records(spark, folder)
    gf = tables.grid_factors(spark, folder)
    scored = D.scored_grid(raw, gf, "analysis")
    sweep = D.sensitivity_sweep(raw, gf)
    metrics = modelling.closed_form_fold_metrics(spark, folder).filter(F.col("fold").isNull())
    return spark.range(1).select(
        _nest(metrics.select("target", "model", "accuracy", "auc", "f1", "acc_std")).alias("models"),
        _nest(E.rates_by_day(raw)).alias("day_rates"),
        _nest(E.rates_by_stage_band(raw)).alias("band_rates"),
        _nest(D.interaction_matrix(scored)).alias("interaction_matrix"),
        _nest(D.best_per_coating(scored).select("rank", "surface_coating", "targeting_ligand",
                                                "therapeutic_payload", "design_id", "score",
                                                "accum", "trans", "tox")).alias("best_per_coating"),
        _nest(sweep).alias("sweep"),
        _nest(D.sensitivity_ranges(sweep)).alias("sweep_ranges"),
        _nest(D.prediction_lookup(scored)).alias("lookup"),
        _nest(D.level_modifiers(raw)).alias("modifiers"),
        _nest(D.compare_observed(tables.measured_designs(spark, folder), scored)).alias("observed"))


def published_numbers(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the analysis report as one JSON document and return every number found in it.

    Each section has one row per level or pair of levels, so the document stays small. Rows are
    (section, entry, measure, value), read back from the written document.
    """
    path = out_path or scratch_path(spark, "report")
    document = spark.range(1).select(*(_nest(job(spark, folder)).alias(name)
                                       for name, (job, _) in REPORT_SECTIONS.items()))
    (document.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
     .coalesce(1).write.text(path))
    written = spark.read.schema(document.schema).json(path)
    found = None
    for name, (_, keys) in REPORT_SECTIONS.items():
        rows = written.select(F.explode(name).alias("row")).select("row.*")
        entry = F.concat_ws(",", *(F.regexp_replace(F.col(k).cast("string"), r"\.0$", "")
                                   if isinstance(rows.schema[k].dataType, T.NumericType) else F.col(k) for k in keys))
        numbers = F.explode(F.array(*(
            F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
            for f in rows.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys)))
        part = rows.select(F.lit(name).alias("section"), entry.alias("entry"), numbers.alias("n")).select(
            "section", "entry", "n.*")
        found = part if found is None else found.unionByName(part)
    return found


def curation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Counts along the curation run: papers seen, relevant, removed as incidental,
    reclassified, added and enriched."""
    papers = C.distinct_papers(tables.papers(spark, folder))
    records = tables.study_records(spark, folder)
    dp = C.dedupe_papers(papers).select("pos")
    fresh = papers.join(dp, "pos", "left_semi").join(
        C.exclude_known(papers, records).select("pos"), "pos", "left_semi")
    relevant = C.screen_relevant(fresh)
    flags = C.incidental_flags(relevant)
    kept = relevant.join(flags.filter("kept").select("pos"), "pos", "left_semi")
    from litmine.operators import extract as X
    rows = X.extract_records(kept)
    refined = C.refine_materials(rows, kept)
    reclassified = rows.select("pos", F.col("core_material").alias("_before")).join(
        refined.select("pos", "core_material"), "pos").filter(
        ~F.col("_before").eqNullSafe(F.col("core_material")))
    filled = FT.gap_fill(records, tables.article_xml(spark, folder)).filter("filled")
    counts = [
        ("seen", papers.select(F.count("*")).scalar()),
        ("relevant", relevant.select(F.count("*")).scalar()),
        ("removed_incidental", flags.select(F.count_if(~F.col("kept"))).scalar()),
        ("reclassified", reclassified.select(F.count("*")).scalar()),
        ("added", kept.select(F.count("*")).scalar()),
        ("enriched", filled.select(F.count("*")).scalar()),
    ]
    return spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.lit(i).alias("step"), c.cast("long").alias("n"))
        for i, (n, c) in enumerate(counts)])).alias("x")).select("x.stage", "x.step", "x.n")
