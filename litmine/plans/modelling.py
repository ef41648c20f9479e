"""Jobs that prepare features, cross-validate outcome models and score design grids.

Fitting is the costly part, so a session keeps the prepared rows, the out-of-fold
predictions of each model family and the leaderboard of each (folder, feature set) it has
already computed, and reuses them across jobs.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators import design as D
from litmine.operators import explore as E
from litmine.operators import features as FE
from litmine.operators import models as M
from litmine.operators import neighbours as NB
from litmine.operators.typed import missing_to_null, typed_records
from litmine.session import materialize, scratch_path
from litmine.sources import tables

_MEMO: dict = {}

OPTIMISER_FEATURES = S.CATEGORICAL_FEATURES + S.DESIGN_EXTRA_FEATURES
PROB_COLUMNS = {t: f"{t}_prob" for t in S.TARGETS}


def _key(spark, folder, *parts):
    """Names a remembered result. The files of the tables are part of it, so that results are
    computed anew once records have been appended or rewritten by Spark."""
    files = (*tables.study_records(spark, folder).inputFiles(), *tables.grid_factors(spark, folder).inputFiles())
    return (id(spark), folder, tuple(sorted(files))) + parts


def dataset(spark, folder, categorical=tuple(S.CATEGORICAL_FEATURES), k: int = 5,
            seed: int = 42) -> M.Dataset:
    key = _key(spark, folder, "ds", tuple(categorical), k, seed)
    if key not in _MEMO:
        _MEMO[key] = M.prepare(tables.study_records(spark, folder),
                               tables.grid_factors(spark, folder), list(categorical), k=k,
                               seed=seed)
    return _MEMO[key]


def out_of_fold(spark, folder, categorical=tuple(S.CATEGORICAL_FEATURES),
                families=M.DEFAULT_FAMILIES, preset: M.Preset | None = None) -> DataFrame:
    """Out-of-fold predictions of the given families, each family cross-validated once per
    (folder, feature set) and session; families not yet computed are fitted together so
    their fold fits share one pool of concurrent Spark jobs."""
    def key(fam):
        return _key(spark, folder, "cv", tuple(categorical), fam, preset)
    todo = [f for f in families if key(f) not in _MEMO]
    if todo:
        ds = dataset(spark, folder, categorical)
        pred = materialize(M.cross_validate(ds, tuple(todo), preset))
        for fam in todo:
            _MEMO[key(fam)] = pred.filter(F.col("model") == fam)
    out = None
    for fam in families:
        part = _MEMO[key(fam)]
        out = part if out is None else out.unionByName(part)
    return out


def board(spark, folder, categorical=tuple(S.CATEGORICAL_FEATURES),
          families=M.DEFAULT_FAMILIES) -> DataFrame:
    key = _key(spark, folder, "board", tuple(categorical), tuple(families))
    if key not in _MEMO:
        ds = dataset(spark, folder, categorical)
        pred = out_of_fold(spark, folder, categorical, families)
        _MEMO[key] = materialize(M.leaderboard(ds, pred))
    return _MEMO[key]


def category_codes(spark, folder):
    typed = typed_records(tables.study_records(spark, folder))
    return FE.encode_categories(typed, tables.grid_factors(spark, folder))


def labelled_medians(spark, folder):
    typed = typed_records(tables.study_records(spark, folder))
    return FE.impute_medians(FE.labelled_long(typed))


def outcome_balance(spark, folder):
    return FE.class_balance(typed_records(tables.study_records(spark, folder)))


def outcome_folds(spark, folder, k: int = 5, seed: int = 42):
    typed = typed_records(tables.study_records(spark, folder))
    return FE.assign_folds(FE.labelled_long(typed.select("ord", *S.TARGETS)), k, seed).select(
        "target", "ord", "fold")


def closed_form_fold_metrics(spark, folder):
    """Fold metrics of the closed-form scorer applied to each record's own factor values."""
    raw = tables.study_records(spark, folder)
    designs = D.record_factors(raw).select("ord", *S.DESIGN_FACTORS, *S.TARGETS)
    scored = D.closed_form_score(designs, raw)
    folds = FE.assign_folds(FE.labelled_long(designs.select("ord", *S.TARGETS)))
    short = {"placental_accumulation": "accum", "translocation_detected": "trans",
             "cytotoxicity_observed": "tox"}
    prob = F.when(F.col("target") == "placental_accumulation", F.col("accum")).when(
        F.col("target") == "translocation_detected", F.col("trans")).otherwise(F.col("tox"))
    pred = folds.join(scored.select("ord", *short.values()), "ord").select(
        "target", F.lit("closed_form").alias("model"), "fold", "ord", "label",
        prob.alias("probability"))
    return M.binary_metrics(pred)


def model_leaderboard(spark, folder, out_path: str | None = None) -> DataFrame:
    """Cross-validated leaderboard of the model families, also written as JSON."""
    b = board(spark, folder)
    M.write_json(b, out_path or scratch_path(spark, "leaderboard"))
    return b


def selected_models(spark, folder):
    return M.select_model(board(spark, folder))


def _family_quality(spark, folder, family: str, preset: M.Preset | None = None):
    pred = out_of_fold(spark, folder, families=(family,), preset=preset)
    return M.binary_metrics(pred).filter(F.col("fold").isNull()).select(
        "target", "accuracy", "auc", "f1")


def forest_quality(spark, folder):
    return _family_quality(spark, folder, "random_forest")


def boosted_quality(spark, folder):
    return _family_quality(spark, folder, "gradient_boosting")


def logistic_quality(spark, folder):
    return _family_quality(spark, folder, "logistic_regression")


def tree_quality(spark, folder):
    return _family_quality(spark, folder, "decision_tree")


def svm_quality(spark, folder):
    return _family_quality(spark, folder, "svm")


def adaboost_quality(spark, folder):
    return _family_quality(spark, folder, "adaboost")


def study_dataset(spark, folder) -> M.Dataset:
    """The labelled rows with folds that keep all records of a study together."""
    key = _key(spark, folder, "by study")
    if key not in _MEMO:
        ds = dataset(spark, folder)
        _MEMO[key] = dataclasses.replace(ds, rows=materialize(FE.assign_group_folds(ds.rows, k=ds.k)), failures=[])
    return _MEMO[key]


def model_comparison_by_study(spark, folder, out_path: str | None = None) -> DataFrame:
    """How well every model family predicts the outcomes of studies it has never seen.

    The comparison is also written as JSON. A family that fails is logged and left out."""
    ds = study_dataset(spark, folder)
    metrics = M.binary_metrics(M.cross_validate(ds, M.ALL_KINDS)).where("fold is null")
    counts = ds.rows.groupBy("target").agg(F.count("*").alias("n_labelled"), F.countDistinct("study_id").alias("n_studies"))
    result = materialize(metrics.join(counts, "target").select(
        "target", "model", "n_labelled", "n_studies", "accuracy", "auc", "f1"))
    M.write_json(result, out_path or scratch_path(spark, "comparison-by-study"))
    return result


def honest_probabilities(spark, folder) -> DataFrame:
    """A probability of every outcome for each labelled record, by a model that knows nothing of its study.

    Boosting with the unweighted logistic loss and strongly damped leaves gives shares that can be
    taken at their word, so no second model has to adjust them."""
    pred = M.cross_validate(study_dataset(spark, folder), ("gradient_boosting",), M.Preset(boost_rate=0.03, boost_penalty=100.0))
    return pred.select("target", "ord", (F.col("label") == 1).alias("actual"), F.col("probability").alias("p_yes"))


def ensemble_comparison(spark, folder) -> DataFrame:
    """Extra trees and the three kinds of boosting, side by side. A model that fails is logged and left out."""
    ds = dataset(spark, folder)
    return M.leaderboard(ds, out_of_fold(spark, folder, families=M.ENSEMBLES)).select(
        "target", "model", "n_labelled", "accuracy", "auc", "f1")


def _fitted(spark, folder, categorical=tuple(S.CATEGORICAL_FEATURES), rows=None):
    """The selected family of each target refitted on all labelled rows (or ``rows``).

    Refits on all labelled rows are kept per (folder, feature set, choice) for the session,
    so the grid predictions and both optimisers score with the same fitted models instead
    of fitting them again."""
    ds = dataset(spark, folder, categorical)
    choice = M.choices(board(spark, folder, categorical))
    if rows is not None:
        return ds, choice, M.fit_selected(ds, choice, rows=rows)
    key = _key(spark, folder, "refit", tuple(categorical), tuple(sorted(choice.items())))
    if key not in _MEMO:
        _MEMO[key] = M.fit_selected(ds, choice)
    return ds, choice, _MEMO[key]


def top_feature_importance(spark, folder, top: int = 10):
    ds, choice, models = _fitted(spark, folder)
    rows = []
    for target, (model, _) in models.items():
        if model.family not in M.TREE_FAMILIES or not model.importances:
            continue
        total = sum(model.importances) or 1.0
        ranked = sorted(zip(model.feature_names, model.importances), key=lambda x: (-x[1], x[0]))
        for i, (name, imp) in enumerate(ranked[:top]):
            rows.append((target, i + 1, name, float(imp / total)))
    return spark.createDataFrame(rows, "target string, rank int, feature string, importance double")


def holdout_predictions(spark, folder, pattern: str | None = None):
    """Refit each target's winning family on the training rows; predict every held-out record."""
    raw = tables.study_records(spark, folder)
    if pattern is None:
        pattern = "^\\Q" + (E.hot_study_key(raw) or "") + "\\E"
    split = E.split_holdout(raw, pattern)
    ds = dataset(spark, folder)
    train_rows = ds.rows.join(split.filter(~F.col("holdout")), "ord", "left_semi")
    choice = M.choices(board(spark, folder))
    models = M.fit_selected(ds, choice, rows=train_rows)
    typed = typed_records(raw).join(split.filter("holdout"), "ord", "left_semi")
    coded = FE.apply_codes(typed, ds.vocab, ds.categorical)
    out = None
    for target, (model, med) in models.items():
        p = model.predict(M.impute(coded, med, ds.numeric)).select(
            F.lit(target).alias("target"), "ord", F.col(target).alias("actual"),
            F.col("p_yes"))
        out = p if out is None else out.unionByName(p)
    if out is None:
        return spark.createDataFrame([], "target string, ord long, actual boolean, "
                                         "predicted boolean, p_yes double, verdict string")
    pred = F.col("p_yes") >= 0.5
    return out.select("target", "ord", "actual", pred.alias("predicted"), "p_yes",
                      F.when(F.col("actual").isNull(), "unknown")
                      .when(F.col("actual") == pred, "match").otherwise("miss").alias("verdict"))


def neighbour_votes(spark, folder, pattern: str | None = None, k: int = 7) -> DataFrame:
    """Each held-out record's outcomes by a vote of its k nearest training records.

    Vectors are the category codes and the numeric features (NULL filled with the medians
    of that target's training rows), unscaled; the search is exact (see
    :mod:`litmine.operators.neighbours`).
    """
    raw = tables.study_records(spark, folder)
    if pattern is None:
        pattern = "^\\Q" + (E.hot_study_key(raw) or "") + "\\E"
    split = E.split_holdout(raw, pattern)
    typed = typed_records(raw).join(split, "ord")
    vocab = FE.encode_categories(typed, tables.grid_factors(spark, folder))
    coded = FE.apply_codes(typed.select("ord", "holdout", *S.CATEGORICAL_FEATURES,
                                        *S.NUMERIC_FEATURES, *S.TARGETS), vocab)
    codes = [c + "_code" for c in S.CATEGORICAL_FEATURES]
    train = FE.labelled_long(coded.filter(~F.col("holdout")).drop("holdout"))
    medians = train.groupBy("target").agg(
        *[F.median(F.col(n).cast("double")).alias(f"_med_{n}") for n in S.NUMERIC_FEATURES])
    held = coded.filter(F.col("holdout")).select(
        F.explode(F.array(*[F.lit(t) for t in S.TARGETS])).alias("target"), "ord",
        *codes, *S.NUMERIC_FEATURES)

    def filled(df):
        df = df.join(F.broadcast(medians), "target", "left")
        return df.select(*[c for c in df.columns if c not in S.NUMERIC_FEATURES
                           and not c.startswith("_med_")],
                         *[F.coalesce(F.col(n).cast("double"), F.col(f"_med_{n}"))
                           .alias(n) for n in S.NUMERIC_FEATURES])
    feats = codes + list(S.NUMERIC_FEATURES)
    train = filled(train).select("target", "ord", "label",
                                 *[F.col(c).cast("double").alias(c) for c in feats])
    queries = filled(held).select("target", "ord",
                                  *[F.col(c).cast("double").alias(c) for c in feats])
    # A feature with no known training value has no median; 0 stands in on both sides.
    train = train.fillna(0.0, subset=feats)
    queries = queries.fillna(0.0, subset=feats)
    return NB.knn_votes(train, queries, feats, k=k)


def _grid_features(grid: DataFrame) -> DataFrame:
    """Design rows in the record layout: text normalised like the typed view."""
    cols = []
    for c in S.CATEGORICAL_FEATURES + S.DESIGN_EXTRA_FEATURES:
        cols.append(missing_to_null(F.col(c)).alias(c) if c in grid.columns
                    else F.lit(None).cast("string").alias(c))
    for n in S.NUMERIC_FEATURES:
        cols.append(F.col(n).cast("double").alias(n) if n in grid.columns
                    else F.lit(None).cast("double").alias(n))
    keep = [c for c in grid.columns if c not in S.CATEGORICAL_FEATURES + S.DESIGN_EXTRA_FEATURES
            + S.NUMERIC_FEATURES]
    return grid.select(*keep, *cols)


def predicted_grid(spark, folder, preset: str = "liposome") -> DataFrame:
    """Every design of a preset with P(yes) of each outcome from the selected models."""
    ds, choice, models = _fitted(spark, folder, tuple(OPTIMISER_FEATURES))
    grid = D.design_grid(tables.grid_factors(spark, folder), preset)
    used = [c for c in OPTIMISER_FEATURES + S.NUMERIC_FEATURES if c in grid.columns]
    # Factors that no model looks at, such as the day, are joined back after scoring.
    levels = grid.dropDuplicates(used).select(F.struct(*used).alias("levels"), *used)
    scored = FE.apply_codes(_grid_features(levels), ds.vocab, ds.categorical)
    for target in S.TARGETS:
        name = PROB_COLUMNS[target]
        if target not in models:
            scored = scored.withColumn(name, F.lit(None).cast("double"))
            continue
        model, med = models[target]
        # Filled medians and encoded columns of one model must not reach the next.
        kept = scored.withColumn("kept", F.struct(*scored.columns))
        scored = model.predict(M.impute(kept, med, ds.numeric)).select("kept.*", F.col("p_yes").alias(name))
    scored = materialize(scored.select("levels.*", *PROB_COLUMNS.values()))
    return grid.join(scored, used)


def grid_predictions(spark, folder, preset: str = "liposome"):
    return predicted_grid(spark, folder, preset).select("design_id", *PROB_COLUMNS.values())


OPTIMUM_COLUMNS = ["rank", "design_id", "surface_coating", "targeting_ligand",
                   "therapeutic_payload", "size_nm", "surface_charge_cat", "gd", "dose_value",
                   "zeta_potential_mV", "placental_accumulation_prob",
                   "translocation_detected_prob", "cytotoxicity_observed_prob", "score"]


def _optimised(spark, folder, preset: str) -> DataFrame:
    grid = predicted_grid(spark, folder, preset)
    return D.composite_score(grid, PROB_COLUMNS["placental_accumulation"],
                             PROB_COLUMNS["translocation_detected"],
                             PROB_COLUMNS["cytotoxicity_observed"])


def _report(spark, folder, preset, ranked: DataFrame, levels: DataFrame, extra=None) -> str:
    """Nest rankings, top design, level rankings and model metrics into one JSON document."""
    from litmine.sources.records import write_csv
    base = scratch_path(spark, f"optimise-{preset}")
    write_csv(ranked.orderBy("rank"), f"{base}/ranked", OPTIMUM_COLUMNS)
    metrics = select_and_board(spark, folder)
    doc = spark.range(1).select(
        F.lit(preset).alias("preset"),
        ranked.filter(F.col("rank") == 1).select(F.to_json(F.struct(*OPTIMUM_COLUMNS))).scalar()
        .alias("top_design"),
        levels.agg(F.to_json(F.collect_list(F.struct("factor", "level", "rank", "mean_score"))))
        .scalar().alias("level_rankings"),
        metrics.agg(F.to_json(F.collect_list(F.struct(*metrics.columns)))).scalar()
        .alias("model_metrics"))
    if extra is not None:
        for name, frame in extra.items():
            doc = doc.withColumn(name, frame.agg(F.to_json(F.collect_list(
                F.struct(*frame.columns)))).scalar())
    doc.coalesce(1).write.json(f"{base}/report")
    return base


def select_and_board(spark, folder):
    return board(spark, folder, tuple(OPTIMISER_FEATURES))


def liposome_optimum(spark, folder, k: int = 100):
    scored = materialize(_optimised(spark, folder, "liposome"))
    ranked = D.top_designs(scored, k).select(*OPTIMUM_COLUMNS)
    ranked = materialize(ranked)
    levels = D.rank_levels(scored, tables.grid_factors(spark, folder), "liposome")
    _report(spark, folder, "liposome", ranked, levels)
    return ranked


def gold_optimum(spark, folder, k: int = 50):
    scored = materialize(_optimised(spark, folder, "gold"))
    ranked = materialize(D.top_distinct_designs(scored, k).select(*OPTIMUM_COLUMNS))
    gf = tables.grid_factors(spark, folder)
    levels = D.rank_levels(scored.withColumn("accum", F.col("placental_accumulation_prob"))
                           .withColumn("trans", F.col("translocation_detected_prob"))
                           .withColumn("tox", F.col("cytotoxicity_observed_prob")), gf, "gold")
    collapsed = D.collapse_factor(scored.withColumn("accum", F.col("placental_accumulation_prob"))
                                  .withColumn("trans", F.col("translocation_detected_prob"))
                                  .withColumn("tox", F.col("cytotoxicity_observed_prob")))
    best_collapsed = collapsed.orderBy(F.col("score").desc()).limit(20)
    observed = D.compare_observed(
        tables.measured_designs(spark, folder).filter(F.col("dose") == 5.0),
        scored.withColumn("accum", F.col("placental_accumulation_prob"))
        .withColumn("trans", F.col("translocation_detected_prob"))
        .withColumn("tox", F.col("cytotoxicity_observed_prob")), size_nm=20.0, charge="neutral")
    _report(spark, folder, "gold", ranked, levels,
            {"day_averaged_top": best_collapsed, "observed": observed})
    return ranked
