"""Outcome models: cross-validated comparison of classifier families, selection and scoring.

Folds, medians and metrics are DataFrame jobs. All tree families are fitted together for all
outcomes and folds (:mod:`litmine.operators.ensembles`), nearest neighbours are one search; the
other families are MLlib fits that run as concurrent Spark jobs.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators import ensembles as EN
from litmine.operators import features as FE
from litmine.operators import neighbours as NB
from litmine.operators.binned_trees import AdaBoost, Binning, Boosting, ExtraTrees, RandomForest
from litmine.operators.ordering import running_totals
from litmine.operators.typed import typed_records
from litmine.session import materialize

log = logging.getLogger(__name__)

TREE_FAMILIES = ("random_forest", "extra_trees", "gradient_boosting", "second_order_boosting", "leafwise_boosting",
                 "decision_tree", "adaboost")
FIT_COST_ORDER = ("svm", "logistic_regression")
DEFAULT_FAMILIES = ("random_forest", "gradient_boosting", "logistic_regression", "decision_tree")
ROWS_PER_TASK = 50_000
ENSEMBLES = ("extra_trees", "gradient_boosting", "second_order_boosting", "leafwise_boosting")
ALL_KINDS = ("random_forest", "extra_trees", "gradient_boosting", "logistic_regression", "svm", "nearest_neighbours",
             "decision_tree", "adaboost")


@dataclass(frozen=True)
class Preset:
    """Hyper-parameters of the model families."""
    forest_trees: int = 200
    forest_depth: int = 10
    forest_leaf_rows: int = 40
    boost_trees: int = 100
    boost_depth: int = 4
    boost_rate: float = 0.05
    boost_penalty: float = 50.0
    newton_trees: int = 150
    newton_rate: float = 0.1
    newton_penalty: float = 100.0
    leafwise_depth: int = 5
    leafwise_leaves: int = 31
    extra_trees: int = 200
    extra_depth: int = 8
    min_leaf_rows: int = 20
    tree_depth: int = 4
    tree_leaf_rows: int = 50
    tree_shrinkage: float = 1000.0
    neighbours: int = 7
    logistic_iter: int = 1000
    logistic_reg: float = 0.05
    svm_features: int = 200
    svm_gamma: float = 0.01
    svm_reg: float = 0.1
    svm_iter: int = 30
    platt_reg: float = 0.1
    adaboost_rounds: int = 100
    seed: int = 42


@dataclass
class Dataset:
    """Coded, fold-assigned labelled rows of every target, plus what the fits need."""
    rows: DataFrame
    categorical: list[str]
    numeric: list[str]
    vocab_sizes: dict[str, int]
    vocab: DataFrame
    k: int
    failures: list[tuple[str, str, str]] = field(default_factory=list)

    @cached_property
    def binning(self) -> Binning:
        return Binning.learn(self.rows, self.code_cols, self.numeric, [self.vocab_sizes.get(c, 1) for c in self.categorical])

    @property
    def code_cols(self) -> list[str]:
        return [c + "_code" for c in self.categorical]


def prepare(raw: DataFrame, grid_factors: DataFrame | None, categorical=S.CATEGORICAL_FEATURES,
            numeric=S.NUMERIC_FEATURES, targets=S.TARGETS, k: int = 5, seed: int = 42,
            min_rows: int = 30) -> Dataset:
    """Typed, coded and fold-assigned labelled rows of the trainable targets."""
    typed = typed_records(raw)
    vocab = materialize(FE.encode_categories(typed, grid_factors, categorical))
    sizes = {r["feature"]: int(r["n"]) for r in
             vocab.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    bal = FE.class_balance(typed, targets, min_rows).filter("trainable").select("target")
    long = FE.labelled_long(typed.select("ord", "study_id", *categorical, *numeric, *targets),
                            targets)
    long = long.join(bal, "target", "left_semi")
    long = FE.apply_codes(long, vocab, categorical)
    long = FE.assign_folds(long, k, seed)
    return Dataset(materialize(long), list(categorical), list(numeric), sizes, vocab, k)


def fold_medians(rows: DataFrame, numeric: list[str], k: int) -> DataFrame:
    """Medians of each numeric feature over the training rows of every (target, fold);
    fold -1 is all labelled rows (used for the final refit)."""
    folds = F.array(*[F.when(F.col("fold") != f, F.lit(f)) for f in range(k)], F.lit(-1))
    ex = rows.select("target", F.explode(F.array_compact(folds)).alias("mfold"), *numeric)
    return ex.groupBy("target", "mfold").agg(*[F.median(n).alias(f"_med_{n}") for n in numeric])


def impute(df: DataFrame, medians: DataFrame, numeric: list[str]) -> DataFrame:
    """Fill numeric NULLs from a one-row medians table (0 when a feature is never known)."""
    out = df
    for n in numeric:
        med = medians.select(f"_med_{n}").scalar()
        out = out.withColumn(n, F.coalesce(F.col(n).cast("double"), med, F.lit(0.0)))
    return out


def _nominal(col: str, n: int) -> Column:
    return F.col(col).cast("double").alias(
        col, metadata={"ml_attr": {"type": "nominal", "num_vals": n, "name": col}})


def _rank(number: str, edges: np.ndarray) -> Column:
    """The share of a feature's known values that are smaller, from 0 to 1."""
    smaller = F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < F.col(number).cast("double"))
    return F.size(smaller) / F.lit(float(max(len(edges), 1)))


def _with_weights(train: DataFrame) -> DataFrame:
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    n = sum(counts.values())
    train = train.coalesce(n // ROWS_PER_TASK + 1)  # each of many passes is a job; small ones need one task
    w_yes = n / (2.0 * counts.get(1, 1))
    w_no = n / (2.0 * counts.get(0, 1))
    return train.withColumn("w", F.when(F.col("label") == 1, w_yes).otherwise(w_no))


def _fourier_features(sizes: list[int], numbers: int, d_out: int, gamma: float, seed: int) -> Callable:
    """Random Fourier features of rows, given as one array for each category code, then for each number.

    A category stands for a vector with a single one, so its product with the random weights is
    one of their lines. Each feature has a further line for codes that it did not know.
    """
    first = np.cumsum([0, *(size + 1 for size in sizes)])
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(first[-1] + numbers, d_out))
    b = rng.uniform(0.0, 2.0 * math.pi, size=d_out)

    def lift(columns: list[np.ndarray]) -> np.ndarray:
        angle = np.stack(columns[len(sizes):], axis=1) @ W[first[-1]:] + b
        for line, size, codes in zip(first, sizes, columns):
            angle += W[line + np.minimum(codes.astype(np.int64), size)]
        return math.sqrt(2.0 / d_out) * np.cos(angle)
    return lift


class FittedModel:
    """A fitted family: turns rows with imputed features into P(yes)."""

    def __init__(self, family, stages, feature_names):
        self.family = family
        self.stages = stages
        self.feature_names = feature_names
        self.importances: list[float] | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        return self.stages(df)


def binned_learners(families, binning: Binning, preset: Preset) -> dict:
    """For each family, what makes a new learner and whether classes are balanced by weight."""
    nominal, p = binning.nominal, preset
    known = {
        "gradient_boosting": (lambda: Boosting(
            nominal, p.boost_trees, p.boost_depth, p.boost_rate, penalty=p.boost_penalty, least_rows=p.min_leaf_rows), False),
        "second_order_boosting": (lambda: Boosting(
            nominal, p.newton_trees, p.boost_depth, p.newton_rate, second_order=True, penalty=p.newton_penalty,
            least_weight=1.0), False),
        "leafwise_boosting": (lambda: Boosting(
            nominal, p.newton_trees, p.leafwise_depth, p.newton_rate, second_order=True, penalty=p.newton_penalty,
            leaves=p.leafwise_leaves, least_rows=p.min_leaf_rows), True),
        "random_forest": (lambda: RandomForest(
            nominal, binning.tops, p.forest_trees, p.forest_depth, p.forest_leaf_rows, p.seed), True),
        "extra_trees": (lambda: ExtraTrees(
            nominal, binning.tops, p.extra_trees, p.extra_depth, p.min_leaf_rows, p.seed), True),
        "decision_tree": (lambda: Boosting(
            nominal, 1, p.tree_depth, 1.0, least_rows=p.tree_leaf_rows, shrinkage=p.tree_shrinkage), True),
        "adaboost": (lambda: AdaBoost(nominal, p.adaboost_rounds), True),
    }
    return {family: known[family] for family in families}


def _fit_binned(family: str, train: DataFrame, ds: Dataset, preset: Preset) -> FittedModel:
    medians = train.groupBy("target").agg(F.lit(-1).alias("mfold"), *(F.median(n).alias(f"_med_{n}") for n in ds.numeric))
    fits = EN.plan_fits(train, medians, ds.binning, [-1], binned_learners([family], ds.binning, preset))
    fit = EN.fit_all(EN.bin_rows(train, ds.binning), fits)[0]
    if fit.error:
        raise RuntimeError(fit.error)
    model = FittedModel(family, lambda df: df.withColumn("p_yes", EN.probability(fit, ds.binning)), ds.categorical + ds.numeric)
    total = fit.learner.importances.sum()
    model.importances = list(fit.learner.importances / total if total > 0 else fit.learner.importances)
    return model


def fit_family(family: str, train: DataFrame, ds: Dataset, preset: Preset) -> FittedModel:
    """Fit one family on imputed training rows (columns: codes, numerics, label)."""
    if family in TREE_FAMILIES:
        return _fit_binned(family, train, ds, preset)
    codes, nums = ds.code_cols, ds.numeric
    names = ds.categorical + nums
    # Sizes and doses span several powers of ten, so numbers enter by their rank.
    features = [*[_nominal(c + "_code", ds.vocab_sizes.get(c, 2)) for c in ds.categorical],
                *[_rank(n, ds.binning.edges[n]).alias(n) for n in nums]]
    base = _with_weights(train).select(*features, F.col("label").cast("double").alias("label"), "w")

    def ranked(df):
        return df.select(*features, *[c for c in df.columns if c not in codes + nums])
    onehot = OneHotEncoder(inputCols=codes, outputCols=[c + "_oh" for c in codes], dropLast=False,
                           handleInvalid="keep")
    assembler_oh = VectorAssembler(inputCols=[c + "_oh" for c in codes] + nums,
                                   outputCol="features", handleInvalid="keep")
    if family == "logistic_regression":
        est = LogisticRegression(maxIter=preset.logistic_iter, regParam=preset.logistic_reg,
                                 weightCol="w")
        model = Pipeline(stages=[onehot, assembler_oh, est]).fit(base)

        def score(df):
            return model.transform(ranked(df)).withColumn(
                "p_yes", vector_to_array("probability")[1])
        return FittedModel(family, score, names)
    if family == "svm":
        lift = _fourier_features([ds.vocab_sizes.get(c, 2) for c in ds.categorical], len(nums), preset.svm_features,
                                 preset.svm_gamma, preset.seed)
        inputs = F.struct(*codes, *nums)

        @F.arrow_udf("array<double>")
        def lifted(rows: pa.Array) -> pa.Array:
            values = lift([column.to_numpy(zero_copy_only=False) for column in rows.flatten()])
            return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

        # The numbers of the training rows are ranked twice, those of scored rows once.
        again = ranked(materialize(base))
        svm = LinearSVC(featuresCol="rff", regParam=preset.svm_reg, maxIter=preset.svm_iter, weightCol="w").fit(
            again.select("label", "w", array_to_vector(lifted(inputs)).alias("rff")))
        coefficients, intercept = svm.coefficients.toArray(), svm.intercept

        # Only the margin leaves Python, not the many features behind it.
        @F.arrow_udf("double")
        def margin(rows: pa.Array) -> pa.Array:
            return pa.array(lift([column.to_numpy(zero_copy_only=False) for column in rows.flatten()]) @ coefficients + intercept)

        margins = materialize(again.select("label", margin(inputs).alias("m")))
        platt = LogisticRegression(featuresCol="margin", regParam=preset.platt_reg).fit(
            margins.select("label", array_to_vector(F.array("m")).alias("margin")))

        def score(df):
            m = ranked(df).withColumn("margin", array_to_vector(F.array(margin(inputs))))
            return platt.transform(m).withColumn("p_yes", vector_to_array("probability")[1])
        return FittedModel(family, score, names)
    raise ValueError(f"unknown model family {family!r}")


def _rows_for(ds: Dataset, medians: DataFrame, target: str, mfold: int, test: bool,
              fold: int | None = None) -> DataFrame:
    sel = ds.rows.filter(F.col("target") == target)
    if fold is not None:
        sel = sel.filter((F.col("fold") == fold) if test else (F.col("fold") != fold))
    med = medians.filter((F.col("target") == target) & (F.col("mfold") == mfold))
    return impute(sel, med, ds.numeric)


def cross_validate(ds: Dataset, families=DEFAULT_FAMILIES, preset: Preset | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """Out-of-fold P(yes) of every labelled row for each target and family:
    (target, model, fold, ord, label, probability). A family that fails on a target is
    logged, recorded in ``ds.failures`` and skipped."""
    preset = preset or Preset()
    medians = materialize(fold_medians(ds.rows, ds.numeric, ds.k))
    targets = [r["target"] for r in ds.rows.select("target").distinct().orderBy("target").collect()]
    together = [_binned_predictions(ds, medians, [f for f in families if f in TREE_FAMILIES], preset)]
    if "nearest_neighbours" in families:
        together.append(_neighbour_predictions(ds, medians, preset))
    jobs = [(t, fam, f) for t in targets for fam in families for f in range(ds.k)
            if fam in FIT_COST_ORDER]
    # Longest fits first, so the pool does not end on a tail of slow ones.
    jobs.sort(key=lambda j: FIT_COST_ORDER.index(j[1]))

    def run(job):
        t, fam, f = job
        try:
            train = _rows_for(ds, medians, t, f, test=False, fold=f)
            test = _rows_for(ds, medians, t, f, test=True, fold=f)
            model = fit_family(fam, train, ds, preset)
            out = model.predict(test).select(
                F.lit(t).alias("target"), F.lit(fam).alias("model"), F.lit(f).alias("fold"),
                "ord", "label", F.col("p_yes").alias("probability"))
            return materialize(out)
        except Exception as exc:
            log.warning("model %s failed on %s fold %d: %s", fam, t, f, exc)
            ds.failures.append((t, fam, str(exc)[:200]))
            return None
    # Fold fits of small tables are short jobs dominated by scheduling latency, so more of
    # them are kept in flight than there are cores. Those of large tables have many tasks each
    # and keep their features cached, so only a few run at once.
    if parallelism is None:
        parallelism = max(8, 2 * ds.rows.sparkSession.sparkContext.defaultParallelism)
        if jobs:
            parallelism = min(parallelism, parallelism * ROWS_PER_TASK * len(targets) // ds.rows.count())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        results = list(pool.map(run, jobs))
    failed = {(t, fam) for t, fam, _ in ds.failures}
    parts = [r for job, r in zip(jobs, results) if r is not None and (job[0], job[1]) not in failed]
    out = together[0]
    for p in together[1:] + parts:
        out = out.unionByName(p)
    return out


def _binned_predictions(ds: Dataset, medians: DataFrame, families, preset: Preset) -> DataFrame:
    """Out-of-fold predictions of the families that are fitted together."""
    if not families:
        return ds.rows.sparkSession.createDataFrame(
            [], "target string, model string, fold int, ord long, label int, probability double")
    blocks = materialize(EN.bin_rows(ds.rows, ds.binning))
    fits = EN.fit_all(blocks, EN.plan_fits(ds.rows, medians, ds.binning, list(range(ds.k)),
                                           binned_learners(families, ds.binning, preset)))
    for fit in fits:
        if fit.error:
            log.warning("model %s failed on %s fold %d: %s", fit.family, fit.target, fit.fold, fit.error)
            ds.failures.append((fit.target, fit.family, fit.error))
    failed = {(target, family) for target, family, _ in ds.failures}
    return materialize(EN.predict_held_out(blocks, [f for f in fits if (f.target, f.family) not in failed]))


def _neighbour_predictions(ds: Dataset, medians: DataFrame, preset: Preset) -> DataFrame:
    """Share of yes among each record's nearest neighbours outside of its own fold."""
    features = ds.code_cols + ds.numeric
    folds = F.array_compact(F.array(*[F.when(F.col("fold") != f, F.lit(f)) for f in range(ds.k)]))

    def filled(rows: DataFrame) -> DataFrame:
        rows = rows.join(medians, ["target", "mfold"])
        return rows.select(
            F.concat_ws("/", "target", "mfold").alias("target"), "ord", "label", *[F.col(c).cast("double").alias(c) for c in ds.code_cols],
            *[F.coalesce(F.col(n).cast("double"), F.col(f"_med_{n}"), F.lit(0.0)).alias(n) for n in ds.numeric])

    train = filled(ds.rows.withColumn("mfold", F.explode(folds)))
    votes = NB.knn_votes(train, filled(ds.rows.withColumn("mfold", F.col("fold"))), features, k=preset.neighbours)
    votes = votes.select(F.substring_index("target", "/", 1).alias("target"), "ord", "p_yes")
    return materialize(ds.rows.select("target", "fold", "ord", "label").join(votes.where("p_yes is not null"), ["target", "ord"]).select(
        "target", F.lit("nearest_neighbours").alias("model"), "fold", "ord", "label", F.col("p_yes").alias("probability")))


def binary_metrics(pred: DataFrame, by=("target", "model", "fold"),
                   threshold: float = 0.5) -> DataFrame:
    """Per-fold accuracy, rank-sum ROC AUC (average ranks for ties) and positive-class F1,
    plus a row with fold NULL holding the means and ``acc_std`` (population deviation)."""
    by = list(by)
    g = pred.groupBy(*by, "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.count_if((F.col("label") == 1) & (F.col("probability") >= threshold)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("probability") >= threshold)).alias("fp"),
        F.count_if((F.col("label") == 0) & (F.col("probability") < threshold)).alias("tn"))
    r = running_totals(g, by, [F.col("probability").asc()], {"cum_neg": F.col("neg")})
    per = r.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"), F.sum("tn").alias("tn"),
        F.sum(F.col("pos") * (F.col("cum_neg") - 0.5 * F.col("neg"))).alias("wins"))
    fn = F.col("P") - F.col("tp")
    f1_den = 2 * F.col("tp") + F.col("fp") + fn
    folds = per.select(
        *by,
        ((F.col("tp") + F.col("tn")) / (F.col("P") + F.col("N"))).alias("accuracy"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"),
        F.when(f1_den > 0, 2 * F.col("tp") / f1_den).otherwise(F.lit(0.0)).alias("f1"),
        F.lit(None).cast("double").alias("acc_std"))
    keys = [c for c in by if c != "fold"]
    means = folds.groupBy(*keys).agg(
        F.avg("accuracy").alias("accuracy"), F.avg("auc").alias("auc"), F.avg("f1").alias("f1"),
        F.stddev_pop("accuracy").alias("acc_std")).withColumn("fold", F.lit(None).cast("int"))
    return folds.withColumn("fold", F.col("fold").cast("int")).unionByName(means)


def leaderboard(ds: Dataset, pred: DataFrame) -> DataFrame:
    """(target, model, n_labelled, n_positive, accuracy, accuracy_std, auc, f1)."""
    m = binary_metrics(pred).filter(F.col("fold").isNull())
    counts = ds.rows.groupBy("target").agg(F.count("*").alias("n_labelled"),
                                           F.count_if(F.col("label") == 1).alias("n_positive"))
    return m.join(counts, "target").select(
        "target", "model", "n_labelled", "n_positive", "accuracy",
        F.col("acc_std").alias("accuracy_std"), "auc", "f1")


def select_model(board: DataFrame) -> DataFrame:
    """Best family per target: highest auc, then higher accuracy, then model name."""
    w = Window.partitionBy("target").orderBy(F.col("auc").desc_nulls_last(),
                                             F.col("accuracy").desc(), F.col("model").asc())
    return (board.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("target", "model", "auc", "accuracy", "f1"))


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("errorifexists").json(path)


def fit_selected(ds: Dataset, choice: dict[str, str], preset: Preset | None = None,
                 rows: DataFrame | None = None) -> dict[str, FittedModel]:
    """Refit each target's chosen family on all its labelled rows (or the given rows)."""
    preset = preset or Preset()
    src = rows if rows is not None else ds.rows
    models = {}
    for target, fam in choice.items():
        sel = src.filter(F.col("target") == target)
        med = impute_table(sel, ds.numeric)
        models[target] = (fit_family(fam, impute(sel, med, ds.numeric), ds, preset), med)
    return models


def impute_table(rows: DataFrame, numeric: list[str]) -> DataFrame:
    """One-row table of exact medians of the given rows."""
    return materialize(rows.agg(*[F.median(n).alias(f"_med_{n}") for n in numeric]))


def choices(board: DataFrame) -> dict[str, str]:
    """The selected family per target (one small row per target)."""
    return {r["target"]: r["model"] for r in select_model(board).collect()}
