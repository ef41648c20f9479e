"""Tree learners, folds by study and the model comparisons. Small tables are made up."""

import dataclasses
import itertools
import math
import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.operators import ensembles, features, models
from litmine.operators.binned_trees import AdaBoost, Binning, Boosting, ExtraTrees, RandomForest, Rows, Tree
from litmine.plans import modelling
from litmine.session import materialize

NOMINAL = np.array([True, False, False])


def _table(spark, rows=600):
    """The outcome follows from the level (2 and 5 are yes) and from numbers above 40, with some noise."""
    rng = random.Random(3)
    data = []
    for i in range(rows):
        level, number = rng.randrange(6), rng.choice([None, *map(float, range(100))])
        likely = 0.9 if level in (2, 5) else 0.7 if (number or 0) > 40 else 0.1
        data.append(("t", i, int(rng.random() < likely), i % 3, level, number, rng.random()))
    return spark.createDataFrame(data, "target string, ord long, label int, fold int, level int, number double, noise double")


@pytest.fixture(scope="module")
def table(spark):
    rows = materialize(_table(spark).repartition(4))
    binning = Binning.learn(rows, ["level"], ["number", "noise"], [6])
    medians = models.fold_medians(rows, ["number", "noise"], 3)
    return rows, binning, medians, materialize(ensembles.bin_rows(rows, binning))


LEARNERS = {
    "boosting": (lambda: Boosting(NOMINAL, trees=6, depth=3), False),
    "newton": (lambda: Boosting(NOMINAL, trees=6, depth=4, leaves=5, second_order=True, penalty=1.0), True),
    "tree": (lambda: Boosting(NOMINAL, trees=1, rate=1.0, depth=3, shrinkage=10.0), True),
    "extra": (lambda: ExtraTrees(NOMINAL, np.array([5, 62, 62]), trees=8, depth=5), True),
    "forest": (lambda: RandomForest(NOMINAL, np.array([5, 62, 62]), trees=4, depth=5, together=2), True),
    "adaboost": (lambda: AdaBoost(NOMINAL, rounds=8), True),
}


def test_passes_over_the_table_give_the_same_models(table, monkeypatch):
    rows, binning, medians, blocks = table
    monkeypatch.setattr(ensembles, "REMEMBERED_PASSES", 5)
    monkeypatch.setattr(ensembles, "MANY_TASKS", 2)

    def probabilities(small_rows):
        fits = ensembles.fit_all(blocks, ensembles.plan_fits(rows, medians, binning, [0, 2], LEARNERS), small_rows)
        assert not [f.error for f in fits if f.error]
        found = ensembles.predict_held_out(blocks, fits).collect()
        return {(r.model, r.fold, r.ord): r.probability for r in found}, fits

    inside, fits = probabilities(10_000)
    assert len(inside) == len(LEARNERS) * 400
    assert probabilities(0)[0] == pytest.approx(inside)
    for fit in fits:
        assert fit.learner.importances.argmax() != 2, fit.family  # the column of noise
        held = [(p, key[2]) for key, p in inside.items() if key[:2] == (fit.family, fit.fold)]
        labels = {r.ord: r.label for r in rows.collect()}
        assert np.mean([(p >= 0.5) == labels[i] for p, i in held]) > 0.7
    newton = next(f for f in fits if f.family == "newton").learner
    assert all(sum(f >= 0 for f in tree.feature) <= 4 for tree in newton.grown)


def test_adaboost_takes_the_best_stump_each_round():
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 5, (60, 2)).astype(np.uint8)
    label = ((bins[:, 0] == 3) | (bins[:, 1] > 2) ^ (rng.random(60) < 0.2)).astype(float)
    learner, rows = AdaBoost(np.array([True, False]), rounds=6), Rows(bins, label, np.ones(60), np.arange(60))
    while not learner.done:
        learner.advance(learner.partial(rows))
    weight, sign = np.ones(60), 2 * label - 1
    for tree in learner.grown:
        def purity(left):
            return sum((weight * label)[side].sum() ** 2 / weight[side].sum() for side in (left, ~left))
        subsets = [np.isin(bins[:, 0], s) for n in range(1, 5) for s in itertools.combinations(range(5), n)]
        splits = [s for s in subsets + [bins[:, 1] <= c for c in range(4)] if 0 < s.sum() < 60]
        votes = tree.predict(bins)
        assert purity(tree.leaves(bins) == 1) == pytest.approx(max(map(purity, splits)))
        error = weight[votes * sign < 0].sum() / weight.sum()
        assert abs(votes[0]) == pytest.approx(0.5 * math.log((1 - error) / error))
        weight = weight * np.exp(-votes * sign)


def test_a_failing_family_is_skipped(table):
    rows, binning, medians, blocks = table

    learners = {"broken": (lambda: Boosting(NOMINAL, penalty="much"), True), "adaboost": LEARNERS["adaboost"]}
    fits = ensembles.fit_all(blocks, ensembles.plan_fits(rows, medians, binning, [0], learners))
    assert [bool(f.error) for f in fits] == [True, False]


def test_rare_categories_share_a_bin(spark):
    rows = spark.range(300).select((F.sqrt("id") * 5).cast("int").alias("code"), F.lit(1.0).alias("x"))
    binning = Binning.learn(rows, ["code"], ["x"], [87])
    bins = binning.apply(lambda name: {"code": np.array([86, 85, 0, 1000]), "x": np.array([1.0, 2, 0, np.nan])}[name])
    assert bins[0, 0] < 63 and bins[2, 0] == bins[3, 0] == 63
    assert bins[:, 1].tolist() == [0, 1, 0, 63]


@pytest.mark.parametrize("hot", [0, 300])
def test_no_study_is_on_both_sides(spark, hot):
    rng = random.Random(hot)
    data = [("t", i, f"s{rng.randrange(900)}" if i >= hot else "hot", int(rng.random() < 0.9)) for i in range(3000)]
    data += [("few", i, None if i % 2 else "only", i % 2) for i in range(40)]
    long = spark.createDataFrame(data, "target string, ord long, study_id string, label int")
    rows = features.assign_group_folds(long).collect()
    assert len(rows) == len(data)
    folds = {}
    for r in rows:
        folds.setdefault((r.target, r.study_id), set()).add(r.fold)
    assert all(len(f) == 1 for f in folds.values())
    for fold in range(5):
        labels = [r.label for r in rows if r.target == "t" and r.fold == fold]
        assert len(labels) == pytest.approx(600, abs=20)
        assert np.mean(labels) == pytest.approx(0.9, abs=0.02)


def _auc(ds, families):
    metrics = models.binary_metrics(models.cross_validate(ds, families)).where("fold is null")
    return {r.model: r.auc for r in metrics.collect()}


def test_families_find_what_the_outcome_depends_on(spark, data_root):
    ds = modelling.dataset(spark, f"{data_root}/sf0.1")
    crossing = dataclasses.replace(ds, rows=materialize(ds.rows.where("target = 'translocation_detected'")), failures=[])
    found = _auc(crossing, (*models.TREE_FAMILIES, "logistic_regression"))
    assert len(found) == 8 and min(found.values()) > 0.58, found
    for family in ("random_forest", "gradient_boosting", "decision_tree", "adaboost", "logistic_regression"):
        assert found[family] > 0.6, found
    shuffled = crossing.rows.withColumn("label", (F.pmod(F.xxhash64("ord"), F.lit(100)) < 62).cast("int"))
    chance = _auc(dataclasses.replace(crossing, rows=materialize(shuffled)), models.TREE_FAMILIES)
    assert all(0.4 <= auc <= 0.6 for auc in chance.values()), chance


def test_every_family_is_compared_by_study(spark, data_root, tmp_path):
    path = str(tmp_path / "comparison")
    rows = modelling.model_comparison_by_study(spark, f"{data_root}/sf0.01", path).collect()
    assert {(r.target, r.model) for r in rows} == {(t, m) for t in {r.target for r in rows} for m in models.ALL_KINDS}
    assert all(0 <= v <= 1 for r in rows for v in (r.accuracy, r.auc, r.f1))
    labelled = modelling.dataset(spark, f"{data_root}/sf0.01").rows
    expected = {r.target: (r.n, r.s) for r in labelled.groupBy("target").agg(
        F.count("*").alias("n"), F.countDistinct("study_id").alias("s")).collect()}
    assert {r.target: (r.n_labelled, r.n_studies) for r in rows} == expected
    assert spark.read.json(path).count() == len(rows)


def test_probabilities_mean_what_they_say(spark, data_root):
    rows = modelling.honest_probabilities(spark, f"{data_root}/sf0.1").orderBy("p_yes", "ord").collect()
    for target in {r.target for r in rows}:
        part = np.array([(r.p_yes, r.actual) for r in rows if r.target == target])
        assert abs(part[:, 0].mean() - part[:, 1].mean()) < 0.03
        assert np.mean([abs(g[:, 0].mean() - g[:, 1].mean()) for g in np.array_split(part, 10)]) < 0.05


def test_finished_trees_are_kept_as_arrays():
    random = np.random.default_rng(1)
    bins = random.integers(0, 20, (300, 2)).astype(np.uint8)
    rows = Rows(bins, (bins[:, 1] > 9).astype(float), np.ones(300), np.arange(300))
    fit = ensembles.Fit("boosting", "crossed", -1, (1.0, 1.0), np.array([-1, -1]), Boosting(np.array([True, False]), trees=3))
    fit.run(rows)
    assert len(fit.learner.grown) == 3
    assert all(isinstance(part, np.ndarray) for tree in fit.learner.grown for part in vars(tree).values())
    assert ((fit.learner.predict(bins) > 0.5) == (rows.label == 1)).all()


def test_a_pass_carries_growing_trees_and_small_pieces(table, monkeypatch):
    rows, binning, medians, blocks = table
    forest = {"forest": (lambda: RandomForest(NOMINAL, np.array([5, 62, 62]), trees=12, depth=5, together=2), True)}
    whole, cut = (ensembles.plan_fits(rows, medians, binning, [0], forest) for _ in range(2))
    ensembles.fit_all(blocks, whole, small_rows=0)
    monkeypatch.setattr(ensembles, "PIECE", 100)  # a node has 2 * 64 * 3 sums
    ensembles.fit_all(blocks, cut, small_rows=0)
    assert [t.feature for t in cut[0].learner.grown] == [t.feature for t in whole[0].learner.grown]
    learner = cut[0].learner
    learner.open = [(11, 0)]
    assert len(pickle.dumps(learner.asking())) < len(pickle.dumps(learner)) / 2


def test_svm_features_stand_for_the_distance_between_rows():
    lift = models._fourier_features([4, 3], 1, 40_000, 0.3, seed=1)
    # The last row has codes that were unknown at training, which are alike.
    rows = lift([np.array([0, 0, 3, 9]), np.array([2, 2, 2, 7]), np.array([0.5, 1.0, 0.5, 0.5])])
    apart = np.array([[0, 0.25, 2, 4], [0.25, 0, 2.25, 4.25], [2, 2.25, 0, 4], [4, 4.25, 4, 0]])
    assert rows @ rows.T == pytest.approx(np.exp(-0.3 * apart), abs=0.03)
    assert lift([np.array([8]), np.array([3]), np.array([0.5])])[0] == pytest.approx(rows[3])


def test_a_task_predicts_with_one_family(table):
    rows, binning, medians, blocks = table
    learners = {name: LEARNERS[name] for name in ("boosting", "adaboost")}
    fits = ensembles.fit_all(blocks, ensembles.plan_fits(rows, medians, binning, [0, 2], learners))
    found = ensembles.predict_held_out(blocks, fits)
    assert found.rdd.getNumPartitions() == 2 * blocks.rdd.getNumPartitions()
    assert {r["model"]: r["count"] for r in found.groupBy("model").count().collect()} == {"boosting": 400, "adaboost": 400}
    assert ensembles.predict_held_out(blocks, []).count() == 0


def test_passes_read_few_large_blocks(table):
    rows, binning, medians, _ = table
    blocks = ensembles.large_blocks(ensembles.bin_rows(rows.repartition(40), binning))
    found = [np.frombuffer(r.ords, np.int64) for r in blocks.collect()]
    assert len(found) <= rows.sparkSession.sparkContext.defaultParallelism
    assert sorted(np.concatenate(found)) == list(range(600))


def test_tasks_judge_the_splits_of_a_forest(table):
    rows, binning, medians, blocks = table
    forest = {"forest": (lambda: RandomForest(NOMINAL, np.array([5, 62, 62]), trees=2, depth=3), True)}
    fit = ensembles.plan_fits(rows, medians, binning, [0], forest)[0]
    judged = ensembles._sums(blocks, {0: fit}, many=False)[0]
    assert len(judged) == 2 and judged.nbytes < 200  # the counts behind it take a hundred times as much
    ensembles.fit_all(blocks, [fit], small_rows=0)
    ensembles.predict_held_out(blocks, [fit])
    assert all(isinstance(part, np.ndarray) for tree in fit.learner.grown for part in vars(tree).values())


def test_rows_go_down_a_tree_from_where_they_were():
    random = np.random.default_rng(5)
    bins, tree = random.integers(0, 64, (40_000, 3)).astype(np.uint8), Tree()
    nodes = [0]
    for _ in range(20):
        child = tree.split(nodes.pop(random.integers(len(nodes))), int(random.integers(3)), int(random.integers(2**63)), 0.0, 0.0)
        nodes += [child, child + 1]
        if len(nodes) == 8:
            start = tree.leaves(bins)
    leaves = tree.leaves(bins)
    assert (tree.leaves(bins, start) == leaves).all()
    for row in range(0, 40_000, 997):
        node = 0
        while tree.feature[node] >= 0:
            node = tree.child[node] + 1 - (tree.mask[node] >> int(bins[row, tree.feature[node]]) & 1)
        assert leaves[row] == node
