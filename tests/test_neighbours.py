"""Exact nearest-neighbour votes agree with an all-pairs brute force on small inputs."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from litmine.operators.neighbours import Cells, cells_within_reach, knn_votes

FEATS = ["a", "b", "c"]


def brute(train, queries, k):
    q = queries.select("target", F.col("ord").alias("q_ord"),
                       *[F.col(f).alias(f"q_{f}") for f in FEATS])
    d2 = sum((F.col(f"q_{f}") - F.col(f)) ** 2 for f in FEATS)
    pairs = q.join(train, "target").withColumn("d2", d2)
    w = Window.partitionBy("target", "q_ord").orderBy("d2", "ord")
    top = pairs.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= k)
    votes = top.groupBy("target", "q_ord").agg(F.avg("label").alias("p_yes"))
    return {(r["target"], r["q_ord"]): r["p_yes"] for r in votes.collect()}


def got(spark, train, queries, k, **kw):
    out = knn_votes(train, queries, FEATS, k=k, **kw).collect()
    return {(r["target"], r["ord"]): r["p_yes"] for r in out}


def frames(spark, train_rows, query_rows):
    train = spark.createDataFrame(train_rows, "target string, ord long, label int, "
                                              "a double, b double, c double")
    queries = spark.createDataFrame(query_rows, "target string, ord long, "
                                                "a double, b double, c double")
    return train, queries


def test_hand_made_cases(spark):
    train_rows = (
        # ten copies of one vector: only the seven smallest ords may vote
        [("t", 100 + i, int(i % 3 == 0), 1.0, 1.0, 1.0) for i in range(10)]
        # points at exactly equal distance from the query (ties go to smaller ord)
        + [("t", 5, 1, 2.0, 1.0, 1.0), ("t", 4, 0, 0.0, 1.0, 1.0), ("t", 3, 1, 1.0, 2.0, 1.0)]
        # a far cluster
        + [("t", 200 + i, 1, 500.0 + i, 0.0, 0.0) for i in range(5)]
        # a second target with only three training rows
        + [("u", 1, 1, 0.0, 0.0, 0.0), ("u", 2, 0, 9.0, 9.0, 9.0), ("u", 3, 1, 3.0, 3.0, 3.0)])
    query_rows = [("t", 1, 1.0, 1.0, 1.0), ("t", 2, 1.5, 1.0, 1.0), ("t", 3, 5000.0, 0.0, 0.0),
                  ("u", 1, 0.0, 0.0, 0.0), ("v", 9, 1.0, 1.0, 1.0)]
    train, queries = frames(spark, train_rows, query_rows)
    expected = brute(train, queries, 7)
    result = got(spark, train, queries, 7)
    assert set(result) == {(t, o) for t, o, *_ in query_rows}
    assert result[("v", 9)] is None          # no training rows for that target
    for key, p in expected.items():
        assert result[key] == pytest.approx(p)
    # the seven copies with the smallest ords: 100..106, yes at 100, 103, 106
    assert result[("t", 1)] == pytest.approx(3 / 7)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_with_many_ties(spark, seed):
    rnd = random.Random(seed)
    train_rows = [(rnd.choice("xy"), i, rnd.randint(0, 1), float(rnd.randint(0, 4)),
                   float(rnd.randint(0, 4)), float(rnd.choice([0, 0, 0, 50, 1000])))
                  for i in range(400)]
    query_rows = [(rnd.choice("xy"), 1000 + i, float(rnd.randint(-2, 6)), float(rnd.randint(0, 4)),
                   float(rnd.choice([0, 25, 3000]))) for i in range(60)]
    train, queries = frames(spark, train_rows, query_rows)
    for k in (1, 7):
        expected = brute(train, queries, k)
        result = got(spark, train, queries, k, bucket_rows=8)
        assert set(result) == set(expected)
        for key, p in expected.items():
            assert result[key] == pytest.approx(p)


def test_an_outlier_stretches_a_feature(spark):
    rnd = random.Random(5)
    train_rows = [("t", i, rnd.randint(0, 1), rnd.random(), rnd.random(), rnd.random()) for i in range(600)]
    train_rows.append(("t", 600, 1, 1e12, 0.0, 0.0))
    query_rows = [("t", i, rnd.random(), rnd.random(), rnd.random()) for i in range(50)]
    query_rows.append(("t", 50, 1e11, 0.0, 0.0))
    train, queries = frames(spark, train_rows, query_rows)
    assert got(spark, train, queries, 7, bucket_rows=16) == pytest.approx(brute(train, queries, 7))


def test_a_query_meets_few_cells_when_all_rows_have_the_same_sum(spark):
    """Rows with one and the same sum of features can still be told apart."""
    rnd = np.random.default_rng(3)
    a, b = rnd.random((2, 4000)) * 100
    points = pd.DataFrame({"target": "t", "ord": range(4000), "label": 1, "a": a, "b": b, "c": -a - b})
    cells = Cells.cut(points[FEATS].to_numpy(), 40)
    places = cells.find(points[FEATS].to_numpy())
    boxes = {"t": (np.unique(places), *(points.groupby(places)[FEATS].agg(end).to_numpy() for end in ("min", "max")))}
    queries = spark.createDataFrame(points.head(200).assign(cell=0, r2=4.0))
    assert len(boxes["t"][0]) >= 100
    assert 200 <= cells_within_reach(queries, boxes, FEATS).count() < 200 * 5
