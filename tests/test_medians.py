"""Medians by narrowing agree with sorting all values."""

import random
import statistics

import pytest

from litmine.operators.explore import numeric_profile
from litmine.operators.medians import exact_medians


def test_medians_of_skewed_groups(spark):
    rnd = random.Random(3)
    rows = [("even", float(i), None) for i in range(10)]
    rows += [("copies", 7.0, 1.0)] * 999 + [("copies", rnd.gauss(0, 1), 2.0) for _ in range(1000)]
    rows += [("wide", rnd.choice([1e-300, 1.0, 1e300]) * rnd.random(), -1.0) for _ in range(20_001)]
    rows += [(None, 4.0, None), (None, None, None), ("odd", float("nan"), 0.0), ("odd", 1.0, 0.0), ("odd", 2.0, 5.0)]
    df = spark.createDataFrame(rows, "kind string, a double, b double").repartition(7)
    found = {(r["kind"], r["feature"]): (r["n"], r["median"]) for r in exact_medians(df, ["a", "b"], ["kind"]).collect()}
    for kind in {r[0] for r in rows}:
        for k, name in ((1, "a"), (2, "b")):
            values = sorted((r[k] for r in rows if r[0] == kind and r[k] is not None), key=lambda v: (v != v, v))
            middle = statistics.fmean(values[(len(values) - 1) // 2:len(values) // 2 + 1]) if values else None
            assert found.pop((kind, name)) == (len(values), pytest.approx(middle))
    assert not found


def test_profile_of_a_field(spark):
    df = spark.createDataFrame([(20.0,), (5.0,), (5.0,), (None,), (90.0,)], "size_nm double")
    assert numeric_profile(df, smallest=2).first().asDict() == {
        "n": 4, "min": 5.0, "max": 90.0, "median": 12.5, "smallest": [5.0, 20.0]}
    assert numeric_profile(df.limit(0)).first().asDict() == {
        "n": 0, "min": None, "max": None, "median": None, "smallest": None}
