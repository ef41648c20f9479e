"""Properties of the keyed, ordered and set-level jobs, checked against brute-force Python
on small hand-built rows and on the sf0.01 and odd tables."""

import itertools
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from litmine.operators import curate as C
from litmine.operators import design as D
from litmine.operators.ordering import best_per_group, running_totals, sequence_within
from litmine.sources import tables

from .conftest import rows_of


def _word(n):
    """n-th word over a..z in length-then-alphabetical order (0 -> a, 26 -> aa)."""
    length, start = 1, 0
    while n - start >= 26 ** length:
        start += 26 ** length
        length += 1
    off, out = n - start, ""
    for i in range(length):
        out += chr(97 + (off // 26 ** (length - 1 - i)) % 26)
    return out


def _slot(base, n):
    return base if n == 0 else base + _word(n)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_running_totals_split_a_hot_key(spark, parts):
    rng = random.Random(parts)
    # One key holds most rows, so it is spread over several range partitions.
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", i, rng.randrange(10))
            for i in range(600)] + [(None, 600 + i, 1) for i in range(5)]
    df = spark.createDataFrame(data, "key string, pos long, v long")
    got = running_totals(df, ["key"], ["pos"], {"cum": F.col("v")}, partitions=parts)
    expected, acc = [], {}
    for key, pos, v in sorted(data, key=lambda r: r[1]):
        acc[key] = acc.get(key, 0) + v
        expected.append((key, pos, v, acc[key]))
    assert rows_of(got, ["key", "pos", "v", "cum"]) == sorted(
        expected, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sequence_within_does_not_depend_on_partition_count(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), F.col("id").alias("pos"))
    one = rows_of(sequence_within(df, ["g"], ["pos"], partitions=1))
    many = rows_of(sequence_within(df.repartition(13), ["g"], ["pos"], partitions=11))
    assert one == many
    assert max(r[2] for r in one) == 167


def test_best_per_group_keeps_the_greatest_tuple(spark):
    rows = [("a", 1.0, 5), ("a", 1.0, 3), ("a", 0.5, 1), ("b", None, 2), ("b", 0.1, 9)]
    df = spark.createDataFrame(rows, "g string, score double, id long")
    best = best_per_group(df, ["g"], [F.col("score"), -F.col("id")], ["score", "id"])
    assert rows_of(best) == [("a", 1.0, 3), ("b", 0.1, 9)]


def test_suffix_words_round_trip(spark):
    ns = [0, 1, 25, 26, 27, 51, 52, 701, 702, 703, 18277]
    df = spark.createDataFrame([(n,) for n in ns], "n long")
    out = df.select("n", C.suffix_letters(F.col("n")).alias("w"))
    back = out.select("n", "w", C.suffix_rank(F.col("w")).alias("m")).collect()
    for r in back:
        assert r["w"] == _word(r["n"])
        assert r["m"] == r["n"]


def _brute_allocate(new_rows, used):
    taken = set(used)
    out = {}
    for base, group in itertools.groupby(sorted(new_rows, key=lambda r: (r[1], r[0])),
                                         key=lambda r: r[1]):
        n = 0
        for pos, _ in sorted(group):
            while _slot(base, n) in taken:
                n += 1
            out[pos] = _slot(base, n)
            taken.add(out[pos])
    return out


def test_allocate_ids_takes_the_first_free_slots(spark):
    # Study ids below are made up for the test.
    used = ["Lee_2020", "Lee_2020b", "Lee_2020d", "Lee_2020z", "Lee_2020ab", "Lee_2020a",
            "Kim_2019c", "Park_2018", "Park_2018x"]
    new_rows = ([(i, "Lee_2020") for i in range(30)] + [(100 + i, "Kim_2019") for i in range(4)]
                + [(200, "Park_2018"), (201, "Novak_2021"), (202, "Novak_2021")])
    random.Random(7).shuffle(new_rows)
    got = C.allocate_ids(spark.createDataFrame(new_rows, "pos long, study_id string"),
                         spark.createDataFrame([(u,) for u in used], "study_id string"))
    got = {r["pos"]: r["study_id"] for r in got.collect()}
    assert got == _brute_allocate(new_rows, used)
    assert len(set(got.values())) == len(new_rows)
    assert not set(got.values()) & set(used)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_allocated_ids_are_new_and_unique(spark, data_root, which):
    folder = f"{data_root}/{which}"
    ids = [r["study_id"] for r in
           C.allocated_study_ids(tables.papers(spark, folder),
                                 tables.study_records(spark, folder)).collect()]
    used = {r[0] for r in C.used_study_ids(tables.study_records(spark, folder)).collect()}
    assert len(ids) == len(set(ids))
    assert not set(ids) & used


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_appending_a_batch_twice_adds_nothing(spark, data_root, which):
    folder = f"{data_root}/{which}"
    papers, records = tables.papers(spark, folder), tables.study_records(spark, folder)
    once = C.append_paper_batch(papers, records).cache()
    twice = C.append_paper_batch(papers, once)
    n_records = records.count()
    assert once.count() >= n_records
    assert twice.count() == once.count()
    assert once.columns == records.columns
    assert once.select("ord").distinct().count() == once.count()
    new_ids = once.filter(F.col("ord") > records.agg(F.max("ord")).scalar())
    old = {r[0] for r in C.used_study_ids(records).collect()}
    fresh = [r["study_id"] for r in new_ids.select("study_id").collect()]
    assert len(fresh) == len(set(fresh)) and not set(fresh) & old
    once.unpersist()


@pytest.mark.parametrize("preset", ["analysis", "liposome", "gold"])
def test_grid_size_is_the_product_of_level_counts(spark, data_root, preset):
    folder = f"{data_root}/sf0.01"
    counts = duckdb.sql(
        f"SELECT count(DISTINCT level_pos) FROM read_parquet('{folder}/grid_factors.parquet') "
        f"WHERE preset = '{preset}' GROUP BY factor").fetchall()
    grid = D.design_grid(tables.grid_factors(spark, folder), preset)
    n = grid.count()
    assert n == math.prod(c[0] for c in counts)
    assert grid.select("design_id").distinct().count() == n
    assert grid.agg(F.min("design_id"), F.max("design_id")).first() == (0, n - 1)
