"""Versioned tables, sorting, rounding and re-classified materials. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators import curate, design
from litmine.operators.ordering import sort_rows
from litmine.plans import curation
from litmine.sources import tables
from litmine.sources.versions import add_version, read_version


def test_a_failed_write_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_version(spark, path) is None
    assert add_version(spark.range(5), path) == 1
    with pytest.raises(Exception):
        add_version(spark.range(5, 9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert read_version(spark, path).count() == 5
    assert add_version(spark.range(5, 7), path) == 2
    assert read_version(spark, path).count() == 7 and read_version(spark, path, 1).count() == 5


def test_merging_twice_adds_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "evidence")
    old = tables.study_records(spark, odd)
    first = curation.merged_records(spark, odd, path)
    assert first.columns == ["ord", *S.RECORD_FIELDS]
    new = first.join(old, "ord", "left_anti").collect()
    assert new and first.count() == old.count() + len(new)
    assert first.exceptAll(old.select(first.columns)).count() == len(new)
    assert not {r.study_id for r in new} & {r.study_id for r in old.collect()}
    folders = sorted(os.listdir(path))
    assert curation.merged_records(spark, odd, path).count() == first.count()
    assert sorted(os.listdir(path)) == folders


NAMES = ["Celikan_1999", "Çelikan_1999", "Celikan_2000", "Łowiska_2010", "Lozek_2001", "ostvald_2001", "Ostvald_2001",
         "Østvald_2001", "Ozel_2000"]


@pytest.mark.parametrize("ascending", [True, False])
def test_text_sorts_as_a_reader_expects(spark, ascending):
    rows = [(i, name) for i, name in enumerate(NAMES * 2)] + [(100, None), (99, ""), (98, None)]
    df = spark.createDataFrame(rows, "pos long, name string").repartition(5)
    found = [(r.name, r.pos) for r in sort_rows(df, "name", "pos", ascending).orderBy("position").collect()]
    names = NAMES if ascending else NAMES[::-1]
    expected = [(name, NAMES.index(name) + k * len(NAMES)) for name in names for k in (0, 1)]
    assert found == [*expected, (None, 98), ("", 99), (None, 100)]


def test_numbers_sort_by_value(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 9.0), (3, None), (4, -1.0)], "pos long, size double")
    assert [r.pos for r in sort_rows(df, "size", "pos").orderBy("position").collect()] == [4, 2, 1, 3]


def test_percentages_are_rounded_once(spark):
    shares = {0.58504: 59, 0.57496: 57, 0.585: 58, 0.575: 58, 0.5749999999: 57, 1.0: 100, 0.0: 0, 0.145: 14, 0.29: 29}
    df = spark.createDataFrame([(s,) for s in shares], "p double")
    assert {r.p: r.pct for r in df.select("p", design.percent(F.col("p")).alias("pct")).collect()} == shares


def test_missing_materials_are_classified_from_the_paper(spark):
    papers = spark.createDataFrame([(1, "Silk particles in pregnancy", "Fibroin crossed."), (2, "Other", None)],
                                   "pos long, title string, abstract string")
    old = ["NP_unspecified", "not_mentioned", "", " none ", "NM", None, "Ag"]
    rows = [(10 * k + i, pos, m, "old") for k, pos in enumerate((1, 2, None)) for i, m in enumerate(old)]
    df = spark.createDataFrame(rows, "ord long, pos long, core_material string, material_class string")
    found = {r.ord: r.core_material for r in curate.refine_materials(df, papers).collect()}
    assert [found[i] for i in range(7)] == ["silk"] * 6 + ["Ag"]
    assert all(found[10 * k + i] == m for k in (1, 2) for i, m in enumerate(old))
