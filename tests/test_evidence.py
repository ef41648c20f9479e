"""Harvest files, works, audits, matrices and the published report on small hand-made rows."""

import json

from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators import design as D
from litmine.operators import evidence as EV
from litmine.operators.works import link_works
from litmine.plans import curation, modelling, reports
from litmine.sources import tables
from litmine.sources.harvest_files import land_harvest_files

from .conftest import rows_of


def _papers(spark, rows):
    """Papers from dictionaries; fields left out are null."""
    names = S.PAPERS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], S.PAPERS_SCHEMA)


def test_harvest_files_keep_papers_and_set_the_rest_aside(spark, tmp_path):
    # All files are made up; the broken ones are broken on purpose.
    whole = json.dumps([{"pmid": 12, "year": "2019 Mar", "title": " café ", "keywords": ["x"]}, None, 7, {},
                        {"pmid": " 13 ", "pmcid": "", "year": 2020, "doi": None}])
    contents = [whole, whole[:-5], "<html>busy</html>", "", None, '{"pmid": "1"}', "[]", "[{}] more", "[NaN]",
                '[{"title": "\\ud800"}]']
    files = spark.createDataFrame([(i, "found", c) for i, c in enumerate(contents)],
                                  "file_id long, batch string, content string")
    papers = land_harvest_files(files, f"{tmp_path}/papers", f"{tmp_path}/unreadable")
    assert rows_of(papers, ["file_id", "item", "pmid", "pmcid", "year", "title"]) == [
        (0, 0, "12", None, 2019, " café "), (0, 3, None, None, None, None), (0, 4, "13", None, 2020, None),
        (9, 0, None, None, None, "�")]
    unreadable = spark.read.parquet(f"{tmp_path}/unreadable")
    assert {r.file_id for r in unreadable.collect()} == {1, 2, 3, 4, 5, 7, 8}


def test_works_follow_any_shared_identifier(spark):
    rows = [dict(pos=5, pmid="1 ", pmcid="PMC7"), dict(pos=3, pmcid="7", doi="10.1/A"), dict(pos=9, doi="10.1/a "),
            dict(pos=9, doi="10.1/a "), dict(pos=1, pmid="", doi=None), dict(pos=2, pmid=" ", pmcid="PMC"), dict(pos=4, pmid="7")]
    assert rows_of(link_works(_papers(spark, rows))) == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (9, 3, 3)]


def test_audit_compares_each_record_with_its_paper(spark):
    paper = dict(pos=1, pmid="11", batch="found", title="Gold nanoparticles", abstract="Exposed for 24 h.")
    names = S.RAW_RECORDS_SCHEMA.fieldNames()
    records = [dict(ord=1, pmid=" 11", exposure_duration_h="24"), dict(ord=2, pmid="11", exposure_duration_h="48", translocation_detected="TRUE"),
               dict(ord=3, pmid="11"), dict(ord=4, pmid="not_mentioned"), dict(ord=5)]
    records = spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], S.RAW_RECORDS_SCHEMA)
    audit = EV.audit_records(records, _papers(spark, [paper]))
    verdicts = {(r.ord, r.field): r.verdict for r in audit.collect()}
    assert len(verdicts) == 21
    assert [verdicts[i, "exposure_duration_h"] for i in (1, 2, 3)] == ["agree", "differ", "only_paper"]
    assert verdicts[2, "translocation_detected"] == "only_record" and verdicts[1, "gestational_day"] == "neither"
    assert EV.agreement(audit).agg(F.sum("n_records")).first()[0] == 21


def test_matrix_scaling_makes_one_the_best_cell(spark):
    cells = spark.createDataFrame([("up", "a", 0.2), ("up", "b", 0.7), ("down", "a", 0.2), ("down", "b", 0.7), ("flat", "a", 0.4)],
                                  "measure string, cell string, value double")
    scaled = D.scale_matrix(cells, F.col("measure") == "down", by=("measure",))
    assert rows_of(scaled, ["measure", "cell", "scaled"]) == [
        ("down", "a", 1.0), ("down", "b", 0.0), ("flat", "a", 0.5), ("up", "a", 0.0), ("up", "b", 1.0)]
    assert D.scale_matrix(cells).where("scaled = 1").count() == 2


def test_untested_pairs_leave_out_what_was_tried(spark):
    scored = spark.createDataFrame([(1, "PEG", "none", 0.5), (2, "PEG", "none", 0.5), (3, "PEG", "RGD", 0.9), (4, "NH2", "none", 0.5000000001),
                                    (5, "NH2", "RGD", 0.1)], "design_id long, surface_coating string, targeting_ligand string, score double")
    records = spark.createDataFrame([("Au", "PEG ", "RGD"), ("Ag", "NH2", "none"), ("Au", "PEG", None)],
                                    "core_material string, surface_coating string, targeting_ligand string")
    measured = spark.createDataFrame([("NH2", "RGD")], "coating string, ligand string")
    requests = spark.createDataFrame([(1, " PEG", "none"), (1, " PEG", "none"), (2, "PEG", "none"), (3, None, "none")],
                                     "request_id long, coating string, ligand string")
    found = D.untested_pairs(scored, records, measured, requests)
    assert [(r["rank"], r.design_id, r.n_requests) for r in found.orderBy("rank").collect()] == [(1, 1, 2), (2, 4, 0)]


def test_extracted_records_are_typed(spark, odd):
    records = curation.records_of_relevant_papers(spark, odd)
    types = dict(records.dtypes)
    assert types["year"] == "int" and types["size_nm"] == "double" and types["cytotoxicity_observed"] == "boolean"
    assert records.where("targeting_ligand is null or core_material = 'not_mentioned'").isEmpty()
    assert records.count() == records.select("pos").distinct().count() == curation.relevant_papers(spark, odd).count()


def test_published_report_holds_its_numbers(spark, sf01, tmp_path):
    found = reports.published_numbers(spark, sf01, f"{tmp_path}/report")
    [document] = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/report").collect()]
    assert set(document) == set(reports.REPORT_SECTIONS)
    rows = {(r.section, r.entry, r.measure): r.value for r in found.collect()}
    cell = document["heatmap"][0]
    assert rows["heatmap", f"{cell['surface_coating']},{cell['targeting_ligand']}", "score"] == cell["score"]
    assert any(value is None for value in rows.values())


def test_prepared_rows_follow_appended_records(spark, sf01, tmp_path):
    records = tables.study_records(spark, sf01)
    records.where("ord < 300").write.parquet(f"{tmp_path}/study_records.parquet")
    tables.grid_factors(spark, sf01).write.parquet(f"{tmp_path}/grid_factors.parquet")
    first = modelling.dataset(spark, str(tmp_path))
    assert modelling.dataset(spark, str(tmp_path)) is first
    records.where("ord >= 300").write.mode("append").parquet(f"{tmp_path}/study_records.parquet")
    assert modelling.dataset(spark, str(tmp_path)).rows.count() > first.rows.count()
