"""Jobs of the curation run: load, de-duplicate, screen, cite, allocate ids, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import curate as C
from litmine.operators import evidence as EV
from litmine.operators.findings import changed_findings
from litmine.operators.ordering import sort_rows
from litmine.operators.works import link_works
from litmine.session import materialize, scratch_path
from litmine.sources import tables
from litmine.sources.harvest_files import land_harvest_files
from litmine.sources.versions import add_version, read_version


def loaded_papers(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean the harvested papers and land them as a typed table at ``out_path`` (a fresh
    folder under the checkpoint folder by default)."""
    path = out_path or scratch_path(spark, "papers")
    C.load_papers(tables.papers(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select(
        "pos", "pmid", "pmcid", "doi", "year", "batch", "priority")


def papers_of_harvest_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Read the raw JSON harvest files; land their papers and the unreadable files as tables."""
    path = out_path or scratch_path(spark, "harvest")
    return land_harvest_files(tables.harvest_files(spark, folder), f"{path}/papers", f"{path}/unreadable")


def works_of_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Which harvested papers are the same work, by any shared identifier."""
    return link_works(tables.papers(spark, folder))


def records_of_relevant_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The 41-field evidence record of every paper on the topic, with typed fields."""
    return EV.typed_extraction(C.screen_relevant(tables.papers(spark, folder)))


def audited_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Compare the evidence table with its source papers; also write the agreement per field."""
    audit = materialize(EV.audit_records(tables.study_records(spark, folder), tables.papers(spark, folder)))
    EV.agreement(audit).write.parquet(out_path or scratch_path(spark, "agreement"))
    return audit


def deduplicated_papers(spark, folder):
    return C.dedupe_papers(C.distinct_papers(tables.papers(spark, folder)))


def deduplicated_added_batch(spark, folder):
    return C.dedupe_added_batch(C.distinct_papers(tables.papers(spark, folder)))


def unknown_papers(spark, folder):
    df = C.exclude_known(tables.papers(spark, folder), tables.study_records(spark, folder))
    return df.select("pos", "pmid")


def relevant_papers(spark, folder):
    return C.screen_relevant(tables.papers(spark, folder)).select("pos")


def incidental_mentions(spark, folder):
    return C.incidental_flags(tables.papers(spark, folder)).select(
        "pos", "mentions", "in_title", "kept")


def paper_citations(spark, folder):
    return C.citations(tables.papers(spark, folder))


def batch_unique_study_ids(spark, folder):
    papers = C.distinct_papers(tables.papers(spark, folder))
    cites = C.citations(papers).select("pos", "study_id")
    years = C.load_papers(papers).select("pos", "year")
    return C.suffix_ids(cites.join(years, "pos")).select("pos", "study_id")


def allocated_study_ids(spark, folder):
    return C.allocated_study_ids(tables.papers(spark, folder), tables.study_records(spark, folder))


def merged_records(spark, folder, table_path: str | None = None) -> DataFrame:
    """Add the records of new papers to the evidence table at ``table_path`` and return it.

    The table starts as a copy of the landed one. Each run adds a version with the records of
    papers that the table lacks; a second run over the same papers finds none and adds nothing."""
    path = table_path or scratch_path(spark, "evidence")
    table = read_version(spark, path)
    if table is None:
        add_version(C.as_raw_records(tables.study_records(spark, folder)), path)
        table = read_version(spark, path)
    new = materialize(C.numbered_records(table, C.clean_new_records(tables.papers(spark, folder), table)))
    if not new.isEmpty():
        add_version(new, path)
    return read_version(spark, path)


def sorted_citations(spark, folder) -> DataFrame:
    """Harvested papers in the alphabetical order of their study ids."""
    return sort_rows(C.citations(tables.papers(spark, folder)), "study_id", "pos").select("position", "pos", "study_id")


def new_harvest_records(spark, folder):
    return C.harvest_new_records(tables.papers(spark, folder), tables.study_records(spark, folder))


def table_with_added_batch(spark, folder):
    return C.append_paper_batch(tables.papers(spark, folder), tables.study_records(spark, folder))


def refined_materials(spark, folder):
    """Material re-classification of the table's records that are unspecified or missing,
    from the text of their paper (matched on PMID to one harvested paper)."""
    papers = C.distinct_papers(tables.papers(spark, folder))
    one = C.dedupe_papers(papers).unionByName(
        C.dedupe_added_batch(papers)).groupBy("pmid").agg(F.max("pos").alias("pos"))
    recs = tables.study_records(spark, folder).withColumn("_pmid", C.trimmed_pmid(F.col("pmid")))
    rows = C.left_join_known(recs, one.withColumnRenamed("pmid", "_pmid"), "_pmid")
    refined = C.refine_materials(rows, papers)
    return refined.select("ord", "core_material", "material_class")


def findings_that_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Papers that state something else than at an earlier harvest, with their records to review."""
    return changed_findings(tables.papers(spark, folder), tables.study_records(spark, folder))
