"""Jobs that type, profile, search and export the evidence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import explore as E
from litmine.operators import search as SE
from litmine.operators.typed import normalize_stage, typed_records
from litmine.session import materialize, scratch_path
from litmine.sources import records as csvio
from litmine.sources import tables


def typed_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return typed_records(tables.study_records(spark, folder))


def gestational_days(spark, folder):
    return normalize_stage(tables.study_records(spark, folder))


def field_value_counts(spark, folder, column: str = "core_material", top: int = 15):
    return E.value_counts(tables.study_records(spark, folder), column, top)


def records_per_year(spark, folder):
    return E.year_histogram(tables.study_records(spark, folder))


def coverage_per_field(spark, folder):
    return E.field_coverage(tables.study_records(spark, folder))


def numeric_field_profile(spark, folder, column: str = "size_nm"):
    return E.numeric_profile(typed_records(tables.study_records(spark, folder)), column)


def filter_choices(spark, folder):
    return E.facet_values(tables.study_records(spark, folder))


def record_fields(spark, folder):
    return E.record_detail(typed_records(tables.study_records(spark, folder)))


def holdout_split(spark, folder, pattern: str | None = None):
    recs = tables.study_records(spark, folder)
    if pattern is None:
        key = E.hot_study_key(recs)
        pattern = "^" + "\\Q" + (key or "") + "\\E"
    return E.split_holdout(recs, pattern)


def outcome_rates_by_day(spark, folder, min_n: int = 3):
    return E.rates_by_day(tables.study_records(spark, folder), min_n)


def outcome_rates_by_band(spark, folder):
    return E.rates_by_stage_band(tables.study_records(spark, folder))


def outcome_rates_by_material(spark, folder):
    return E.material_outcome_rates(typed_records(tables.study_records(spark, folder)))


def headline_counts(spark, folder):
    return E.workbook_summary(tables.study_records(spark, folder))


def sparse_records(spark, folder, min_missing: int = 15, limit: int = 40):
    return E.select_sparse(tables.study_records(spark, folder), min_missing, limit)


def exported_view(spark, folder, out_path: str | None = None, **filters) -> DataFrame:
    """The explorer view (filters, search, sort); also written as a headed CSV of the 41
    fields in table order to ``out_path`` (a fresh folder under the checkpoint folder by
    default)."""
    view = materialize(E.explorer_view(tables.study_records(spark, folder), **filters))
    from litmine.schema import RECORD_FIELDS
    csvio.write_csv(view.orderBy("pos"), out_path or scratch_path(spark, "explorer-export"),
                    RECORD_FIELDS)
    return view


def records_round_trip(spark, folder, out_path: str | None = None) -> DataFrame:
    """Write the table as headed CSV (quotes doubled, NULL empty, nothing trimmed) and read
    it back with every column as text."""
    cols = csvio.record_columns()
    path = out_path or scratch_path(spark, "records-csv")
    csvio.write_csv(tables.study_records(spark, folder), path, cols)
    return csvio.read_text_csv(spark, path, cols)


def records_naming_peg(spark, folder):
    """Records that mention PEG in any searchable field."""
    return SE.search_records(tables.study_records(spark, folder), "PEG")


def lipid_records_without_crossing(spark, folder):
    """Records on lipid particles that did not cross the placenta."""
    return SE.filter_facets(tables.study_records(spark, folder), translocation=False,
                            core_material=("liposome", "LNP", "lipid_NP"))
