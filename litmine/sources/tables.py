"""Read the landed Parquet tables of a data folder with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litmine import schema as S

_SCHEMAS = {
    "papers": S.PAPERS_SCHEMA,
    "study_records": S.RAW_RECORDS_SCHEMA,
    "article_xml": S.ARTICLES_SCHEMA,
    "design_requests": S.REQUESTS_SCHEMA,
    "measured_designs": S.MEASURED_SCHEMA,
    "grid_factors": S.GRID_FACTORS_SCHEMA,
    "harvest_files": S.HARVEST_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables get their explicit schema (no inference)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def papers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "papers")


def study_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_records")


def article_xml(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_xml")


def design_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "design_requests")


def measured_designs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measured_designs")


def grid_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_factors")


def harvest_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "harvest_files")
