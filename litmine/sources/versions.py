"""A table that grows by versions and can be written again after a failure.

Every version adds a folder of rows, and a line in a small list that names the folder. Readers see
only listed folders, so a run that fails half-way leaves the table as it was. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _listed(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.parquet(f"{path}/versions").orderBy("version").collect()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The table at ``path`` as of a version, by default the latest; None if it has none yet."""
    folders = [f"{path}/{v['folder']}" for v in _listed(spark, path) if version is None or v["version"] <= version]
    return spark.read.parquet(*folders) if folders else None


def add_version(rows: DataFrame, path: str) -> int:
    """Adds ``rows`` to the table at ``path`` and returns the new version's number, from 1."""
    spark = rows.sparkSession
    version, folder = len(_listed(spark, path)) + 1, f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    entry = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{path}/versions")
    return version
