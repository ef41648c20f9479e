"""Reads raw JSON harvest files, landed as one text value per file, into typed paper rows.

A file that is not one whole JSON array is set aside with its id, so that a cut-off download
or an error page neither ends the job nor vanishes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators.extract import utrim
from litmine.session import materialize

PAPER_KEYS = ("pmid", "pmcid", "doi", "year", "authors", "title", "abstract")


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _elements(content: str | None) -> list | None:
    """The elements of a file's array, numbers as written; None if the file is unreadable."""
    try:
        found = json.loads(content or "", parse_int=str, parse_float=str, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, list) else None


def _text(value: object) -> str | None:
    """Text as it is, but for halves of surrogate pairs, which no table can hold."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, name, content in zip(*(batch.column(c).to_pylist() for c in ("file_id", "batch", "content"))):
            elements = _elements(content)
            if elements is None:
                items, papers = [None], [{}]
            else:
                items = [i for i, element in enumerate(elements) if isinstance(element, dict)]
                papers = [elements[i] for i in items]
            yield pa.RecordBatch.from_arrays(
                [pa.array([file_id] * len(items), pa.int64()), pa.array(items, pa.int32()),
                 pa.array([name] * len(items), pa.string()),
                 *(pa.array([_text(p.get(key)) for p in papers], pa.string()) for key in PAPER_KEYS)],
                names=["file_id", "item", "batch", *PAPER_KEYS])


def read_harvest_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Papers and unreadable files of a table (file_id, batch, content).

    Papers have one row per object of a file's array, with its place as ``item``; elements that
    are no objects are passed over. Identifiers are trimmed, empty ones are null, and the year is
    the number that its text starts with. Unreadable files come as (file_id, batch).
    """
    fields = ", ".join(f"{key} string" for key in PAPER_KEYS)
    parsed = materialize(files.select("file_id", "batch", "content").mapInArrow(
        _parse, f"file_id long, item int, batch string, {fields}"))
    identifiers = [F.nullif(utrim(F.col(key)), F.lit("")).alias(key) for key in ("pmid", "pmcid", "doi")]
    year = F.regexp_extract(utrim(F.col("year")), "^[0-9]{4}", 0).try_cast("int").alias("year")
    papers = parsed.where("item is not null").select(
        "file_id", "item", "batch", *identifiers, year, "authors", "title", "abstract")
    return papers, parsed.where("item is null").select("file_id", "batch")


def land_harvest_files(files: DataFrame, papers_path: str, quarantine_path: str) -> DataFrame:
    """Write the papers and the unreadable files of ``files`` as tables; return the papers."""
    papers, unreadable = read_harvest_files(files)
    papers.write.parquet(papers_path)
    unreadable.write.parquet(quarantine_path)
    return files.sparkSession.read.parquet(papers_path)
