"""Search and facet filters over the raw evidence table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators.extract import utrim
from litmine.operators.typed import typed_records


def search_records(raw: DataFrame, q: str = "PEG") -> DataFrame:
    """``ord`` of the records whose joined search fields contain ``q`` literally, ignoring case.

    Null, empty and ``not_mentioned`` fields count as empty text; an empty ``q`` finds all.
    """
    fields = [F.coalesce(F.when(F.col(c) != S.NOT_MENTIONED, F.col(c)), F.lit("")) for c in S.SEARCH_FIELDS]
    return raw.where(F.lower(F.concat_ws(" ", *fields)).contains(F.lower(F.lit(q)))).select("ord")


def filter_facets(raw: DataFrame, species_contains: str | None = None, translocation: bool | None = None,
                  toxicity: bool | None = None, **facets: str | Iterable[str]) -> DataFrame:
    """``ord`` of the records that pass every facet given.

    A facet is a text column with the value or values wanted, compared with the trimmed value as
    written. An unknown outcome passes neither true nor false, and null passes no facet.
    """
    passes = F.lit(True)
    for column, wanted in facets.items():
        passes &= utrim(F.col(column)).isin([wanted] if isinstance(wanted, str) else list(wanted))
    if species_contains is not None:
        passes &= F.col("species").contains(species_contains)
    found = raw.where(passes).select("ord", *S.RECORD_FIELDS)
    for column, wanted in (("translocation_detected", translocation), ("cytotoxicity_observed", toxicity)):
        if wanted is not None:
            known = typed_records(found).where(F.col(column) == wanted).select("ord")
            found = found.join(known, "ord", "left_semi")
    return found.select("ord")
