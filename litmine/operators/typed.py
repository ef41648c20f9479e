"""The typed view of raw study records: markers to NULL, strict booleans and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.functions import rules as R
from litmine.operators.extract import utrim


def missing_to_null(c: Column, markers=S.MISSING_MARKERS) -> Column:
    """NULL when the trimmed value is a missing marker; otherwise the value as written."""
    return F.when(~utrim(c).isin(*markers), c)


def strict_double(c: Column) -> Column:
    """A double when the trimmed text is an optional sign, digits and optional decimals."""
    t = utrim(c)
    return F.when(t.rlike(r"^[+-]?\d+(\.\d+)?$"), t.cast("double"))


def strict_boolean(c: Column) -> Column:
    return (F.when(c.isin(*S.TRUE_SPELLINGS), F.lit(True))
            .when(c.isin(*S.FALSE_SPELLINGS), F.lit(False)))


def typed_records(raw: DataFrame, markers=S.MISSING_MARKERS, **further: Column) -> DataFrame:
    """One typed row per raw record, keyed by ``ord``, with all 41 fields.

    ``further`` columns, given as name=expression, are taken from the raw record."""
    cols = []
    for name in S.RECORD_FIELDS:
        v = missing_to_null(F.col(name), markers)
        if name in S.NUMERIC_FIELDS:
            v = strict_double(v)
        elif name in S.BOOLEAN_FIELDS:
            v = strict_boolean(utrim(v))
        elif name == "year":
            t = utrim(v)
            v = F.when(t.rlike(r"^\d{4}$"), t.cast("int"))
        cols.append(v.alias(name))
    return raw.select(F.col("ord"), *cols, *[value.alias(name) for name, value in further.items()])


def gestational_day(stage: Column, markers=S.MISSING_MARKERS) -> Column:
    """Stage text to a gestational day: term 19, preterm 17, else a leading number with an
    optional GD/gd/E/e prefix when at most 21, else NULL."""
    t = utrim(stage)
    t = F.when(~t.isin(*markers), t)
    num = R.extract(t, r"^(?:GD|gd|E|e)?([0-9]+(?:\.[0-9]+)?)").try_cast("double")
    return (F.when(F.lower(t) == "term", F.lit(19.0))
            .when(F.lower(t) == "preterm", F.lit(17.0))
            .when(num <= 21, num))


def normalize_stage(raw: DataFrame) -> DataFrame:
    return raw.select("ord", gestational_day(F.col("gestational_stage")).alias("gd"))
