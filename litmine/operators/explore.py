"""Profiling, search and export of the evidence table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators.extract import utrim
from litmine.operators.medians import exact_medians
from litmine.operators.ordering import sequence_within
from litmine.operators.typed import gestational_day, missing_to_null, typed_records


def value_counts(records: DataFrame, column: str = "core_material", top: int = 15) -> DataFrame:
    """Most common values of one field (as written, markers included, NULL skipped)."""
    counts = (records.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")))
    best = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(top)
    return sequence_within(best, [], [F.col("n").desc(), F.col("value").asc()], out="rank",
                           partitions=1).select(F.col("rank").cast("int"), "value", "n")


def year_histogram(records: DataFrame) -> DataFrame:
    """Rows per publication year as written (junk years are their own rows)."""
    return (records.filter(F.col("year").isNotNull() & (F.col("year") != S.NOT_MENTIONED))
            .groupBy("year").agg(F.count("*").alias("n")).orderBy("year"))


def field_coverage(records: DataFrame, markers=S.COVERAGE_MISSING) -> DataFrame:
    """Filled count and percentage per field; fields never filled are omitted."""
    aggs = [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*markers)).alias(c)
            for c in S.RECORD_FIELDS]
    wide = records.agg(F.count("*").alias("_rows"), *aggs)
    stacked = wide.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.lit(i + 1).alias("position"),
                                     F.col(c).alias("filled"))
                            for i, c in enumerate(S.RECORD_FIELDS)])).alias("f"))
    return stacked.select(
        F.col("f.field").alias("field"), F.col("f.position").cast("int").alias("position"),
        F.col("f.filled").cast("long").alias("filled"), F.col("_rows").cast("long").alias("rows"),
        F.round(F.col("f.filled") * 100.0 / F.col("_rows"), 1).alias("pct"),
    ).filter(F.col("filled") > 0)


def numeric_profile(typed: DataFrame, column: str = "size_nm", smallest: int = 10) -> DataFrame:
    """n, min, max, exact median and the smallest distinct values of a numeric field."""
    vals = typed.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    low = (vals.distinct().orderBy("v").limit(smallest)
           .agg(F.sort_array(F.collect_list("v")).alias("s")))
    middle = exact_medians(vals, ["v"]).select("median")
    stats = vals.agg(F.count("*").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
                     F.first(middle.scalar()).alias("median"))
    return stats.select(
        "n", "min", "max", "median",
        F.when(F.col("n") > 0, low.scalar()).alias("smallest"))


def facet_values(records: DataFrame,
                 facets=("core_material", "model_type", "species", "source")) -> DataFrame:
    """Distinct non-missing values offered as filter choices, in binary order per facet."""
    items = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"))
                                for f in facets]))
    df = (records.select(items.alias("x")).select("x.facet", "x.value")
          .filter(F.col("value").isNotNull() & ~F.col("value").isin("", S.NOT_MENTIONED))
          .distinct())
    return sequence_within(df, ["facet"], [F.col("value").asc()], out="pos").select(
        "facet", "value", F.col("pos").cast("int"))


_URLS = {
    "doi": ("https://doi.org/", ""),
    "pmid": ("https://pubmed.ncbi.nlm.nih.gov/", "/"),
    "pmcid": ("https://www.ncbi.nlm.nih.gov/pmc/articles/", "/"),
}


def record_detail(typed: DataFrame) -> DataFrame:
    """One row per record and filled field: field, position, value as text and a link."""
    items = []
    for i, c in enumerate(S.RECORD_FIELDS):
        v = F.col(c)
        text = F.when(v, F.lit("true")).when(~v, F.lit("false")) if c in S.BOOLEAN_FIELDS \
            else v.cast("string")
        url = F.lit(None).cast("string")
        if c in _URLS:
            pre, post = _URLS[c]
            url = F.concat(F.lit(pre), utrim(v), F.lit(post))
        items.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("field"),
                                                      F.lit(i + 1).alias("position"),
                                                      text.alias("value"), url.alias("url"))))
    return (typed.select("ord", F.explode(F.array_compact(F.array(*items))).alias("d"))
            .select("ord", "d.field", F.col("d.position").cast("int").alias("position"),
                    "d.value", "d.url"))


def split_holdout(records: DataFrame, pattern: str) -> DataFrame:
    """``holdout`` is true where study_id matches the pattern; a NULL id is training."""
    return records.select("ord", F.coalesce(F.col("study_id").rlike(pattern),
                                            F.lit(False)).alias("holdout"))


def hot_study_key(records: DataFrame) -> str | None:
    """The most common study id (ties to the smaller id): the default held-out study."""
    row = (records.filter(F.col("study_id").isNotNull()).groupBy("study_id").count()
           .orderBy(F.col("count").desc(), F.col("study_id")).select("study_id").first())
    return row[0] if row else None


def _rate(flag: Column) -> Column:
    return F.round(F.avg(flag.cast("double")), 3)


def rates_by_day(raw: DataFrame, min_n: int = 3, strict_n: int = 3,
                 strict_day: float = 10.0) -> DataFrame:
    typed = typed_records(raw, gd=gestational_day(F.col("gestational_stage")))
    per = (typed.filter(F.col("gd").isNotNull()).groupBy("gd").agg(
        F.count("translocation_detected").alias("n_trans"),
        _rate(F.col("translocation_detected")).alias("trans_rate"),
        F.count("placental_accumulation").alias("n_accum"),
        _rate(F.col("placental_accumulation")).alias("accum_rate")))
    return (per.filter((F.col("n_trans") >= min_n) | (F.col("n_accum") >= min_n))
            .withColumn("strict_trans", (F.col("n_trans") >= strict_n) & (F.col("gd") >= strict_day))
            .withColumn("strict_accum", (F.col("n_accum") >= strict_n) & (F.col("gd") >= strict_day)))


# Gestational-day bands, lower bound inclusive.
STAGE_BANDS = [("12-13", 12.0, 14.0), ("14-15", 14.0, 15.5), ("15.5-17", 15.5, 17.5),
               ("17.5+", 17.5, None)]


def rates_by_stage_band(raw: DataFrame) -> DataFrame:
    typed = typed_records(raw, gd=gestational_day(F.col("gestational_stage")))
    band = None
    for name, lo, hi in STAGE_BANDS:
        cond = F.col("gd") >= lo
        if hi is not None:
            cond = cond & (F.col("gd") < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    per = (typed.withColumn("band", band).filter(F.col("band").isNotNull()).groupBy("band").agg(
        F.count("translocation_detected").alias("n"),
        _rate(F.col("translocation_detected")).alias("trans_rate"),
        _rate(F.col("placental_accumulation")).alias("accum_rate")))
    return per.filter(F.col("n") > 0)


def material_outcome_rates(typed: DataFrame) -> DataFrame:
    return typed.groupBy("core_material").agg(
        F.count("*").alias("n"),
        F.count_distinct("study_id").alias("studies"),
        F.count("translocation_detected").alias("n_trans"),
        _rate(F.col("translocation_detected")).alias("trans_rate"),
        F.count("placental_accumulation").alias("n_accum"),
        _rate(F.col("placental_accumulation")).alias("accum_rate"),
        F.count("cytotoxicity_observed").alias("n_tox"),
        _rate(F.col("cytotoxicity_observed")).alias("tox_rate"),
    )


# Named material cohorts of the workbook, in report order.
COHORT_MATERIALS = ["Au", "Ag", "liposome", "LNP", "PLGA", "polystyrene", "TiO2", "SiO2"]
LIPID_FAMILY = ["liposome", "LNP", "lipid_NP"]
CONFIDENCE_LEVELS = ["high", "medium", "low"]


def workbook_summary(raw: DataFrame) -> DataFrame:
    """Headline counts of the table, one row per metric (zero counts kept)."""
    typed = typed_records(raw)
    mat = F.col("core_material")
    metrics = [
        ("rows", F.count("*")),
        ("studies", F.count_distinct("study_id")),
        ("pmids", F.count_distinct(utrim(F.col("pmid")))),
        ("materials", F.count_distinct("core_material")),
        ("year_min", F.min("year")),
        ("year_max", F.max("year")),
    ]
    metrics += [(f"cohort_{m}", F.count_if(mat == m)) for m in COHORT_MATERIALS]
    metrics += [
        ("cohort_other", F.count_if(mat.isNull() | ~mat.isin(*COHORT_MATERIALS))),
        ("cohort_lipid_family", F.count_if(mat.isin(*LIPID_FAMILY))),
        ("cohort_gold_or_lipid", F.count_if(mat.isin("Au", *LIPID_FAMILY))),
    ]
    metrics += [(f"confidence_{c}", F.count_if(F.col("confidence") == c))
                for c in CONFIDENCE_LEVELS]
    wide = typed.agg(*[e.cast("long").alias(f"m{i}") for i, (_, e) in enumerate(metrics)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"m{i}").alias("value"))
        for i, (name, _) in enumerate(metrics)])).alias("x")).select("x.metric", "x.value")


def search_text(raw: DataFrame, columns=S.SEARCH_FIELDS) -> Column:
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def explorer_view(raw: DataFrame, material: str | None = None, model: str | None = None,
                  species: str | None = None, source: str | None = None,
                  confidence: str | None = None, translocation: str | None = None,
                  accumulation: str | None = None, q: str = "", sort: str = "ord",
                  ascending: bool = True) -> DataFrame:
    """Filter, search and sort the table as the explorer does.

    Equality filters compare trimmed raw values; outcome filters take ``yes``/``no`` and
    never pass unknowns; ``q`` is a literal, case-insensitive substring of the joined
    search columns. Sorting uses the typed column, missing last both ways, ties by ord.
    Returns ``pos`` 1..n with all fields as text, missing values as empty strings.
    """
    typed = typed_records(raw, written=F.struct(*S.RECORD_FIELDS))
    df = typed.select("ord", "written.*", *[F.col(c).alias(f"_t_{c}") for c in S.RECORD_FIELDS])
    for col, value in (("core_material", material), ("model_type", model),
                       ("species", species), ("source", source), ("confidence", confidence)):
        if value is not None:
            df = df.filter(utrim(F.col(col)) == value.strip())
    for col, value in (("translocation_detected", translocation),
                       ("placental_accumulation", accumulation)):
        if value is not None:
            df = df.filter(F.col(f"_t_{col}") == F.lit(value.lower() == "yes"))
    if q:
        df = df.filter(search_text(df).contains(q.lower()))
    key = F.col(f"_t_{sort}") if sort in S.RECORD_FIELDS else F.col(sort)
    order = [key.asc_nulls_last() if ascending else key.desc_nulls_last(), F.col("ord").asc()]
    numbered = sequence_within(df, [], order, out="pos")
    return numbered.select(
        F.col("pos").cast("long"), F.col("ord").cast("long"),
        *[F.coalesce(missing_to_null(F.col(c)), F.lit("")).alias(c) for c in S.RECORD_FIELDS])


def select_sparse(raw: DataFrame, min_missing: int = 15, limit: int | None = 40,
                  cohort=("Au", "liposome", "LNP", "lipid_NP")) -> DataFrame:
    """Records worth filling from full text: a PMCID, a gold or lipid material and at least
    ``min_missing`` fields written exactly ``not_mentioned``; the first ``limit`` by ord."""
    n_missing = sum(F.when(F.col(c) == S.NOT_MENTIONED, 1).otherwise(0) for c in S.RECORD_FIELDS)
    pmcid = utrim(F.col("pmcid"))
    df = (raw.select("ord", "pmcid", n_missing.cast("int").alias("n_missing"),
                     F.col("core_material"))
          .filter(pmcid.isNotNull() & (pmcid != "") & (pmcid != S.NOT_MENTIONED)
                  & F.col("core_material").isin(*cohort) & (F.col("n_missing") >= min_missing)))
    if limit is not None:
        df = df.orderBy("ord").limit(limit)
        return sequence_within(df, [], ["ord"], out="rank", partitions=1).select(
            F.col("rank").cast("int"), "ord", "pmcid", "n_missing")
    return sequence_within(df, [], ["ord"], out="rank").select(
        F.col("rank").cast("int"), "ord", "pmcid", "n_missing")
