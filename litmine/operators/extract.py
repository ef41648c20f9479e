"""Field extraction from paper text: one native Spark expression per field.

Every function takes the lower-cased paper text as a Column and returns a Column, so a
whole rule pack compiles into one projection that runs inside whole-stage code
generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.functions import packs as P
from litmine.functions import rules as R
from litmine.schema import MISSING_MARKERS, NOT_MENTIONED, RECORD_FIELDS


def with_paper_text(papers: DataFrame, title: str = "title", abstract: str = "abstract",
                    out: str = "text") -> DataFrame:
    """Add ``text`` = lower(title + ' ' + abstract), NULL parts as empty, and the
    original-case ``<out>_cased`` used by the few case-sensitive cues."""
    cased = F.concat_ws(" ", F.coalesce(F.col(title), F.lit("")),
                        F.coalesce(F.col(abstract), F.lit("")))
    return papers.withColumn(f"{out}_cased", cased).withColumn(out, F.lower(cased))


def _struct_first(text: Column, rules, names: tuple[str, str]) -> Column:
    """*first* rule returning a (label, class) struct."""
    expr = None
    for label, cls, pattern in rules:
        val = F.struct(F.lit(label).alias(names[0]), F.lit(cls).alias(names[1]))
        cond = R.matches(text, pattern)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    null = F.struct(F.lit(None).cast("string").alias(names[0]),
                    F.lit(None).cast("string").alias(names[1]))
    return expr.otherwise(null)


def classify_material(text: Column, rules=P.MATERIAL_RULES) -> Column:
    """struct(core_material, material_class) by ordered material rules; NULLs on no match."""
    return _struct_first(text, rules, ("core_material", "material_class"))


def refine_material(text: Column, material: Column, material_class: Column,
                    rules=P.REFINED_MATERIAL_RULES) -> Column:
    """Re-classify unspecified or missing materials; keep the old value on no match."""
    found = _struct_first(text, rules, ("core_material", "material_class"))
    refinable = material.isNull() | utrim(material).isin(*P.REFINABLE_MATERIALS, *MISSING_MARKERS)
    return F.when(refinable & found["core_material"].isNotNull(), found).otherwise(
        F.struct(material.alias("core_material"), material_class.alias("material_class")))


def measure_size(text: Column, patterns=P.SIZE_PATTERNS) -> Column:
    lo, hi = P.SIZE_RANGE
    return R.first_valid([R.number(text, p) for p in patterns], lo, hi)


def tag_size_methods(text: Column, rules=P.SIZE_METHOD_RULES) -> Column:
    return R.all_labels(text, rules)


def classify_shape(text: Column, rules=P.SHAPE_RULES) -> Column:
    return R.first_label(text, rules)


def tag_coatings(text: Column, rules=P.COATING_RULES) -> Column:
    return R.all_labels(text, rules)


def tag_ligands(text: Column, rules=P.LIGAND_RULES) -> Column:
    return R.all_labels(text, rules)


def tag_payloads(text: Column, rules=P.PAYLOAD_RULES) -> Column:
    return R.all_labels(text, rules)


def zeta_value(text: Column, pattern: str = P.ZETA_PATTERN) -> Column:
    raw = R.extract(text, pattern)
    return F.regexp_replace(raw, "−", "-").try_cast("double")


def charge_category(zeta: Column, text: Column, wording=P.CHARGE_WORDING_RULES) -> Column:
    t = P.CHARGE_THRESHOLD_MV
    from_value = (F.when(zeta > t, F.lit("positive")).when(zeta < -t, F.lit("negative"))
                  .otherwise(F.lit("neutral")))
    return F.when(zeta.isNotNull(), from_value).otherwise(R.first_label(text, wording))


def measure_charge(text: Column) -> Column:
    """struct(surface_charge_cat, zeta_potential_mV)."""
    z = zeta_value(text)
    return F.struct(charge_category(z, text).alias("surface_charge_cat"),
                    z.alias("zeta_potential_mV"))


def tag_study_models(text: Column, rules=P.MODEL_RULES) -> Column:
    return F.array_sort(F.array_distinct(R.all_labels(text, rules)))


def tag_cell_lines(text: Column) -> Column:
    """struct(cell_line_maternal, cell_line_fetal) as label arrays."""
    return F.struct(R.all_labels(text, P.MATERNAL_CELL_LINE_RULES).alias("cell_line_maternal"),
                    R.all_labels(text, P.FETAL_CELL_LINE_RULES).alias("cell_line_fetal"))


def tag_species(text: Column, rules=P.SPECIES_RULES) -> Column:
    return R.all_labels(text, rules)


def classify_stage(text: Column, day_pattern: str = P.STAGE_DAY_PATTERN,
                   rules=P.STAGE_RULES) -> Column:
    """GD<day as written> when a day is stated, else the first named stage, else NULL."""
    day = R.extract(text, day_pattern)
    return F.when(day.isNotNull(), F.concat(F.lit("GD"), day)).otherwise(
        R.first_label(text, rules))


def classify_route(text: Column, rules=P.ROUTE_RULES) -> Column:
    return R.first_label(text, rules)


def measure_dose(text: Column, cased: Column, rules=P.DOSE_RULES) -> Column:
    """struct(dose_value, dose_unit): the first unit, in priority order, with a value."""
    found = []
    for unit, pattern, case_sensitive in rules:
        value = R.number(cased if case_sensitive else text, pattern)
        found.append(R.only_if(F.struct(value.alias("dose_value"), F.lit(unit).alias("dose_unit")),
                               lambda dose: dose["dose_value"].isNotNull()))
    null = F.struct(F.lit(None).cast("double").alias("dose_value"),
                    F.lit(None).cast("string").alias("dose_unit"))
    return F.coalesce(*found, null)


def measure_duration(text: Column) -> Column:
    """Hours; else days x 24; else minutes / 60 rounded half-up to 2 places."""
    hours = R.number(text, P.DURATION_HOURS)
    days = R.number(text, P.DURATION_DAYS)
    minutes = R.number(text, P.DURATION_MINUTES)
    return F.coalesce(hours, days * 24.0, F.round(minutes / 60.0, 2))


def assert_translocation(text: Column) -> Column:
    """struct(translocation_detected, translocation_pct); any percentage forces true."""
    pct = F.coalesce(R.number(text, P.PERCENT_AFTER), R.number(text, P.PERCENT_BEFORE))
    flag = F.when(pct.isNotNull(), F.lit(True)).otherwise(
        R.assertion(text, P.TRANSLOCATION_CUE, P.TRANSLOCATION_NEGATION))
    return F.struct(flag.alias("translocation_detected"), pct.alias("translocation_pct"))


def assert_accumulation(text: Column) -> Column:
    """Negation first: a negated mention is false even when a cue is also present."""
    return R.assertion(text, P.ACCUMULATION_CUE, P.ACCUMULATION_NEGATION, negation_first=True)


def assert_toxicity(text: Column) -> Column:
    """struct(cytotoxicity_observed, cytotoxicity_type)."""
    flag = R.assertion(text, P.TOXICITY_CUE, P.TOXICITY_NEGATION)
    types = F.slice(R.all_labels(text, P.TOXICITY_TYPE_RULES), 1, P.TOXICITY_MAX_TYPES)
    kind = (F.when(flag, R.join_labels(types, P.TOXICITY_DEFAULT_TYPE))
            .when(~flag, F.lit("none")))
    return F.struct(flag.alias("cytotoxicity_observed"), kind.alias("cytotoxicity_type"))


def tag_detection(text: Column, rules=P.DETECTION_RULES) -> Column:
    return R.all_labels(text, rules)


def tag_indirect_effects(text: Column, rules=P.INDIRECT_EFFECT_RULES) -> Column:
    return R.all_labels(text, rules)


def tag_organs(text: Column, rules=P.ORGAN_RULES) -> Column:
    return R.all_labels(text, rules)


def derive_citation(authors: Column, year: Column, pmid: Column, pmcid: Column,
                    title: Column, notes_chars: int | None = None) -> Column:
    """struct(study_id, confidence, notes) from the paper's metadata.

    Surname of the first ``;``-separated author: text before a comma; else the last word
    when the first word (dots removed) has at most two characters; else the first word.
    """
    first = utrim(F.substring_index(F.coalesce(authors, F.lit("")), ";", 1))
    words = F.split(first, R.rx(r"\s+"))
    first_word = F.element_at(words, 1)
    surname = (
        F.when(first.contains(","), utrim(F.substring_index(first, ",", 1)))
        .when(first == "", F.lit("Unknown"))
        .when(F.length(F.regexp_replace(first_word, r"\.", "")) <= 2, F.element_at(words, -1))
        .otherwise(first_word)
    )
    year_text = F.coalesce(year, F.lit(""))
    study_id = F.when(surname == "Unknown",
                      F.concat(F.lit("PMID"), F.coalesce(pmid, F.lit("")), F.lit("_"), year_text)
                      ).otherwise(F.concat(surname, F.lit("_"), year_text))
    confidence = F.when(pmcid.isNotNull() & (pmcid != ""), F.lit("medium")).otherwise(F.lit("low"))
    t = F.coalesce(title, F.lit(""))
    if notes_chars is None:
        notes = F.when(F.length(t) > 100, F.concat(F.substring(t, 1, 97), F.lit("..."))).otherwise(t)
    else:
        notes = F.substring(t, 1, notes_chars)
    return F.struct(study_id.alias("study_id"), confidence.alias("confidence"),
                    notes.alias("notes"))


def utrim(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, R.rx(r"^\s+|\s+$"), "")


def _text_or_missing(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NOT_MENTIONED))


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE")).otherwise(F.lit(NOT_MENTIONED))


def _num_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NOT_MENTIONED))


def extract_records(papers: DataFrame, source: str = "pubmed_enrichment") -> DataFrame:
    """The 41-field raw record of each paper with the main pack, all fields as text.

    Missing values are written as ``not_mentioned``; multi-label fields are joined with
    ``_``. Keeps ``pos`` so callers can order and join the new rows.
    """
    df = with_paper_text(papers)
    t = F.col("text")
    cite = derive_citation(F.col("authors"), F.col("year"), F.col("pmid"), F.col("pmcid"),
                           F.col("title"))
    stage1 = df.select(
        "pos", "pmid", "pmcid", "doi", "year",
        cite.alias("cite"),
        classify_material(t).alias("mat"),
        measure_size(t).alias("size_nm"),
        tag_size_methods(t).alias("size_method"),
        classify_shape(t).alias("shape"),
        tag_coatings(t).alias("surface_coating"),
        tag_ligands(t).alias("targeting_ligand"),
        tag_payloads(t).alias("therapeutic_payload"),
        measure_charge(t).alias("charge"),
        tag_study_models(t).alias("model_type"),
        tag_cell_lines(t).alias("cells"),
        tag_species(t).alias("species"),
        classify_stage(t).alias("gestational_stage"),
        classify_route(t).alias("exposure_route"),
        measure_dose(t, F.col("text_cased")).alias("dose"),
        measure_duration(t).alias("exposure_duration_h"),
        assert_translocation(t).alias("trans"),
        assert_accumulation(t).alias("placental_accumulation"),
        assert_toxicity(t).alias("tox"),
        tag_detection(t).alias("detection_method"),
        tag_indirect_effects(t).alias("indirect_effects"),
        tag_organs(t).alias("maternal_organ_distribution"),
    )
    nm = F.lit(NOT_MENTIONED)
    fields = {
        "study_id": F.col("cite.study_id"),
        "doi": F.coalesce(F.nullif(F.col("doi"), F.lit("")), nm),
        "pmid": F.coalesce(F.nullif(F.col("pmid"), F.lit("")), nm),
        "pmcid": F.coalesce(F.nullif(F.col("pmcid"), F.lit("")), nm),
        "year": F.coalesce(F.nullif(F.col("year"), F.lit("")), nm),
        "source": F.lit(source),
        "confidence": F.col("cite.confidence"),
        "notes": F.col("cite.notes"),
        "core_material": _text_or_missing(F.col("mat.core_material")),
        "material_class": _text_or_missing(F.col("mat.material_class")),
        "size_nm": _num_text(F.col("size_nm")),
        "size_method": R.join_labels(F.col("size_method"), NOT_MENTIONED),
        "size_in_medium_nm": nm,
        "shape": _text_or_missing(F.col("shape")),
        "surface_coating": R.join_labels(F.col("surface_coating"), NOT_MENTIONED),
        "targeting_ligand": R.join_labels(F.col("targeting_ligand"), P.NO_LIGAND),
        "therapeutic_payload": R.join_labels(F.col("therapeutic_payload"), P.NO_PAYLOAD),
        "surface_charge_cat": _text_or_missing(F.col("charge.surface_charge_cat")),
        "zeta_potential_mV": _num_text(F.col("charge.zeta_potential_mV")),
        "model_type": R.join_labels(F.col("model_type"), NOT_MENTIONED),
        "cell_line_maternal": R.join_labels(F.col("cells.cell_line_maternal"), NOT_MENTIONED),
        "cell_line_fetal": R.join_labels(F.col("cells.cell_line_fetal"), NOT_MENTIONED),
        "species": R.join_labels(F.col("species"), NOT_MENTIONED),
        "gestational_stage": _text_or_missing(F.col("gestational_stage")),
        "exposure_route": _text_or_missing(F.col("exposure_route")),
        "dose_value": _num_text(F.col("dose.dose_value")),
        "dose_unit": _text_or_missing(F.col("dose.dose_unit")),
        "exposure_duration_h": _num_text(F.col("exposure_duration_h")),
        "translocation_detected": _bool_text(F.col("trans.translocation_detected")),
        "translocation_pct": _num_text(F.col("trans.translocation_pct")),
        "placental_accumulation": _bool_text(F.col("placental_accumulation")),
        "placental_uptake_value": nm,
        "placental_uptake_unit": nm,
        "placenta_fetus_ratio": nm,
        "extraembryonic_uptake": nm,
        "fetal_distribution": nm,
        "maternal_organ_distribution": R.join_labels(F.col("maternal_organ_distribution"),
                                                     NOT_MENTIONED),
        "cytotoxicity_observed": _bool_text(F.col("tox.cytotoxicity_observed")),
        "cytotoxicity_type": _text_or_missing(F.col("tox.cytotoxicity_type")),
        "indirect_effects": R.join_labels(F.col("indirect_effects"), NOT_MENTIONED),
        "detection_method": R.join_labels(F.col("detection_method"), NOT_MENTIONED),
    }
    return stage1.select("pos", *[fields[c].alias(c) for c in RECORD_FIELDS])


def extract_records_brief(papers: DataFrame, source: str = "pubmed_enrichment") -> DataFrame:
    """The 41-field record with the brief pack: one label per field, notes = first 120
    characters of the title."""
    df = with_paper_text(papers)
    t = F.col("text")
    cite = derive_citation(F.col("authors"), F.col("year"), F.col("pmid"), F.col("pmcid"),
                           F.col("title"), notes_chars=P.BRIEF_NOTES_CHARS)
    z = zeta_value(t)
    day = R.extract(t, P.BRIEF_STAGE_DAY_PATTERN)
    size = R.first_valid([R.number(t, P.BRIEF_SIZE_PATTERN)], *P.SIZE_RANGE)
    tox = (F.when(R.matches(t, P.BRIEF_TOXICITY_NEGATION), F.lit(False))
           .when(R.matches(t, P.BRIEF_TOXICITY_CUE), F.lit(True)))
    trans = R.assertion(t, P.BRIEF_TRANSLOCATION_CUE, P.BRIEF_TRANSLOCATION_NEGATION)
    nm = F.lit(NOT_MENTIONED)
    mat = classify_material(t, P.BRIEF_MATERIAL_RULES)
    fields = {
        "study_id": cite["study_id"],
        "doi": F.coalesce(F.nullif(F.col("doi"), F.lit("")), nm),
        "pmid": F.coalesce(F.nullif(F.col("pmid"), F.lit("")), nm),
        "pmcid": F.coalesce(F.nullif(F.col("pmcid"), F.lit("")), nm),
        "year": F.coalesce(F.nullif(F.col("year"), F.lit("")), nm),
        "source": F.lit(source),
        "confidence": cite["confidence"],
        "notes": cite["notes"],
        "core_material": _text_or_missing(mat["core_material"]),
        "material_class": _text_or_missing(mat["material_class"]),
        "size_nm": _num_text(size),
        "shape": nm,
        "surface_coating": F.coalesce(R.first_label(t, P.BRIEF_COATING_RULES), nm),
        "targeting_ligand": F.coalesce(R.first_label(t, P.BRIEF_LIGAND_RULES), F.lit(P.NO_LIGAND)),
        "therapeutic_payload": F.coalesce(R.first_label(t, P.BRIEF_PAYLOAD_RULES),
                                          F.lit(P.NO_PAYLOAD)),
        "surface_charge_cat": F.coalesce(
            F.when(z.isNotNull(), charge_category(z, t)), nm),
        "zeta_potential_mV": _num_text(z),
        "model_type": F.coalesce(R.first_label(t, P.BRIEF_MODEL_RULES), nm),
        "species": F.coalesce(R.first_label(t, P.BRIEF_SPECIES_RULES), nm),
        "gestational_stage": F.coalesce(
            F.when(day.isNotNull(), F.concat(F.lit("GD"), day)),
            R.first_label(t, P.BRIEF_STAGE_RULES), nm),
        "exposure_route": F.coalesce(R.first_label(t, P.BRIEF_ROUTE_RULES), nm),
        "translocation_detected": _bool_text(trans),
        "cytotoxicity_observed": _bool_text(tox),
        "indirect_effects": F.coalesce(R.first_label(t, P.BRIEF_EFFECT_RULES), nm),
        "detection_method": F.coalesce(R.first_label(t, P.BRIEF_DETECTION_RULES), nm),
    }
    return df.select("pos", *[fields.get(c, nm).alias(c) for c in RECORD_FIELDS])
