"""Column layouts, type lists and missing-value markers of the evidence table."""

from pyspark.sql import types as T

# The 41 fields of a study record, in table order.
RECORD_FIELDS = [
    "study_id", "doi", "pmid", "pmcid", "year", "source", "confidence", "notes",
    "core_material", "material_class", "size_nm", "size_method", "size_in_medium_nm",
    "shape", "surface_coating", "targeting_ligand", "therapeutic_payload",
    "surface_charge_cat", "zeta_potential_mV", "model_type", "cell_line_maternal",
    "cell_line_fetal", "species", "gestational_stage", "exposure_route",
    "dose_value", "dose_unit", "exposure_duration_h", "translocation_detected",
    "translocation_pct", "placental_accumulation", "placental_uptake_value",
    "placental_uptake_unit", "placenta_fetus_ratio", "extraembryonic_uptake",
    "fetal_distribution", "maternal_organ_distribution", "cytotoxicity_observed",
    "cytotoxicity_type", "indirect_effects", "detection_method",
]

NUMERIC_FIELDS = [
    "size_nm", "size_in_medium_nm", "zeta_potential_mV", "dose_value",
    "exposure_duration_h", "translocation_pct", "placental_uptake_value",
    "placenta_fetus_ratio",
]
BOOLEAN_FIELDS = ["translocation_detected", "placental_accumulation", "cytotoxicity_observed"]

# The marker written for "the paper does not say".
NOT_MENTIONED = "not_mentioned"
# Values treated as missing by modelling and the typed view (compared after trimming).
MISSING_MARKERS = ("not_mentioned", "", "none", "NM")
# Values treated as missing by coverage statistics (not trimmed).
COVERAGE_MISSING = ("not_mentioned", "", "none")

# Boolean spellings accepted by the typed view.
TRUE_SPELLINGS = ("TRUE", "True", "true", "1")
FALSE_SPELLINGS = ("FALSE", "False", "false", "0")

# The three yes/no outcomes that the models predict, with short names used in scores.
TARGETS = ["translocation_detected", "placental_accumulation", "cytotoxicity_observed"]
TARGET_SHORT = {
    "placental_accumulation": "accum",
    "translocation_detected": "trans",
    "cytotoxicity_observed": "tox",
}

CATEGORICAL_FEATURES = [
    "core_material", "material_class", "shape", "surface_coating",
    "surface_charge_cat", "model_type", "species", "exposure_route",
]
NUMERIC_FEATURES = ["size_nm", "zeta_potential_mV", "dose_value", "exposure_duration_h"]
# The optimisers also use ligand and payload.
DESIGN_EXTRA_FEATURES = ["targeting_ligand", "therapeutic_payload"]

# The eight factors that describe a candidate design; numeric ones are doubles.
DESIGN_FACTORS = [
    "surface_coating", "targeting_ligand", "therapeutic_payload", "size_nm",
    "surface_charge_cat", "gd", "dose_value", "zeta_potential_mV",
]
NUMERIC_DESIGN_FACTORS = ["size_nm", "gd", "dose_value", "zeta_potential_mV", "exposure_duration_h"]

# Columns searched by the explorer's free-text box, in its order.
SEARCH_FIELDS = [
    "study_id", "core_material", "surface_coating", "targeting_ligand", "model_type",
    "species", "notes", "detection_method", "doi", "cytotoxicity_type",
    "gestational_stage", "exposure_route", "material_class", "therapeutic_payload",
    "indirect_effects", "source", "confidence",
]

PAPERS_SCHEMA = T.StructType([
    T.StructField("pmid", T.StringType()),
    T.StructField("pmcid", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("retrieved_at", T.TimestampType()),
])

RAW_RECORDS_SCHEMA = T.StructType(
    [T.StructField("ord", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_FIELDS]
)
TEXT_RECORDS_SCHEMA = T.StructType(
    [T.StructField("ord", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_FIELDS]
)

ARTICLES_SCHEMA = T.StructType([
    T.StructField("pmcid", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("coating", T.StringType()),
    T.StructField("ligand", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("charge", T.StringType()),
    T.StructField("size_nm", T.DoubleType()),
    T.StructField("gd", T.DoubleType()),
    T.StructField("dose", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

MEASURED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("coating", T.StringType()),
    T.StructField("ligand", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("charge", T.StringType()),
    T.StructField("size_nm", T.DoubleType()),
    T.StructField("dose", T.DoubleType()),
    T.StructField("actual_pf", T.DoubleType()),
    T.StructField("actual_uptake", T.DoubleType()),
])

HARVEST_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

GRID_FACTORS_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("factor", T.StringType()),
    T.StructField("level_pos", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("level_num", T.DoubleType()),
])
