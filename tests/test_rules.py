"""Hand-written cases for the rule packs: every value here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from litmine.functions import packs as P
from litmine.functions import rules as R
from litmine.operators import extract as X
from litmine.operators.typed import gestational_day, strict_double


def one(spark, expr, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(expr(F.lower(F.col("t"))).alias("v")).first()["v"]


def test_citation_surnames(spark):
    rows = [("Doe, J.; Roe, K.", "2020", "7", None, "A title"),
            ("J. Doe", "2020", "7", "PMC1", "x" * 120),
            ("", "2020", "7", "", None)]
    df = spark.createDataFrame(rows, "a string, y string, p string, c string, t string")
    out = df.select(X.derive_citation(F.col("a"), F.col("y"), F.col("p"), F.col("c"),
                                      F.col("t")).alias("c")).collect()
    assert [r["c"]["study_id"] for r in out] == ["Doe_2020", "Doe_2020", "PMID7_2020"]
    assert [r["c"]["confidence"] for r in out] == ["low", "medium", "low"]
    assert out[1]["c"]["notes"] == "x" * 97 + "..."
    assert out[2]["c"]["notes"] == ""


def test_material_rule_order(spark):
    assert one(spark, X.classify_material, "silver and gold particles")["core_material"] == "Au"
    assert one(spark, X.classify_material, "plain text")["core_material"] is None


@pytest.mark.parametrize("text,expected", [
    ("diameter of 20.5 ± 1.2 nm", 20.5), ("particles of 0.2 nm", None), ("a 35 nm gold core", 35.0)])
def test_size(spark, text, expected):
    assert one(spark, X.measure_size, text) == expected


def test_coatings_in_rule_order(spark):
    assert one(spark, X.tag_coatings, "citrate and pegylated shells") == ["PEG", "citrate"]


@pytest.mark.parametrize("text,expected", [
    ("maternal glucose levels", []), ("glucose-conjugated particles", ["glucose"]),
    ("irgd peptide", ["iRGD"])])
def test_ligands(spark, text, expected):
    assert one(spark, X.tag_ligands, text) == expected


@pytest.mark.parametrize("text,cat,mv", [
    ("zeta potential of -25.3 ± 1.2 mv", "negative", -25.3),
    ("a zeta potential of 10 mv", "neutral", 10.0),
    ("zeta = −30 mv", "negative", -30.0),
    ("strongly cationic lipids", "positive", None),
    ("no charge words", None, None)])
def test_charge(spark, text, cat, mv):
    r = one(spark, X.measure_charge, text)
    assert (r["surface_charge_cat"], r["zeta_potential_mV"]) == (cat, mv)


@pytest.mark.parametrize("text,expected", [
    ("exposed on gd 14.5", "GD14.5"), ("size 20 nm", None), ("at E12 and term", "GD12"),
    ("samples at term placenta", "term"), ("preterm labour", "preterm"),
    ("during mid-pregnancy", "mid_pregnancy")])
def test_stage(spark, text, expected):
    assert one(spark, X.classify_stage, text) == expected


def test_dose_priority_and_nanomolar_case(spark):
    df = spark.createDataFrame([("10 µg/mL then 5 mg/kg",), ("particles of 50 nm",),
                                ("treated with 50 nM",)], "t string")
    out = X.with_paper_text(df.withColumn("abstract", F.lit(None).cast("string")), "t").select(
        X.measure_dose(F.col("text"), F.col("text_cased")).alias("d")).collect()
    assert (out[0]["d"]["dose_value"], out[0]["d"]["dose_unit"]) == (5.0, "mg_kg")
    assert out[1]["d"]["dose_value"] is None
    assert (out[2]["d"]["dose_value"], out[2]["d"]["dose_unit"]) == (50.0, "nM")


@pytest.mark.parametrize("text,expected", [
    ("3 days exposure", 72.0), ("90 min incubation", 1.5), ("for 24 h.", 24.0), ("none", None)])
def test_duration(spark, text, expected):
    assert one(spark, X.measure_duration, text) == expected


@pytest.mark.parametrize("text,flag,pct", [
    ("particles did not cross the placenta", False, None),
    ("transfer of 12.5% to the fetus", True, 12.5),
    ("12% transfer across the barrier", True, 12.0),
    ("particles translocate readily", True, None),
    ("unrelated", None, None)])
def test_translocation(spark, text, flag, pct):
    r = one(spark, X.assert_translocation, text)
    assert (r["translocation_detected"], r["translocation_pct"]) == (flag, pct)


@pytest.mark.parametrize("text,expected", [
    ("no placental uptake was seen", False), ("strong placental uptake", True), ("nothing", None)])
def test_accumulation_negation_first(spark, text, expected):
    assert one(spark, X.assert_accumulation, text) == expected


def test_toxicity(spark):
    r = one(spark, X.assert_toxicity, "apoptosis and ros after exposure")
    assert (r["cytotoxicity_observed"], r["cytotoxicity_type"]) == (True, "apoptosis_oxidative_stress")
    r = one(spark, X.assert_toxicity, "non-toxic in mtt assays")
    assert (r["cytotoxicity_observed"], r["cytotoxicity_type"]) == (False, "none")


def test_study_models_sorted_and_bounded(spark):
    assert one(spark, X.tag_study_models, "in vitro transwell and pregnant mice") == \
        ["in_vitro", "in_vivo"]
    assert one(spark, X.tag_study_models, "drug concentration") == []


def test_strict_numbers_and_stage_days(spark):
    df = spark.createDataFrame([("20",), ("20-50",), ("5d",), (" 7.5 ",)], "v string")
    assert [r[0] for r in df.select(strict_double(F.col("v"))).collect()] == [20.0, None, None, 7.5]
    st = spark.createDataFrame([("term",), ("preterm",), ("E14.5",), ("GD14-16",), ("GD30",),
                                ("E 15.5",), ("first_trimester",), ("NM",)], "s string")
    assert [r[0] for r in st.select(gestational_day(F.col("s"))).collect()] == \
        [19.0, 17.0, 14.5, 14.0, None, None, None, None]


def test_plain_parts_never_hide_a_match(spark, sf01):
    """Each rule finds the same papers as its pattern alone."""
    papers = X.with_paper_text(spark.read.parquet(f"{sf01}/papers.parquet")).select("text", "text_cased").persist()
    cues, left = [], [value for name, value in vars(P).items() if name.isupper()]
    while left:
        item = left.pop()
        if isinstance(item, (list, tuple)):
            left += item
        elif isinstance(item, R.Cue):
            cues.append(item)
    assert len(set(cues)) > 150
    both = F.concat_ws(" ", "text", "text_cased")
    hidden = papers.select(both.alias("t")).select(F.array_compact(F.array(*(
        F.when(F.col("t").rlike(R.rx(cue)) & ~R.has_part(F.col("t"), cue), F.lit(str(cue))) for cue in sorted(set(cues))))).alias("h"))
    assert hidden.where(F.size("h") > 0).head(3) == []
    papers.unpersist()


def test_a_number_is_searched_once(spark):
    assert str(X.measure_size(F.col("text"))).count("regexp_extract") == len(P.SIZE_PATTERNS)
    assert str(X.measure_dose(F.col("text"), F.col("cased"))).count("regexp_extract") == len(P.DOSE_RULES)
