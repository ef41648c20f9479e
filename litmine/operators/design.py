"""Candidate experiment designs: grids, the closed-form scorer, ranking and what-if answers.

A preset grid is the cartesian product of factor levels listed in ``grid_factors``. It is
generated as ``spark.range(n)`` with a mixed-radix decode of ``design_id`` and broadcast
joins to the level tables (which are bounded by the preset's configuration), so a
3-million-design grid is built and scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators.extract import utrim
from litmine.operators.ordering import best_per_group, sequence_within
from litmine.operators.typed import gestational_day, typed_records
from litmine.session import materialize

# Composite score weights: reward accumulation, penalise transfer and toxicity.
SCORE_WEIGHTS = {"accum": 2.0, "trans": -1.5, "tox": -1.0}
# A target without a scorer counts as this probability.
NEUTRAL_PROBABILITY = 0.5
# Rate of a level no record has, in basis points (also what the formula gives for n = 0).
UNSEEN_RATE_BP = 5000

# Grade thresholds in percent, first match wins.
GRADES = [
    ("excellent", {"a_min": 80, "t_max": 10, "x_max": 20}),
    ("good", {"a_min": 70, "t_max": 20}),
    ("transfer_warning", {"t_min": 50}),
    ("toxicity_warning", {"x_min": 50}),
]
DEFAULT_GRADE = "fair"
# Risk bands of a probability: below 0.1 good, below 0.3 warn, else bad.
RISK_BANDS = [("good", 0.1), ("warn", 0.3)]

# Fixed levels used when a design does not state them.
DEFAULT_DAY, DEFAULT_DOSE, DEFAULT_ZETA = 15.0, 5.0, 0.0
# The nine-design panel behind the day and dose modifiers.
PANEL_COATINGS = ["PEG", "mPEG", "NH2"]
PANEL_LIGANDS = ["none", "RGD", "glucose"]
PANEL_BASE = {"therapeutic_payload": "none", "surface_charge_cat": "neutral", "size_nm": 15.0}
MODIFIER_DAYS = [12.0, 13.0, 14.0, 15.0, 16.0, 17.0, 18.0]
MODIFIER_DOSES = [0.5, 1.0, 5.0, 10.0, 20.0]
# The sweep baseline: PEG, RGD, no payload, neutral, 15 nm.
SWEEP_BASELINE = {"surface_coating": "PEG", "targeting_ligand": "RGD",
                  "therapeutic_payload": "none", "surface_charge_cat": "neutral",
                  "size_nm": 15.0}
SWEEP_FACTORS = [("coating", "surface_coating"), ("ligand", "targeting_ligand"),
                 ("size", "size_nm"), ("charge", "surface_charge_cat")]
DISTINCT_KEYS = ["surface_coating", "targeting_ligand", "therapeutic_payload", "size_nm",
                 "surface_charge_cat", "dose_value"]


@dataclass
class FactorSpec:
    name: str
    count: int
    numeric: bool


def preset_levels(grid_factors: DataFrame, preset: str) -> DataFrame:
    """(factor, idx, level, level_num, first) of one preset, idx 0-based by level_pos."""
    gf = (grid_factors.withColumn("_row", F.monotonically_increasing_id())
          .filter(F.col("preset") == preset))
    one = gf.groupBy("factor", "level_pos").agg(
        F.min("_row").alias("_row"), F.first("level").alias("level"),
        F.first("level_num").alias("level_num"))
    w = Window.partitionBy("factor").orderBy("level_pos")
    first = Window.partitionBy("factor")
    return one.select(
        "factor", (F.row_number().over(w) - 1).alias("idx"), "level", "level_num",
        F.min("_row").over(first).alias("first"))


def preset_spec(levels: DataFrame) -> list[FactorSpec]:
    """Factor order and level counts of a preset (a handful of rows of configuration)."""
    rows = (levels.groupBy("factor").agg(F.count("*").alias("n"), F.min("first").alias("first"))
            .orderBy("first").collect())
    return [FactorSpec(r["factor"], int(r["n"]), r["factor"] in S.NUMERIC_DESIGN_FACTORS)
            for r in rows]


def design_grid(grid_factors: DataFrame, preset: str) -> DataFrame:
    """Every design of a preset: ``design_id`` is the mixed-radix index (first factor
    slowest); numeric factors are doubles; ``size_label`` keeps the size as written."""
    spark = grid_factors.sparkSession
    levels = preset_levels(grid_factors, preset)
    spec = preset_spec(levels)
    total = 1
    for f in spec:
        total *= f.count
    parts = max(1, min(4096, total // 250_000 + spark.sparkContext.defaultParallelism))
    grid = spark.range(0, total, 1, parts).withColumnRenamed("id", "design_id")
    stride = total
    for f in spec:
        stride //= f.count
        idx = (F.floor(F.col("design_id") / F.lit(stride)) % F.lit(f.count)).cast("int")
        table = levels.filter(F.col("factor") == f.name).select(
            F.col("idx").cast("int").alias(f"_i_{f.name}"),
            (F.col("level_num") if f.numeric else F.col("level")).alias(f.name),
            F.col("level").alias(f"_label_{f.name}"))
        grid = grid.withColumn(f"_i_{f.name}", idx).join(F.broadcast(table), f"_i_{f.name}")
    keep = ["design_id"] + [f.name for f in spec]
    out = grid.select(*keep, F.col("_label_size_nm").alias("size_label")
                      if "size_nm" in [f.name for f in spec] else F.lit(None).alias("size_label"))
    return out


def _key(c: Column, numeric: bool) -> Column:
    """A comparable text key: numbers as canonical doubles (+0.0 folds -0.0), text as is."""
    return (c.cast("double") + F.lit(0.0)).cast("string") if numeric else c.cast("string")


def record_factors(raw: DataFrame) -> DataFrame:
    """Typed records with the gestational day, for the scorer and the rate tables."""
    return typed_records(raw, gd=gestational_day(F.col("gestational_stage")))


def design_keys(designs: DataFrame, factors=S.DESIGN_FACTORS) -> DataFrame:
    """Distinct (factor, key) pairs used by a set of designs."""
    return designs.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), _key(F.col(f), f in S.NUMERIC_DESIGN_FACTORS).alias("key"))
        for f in factors])).alias("x")).select("x.factor", "x.key").distinct()


def preset_keys(grid_factors: DataFrame, preset: str) -> DataFrame:
    """(factor, key) pairs of a preset's levels: the keys its whole grid uses."""
    lv = preset_levels(grid_factors, preset)
    return lv.select("factor", F.when(F.col("factor").isin(*S.NUMERIC_DESIGN_FACTORS),
                                      (F.col("level_num") + F.lit(0.0)).cast("string"))
                     .otherwise(F.col("level")).alias("key"))


def level_rates(raw: DataFrame, designs: DataFrame, factors=S.DESIGN_FACTORS,
                wanted: DataFrame | None = None) -> DataFrame:
    """(factor, key, r_accum, r_trans, r_tox): per target, floor(10,000 x (yes + 1) /
    (n + 2)) over records with a known target and that factor value, for the factor
    values the designs use."""
    recs = record_factors(raw)
    targets = {"accum": "placental_accumulation", "trans": "translocation_detected",
               "tox": "cytotoxicity_observed"}
    items = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"),
                                         _key(F.col(f), f in S.NUMERIC_DESIGN_FACTORS).alias("key"))
                                for f in factors]))
    facts = recs.select(items.alias("x"), *targets.values()).select(
        "x.factor", "x.key", *targets.values()).filter(F.col("key").isNotNull())
    if wanted is None:
        wanted = design_keys(designs, factors)
    facts = facts.join(wanted, ["factor", "key"], "left_semi")
    aggs = []
    for short, col in targets.items():
        n = F.count(col)
        yes = F.count_if(F.col(col))
        aggs.append(F.floor(F.lit(10000.0) * (yes + 1) / (n + 2)).cast("long").alias(f"r_{short}"))
    return facts.groupBy("factor", "key").agg(*aggs)


def closed_form_score(designs: DataFrame, raw: DataFrame, factors=S.DESIGN_FACTORS,
                      broadcast_rates: bool = False, wanted: DataFrame | None = None) -> DataFrame:
    """Add accum, trans, tox and score to every design with the closed-form scorer.

    A design's probability for a target is floor(mean of its factor-level rates) / 10,000,
    where a level no record has counts as 5,000 basis points.
    """
    # Used once for each factor; without a written copy the records would be counted as often.
    rates = materialize(level_rates(raw, designs, factors, wanted))
    df = designs
    for f in factors:
        r = rates.filter(F.col("factor") == f).select(
            F.col("key").alias(f"_k_{f}"),
            *[F.col(f"r_{t}").alias(f"_r_{t}_{f}") for t in ("accum", "trans", "tox")])
        if broadcast_rates:
            r = F.broadcast(r)
        df = df.withColumn(f"_k_{f}", _key(F.col(f), f in S.NUMERIC_DESIGN_FACTORS)).join(
            r, f"_k_{f}", "left")
    n = len(factors)
    probs = {}
    for t in ("accum", "trans", "tox"):
        total = sum(F.coalesce(F.col(f"_r_{t}_{f}"), F.lit(UNSEEN_RATE_BP)) for f in factors)
        probs[t] = (F.floor(total / F.lit(float(n))) / F.lit(10000.0)).alias(t)
    out = df.select(*designs.columns, *probs.values())
    return composite_score(out)


def composite_score(df: DataFrame, accum: str = "accum", trans: str = "trans",
                    tox: str = "tox", out: str = "score") -> DataFrame:
    """score = 2 x accumulation - 1.5 x translocation - 1 x toxicity; a missing
    probability column counts as 0.5."""
    def p(name):
        return F.col(name) if name in df.columns else F.lit(NEUTRAL_PROBABILITY)
    w = SCORE_WEIGHTS
    return df.withColumn(out, F.lit(w["accum"]) * p(accum) + F.lit(w["trans"]) * p(trans)
                         + F.lit(w["tox"]) * p(tox))


def scored_grid(raw: DataFrame, grid_factors: DataFrame, preset: str = "analysis") -> DataFrame:
    grid = design_grid(grid_factors, preset)
    # rates are needed only for the preset's levels, a table bounded by its configuration
    return closed_form_score(grid, raw, broadcast_rates=True,
                             wanted=F.broadcast(preset_keys(grid_factors, preset)))


def top_designs(scored: DataFrame, k: int = 20) -> DataFrame:
    """Best k by score, ties to the smaller design_id (a top-k, not a global sort)."""
    order = [F.col("score").desc(), F.col("design_id").asc()]
    best = scored.orderBy(*order).limit(k)
    return sequence_within(best, [], order, out="rank", partitions=1).withColumn(
        "rank", F.col("rank").cast("int"))


def top_distinct_designs(scored: DataFrame, k: int = 15, keys=DISTINCT_KEYS) -> DataFrame:
    """Best design per combination of ``keys`` (not zeta or day), then the top k."""
    cols = [c for c in scored.columns if c not in keys]
    best = best_per_group(scored, keys, [F.col("score"), -F.col("design_id")], cols)
    return top_designs(best, k)


def collapse_factor(scored: DataFrame, drop: str = "gd") -> DataFrame:
    """Mean score and probabilities over the designs that differ only in ``drop``."""
    keys = [f for f in S.DESIGN_FACTORS if f != drop and f in scored.columns]
    return scored.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in ("score", "accum", "trans", "tox")])


def rank_levels(scored: DataFrame, grid_factors: DataFrame, preset: str = "analysis") -> DataFrame:
    """Mean score of each level of each multi-level factor, best first (ties by level_pos)."""
    levels = preset_levels(grid_factors, preset)
    spec = [f for f in preset_spec(levels) if f.count > 1]
    items = F.explode(F.array(*[F.struct(F.lit(f.name).alias("factor"),
                                         _key(F.col(f.name), f.numeric).alias("key"))
                                for f in spec]))
    means = (scored.select(items.alias("x"), "score").groupBy("x.factor", "x.key")
             .agg(F.avg("score").alias("mean_score")))
    lv = levels.select("factor", "idx", "level",
                       F.when(F.col("factor").isin(*S.NUMERIC_DESIGN_FACTORS),
                              (F.col("level_num") + F.lit(0.0)).cast("string"))
                       .otherwise(F.col("level")).alias("key"))
    joined = means.join(F.broadcast(lv), ["factor", "key"])
    w = Window.partitionBy("factor").orderBy(F.col("mean_score").desc(), F.col("idx").asc())
    return joined.select("factor", "level", F.row_number().over(w).cast("int").alias("rank"),
                         "mean_score")


def best_per_coating(scored: DataFrame, group: str = "surface_coating") -> DataFrame:
    """Best design of each group, ranked by score; rank 1 is the recommendation."""
    cols = [c for c in scored.columns if c != group]
    best = best_per_group(scored, [group], [F.col("score"), -F.col("design_id")], cols)
    w = Window.orderBy(F.col("score").desc(), F.col("design_id").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def interaction_matrix(scored: DataFrame, row: str = "surface_coating",
                       col: str = "targeting_ligand") -> DataFrame:
    """Mean score and translocation per cell, rounded to 3 places, min-max scaled over all
    cells (translocation inverted, since low is good; a flat matrix scales to 0.5)."""
    cells = scored.groupBy(row, col).agg(F.round(F.avg("score"), 3).alias("score"),
                                         F.round(F.avg("trans"), 3).alias("trans"))
    allw = Window.partitionBy()

    def scaled(c, invert=False):
        lo, hi = F.min(c).over(allw), F.max(c).over(allw)
        frac = (F.col(c) - lo) / (hi - lo)
        val = F.lit(1.0) - frac if invert else frac
        return F.when(hi == lo, F.lit(0.5)).otherwise(val)
    return cells.select(row, col, "score", "trans", scaled("score").alias("score_scaled"),
                        scaled("trans", invert=True).alias("trans_scaled"))


def outcome_cells(typed: DataFrame, row: str = "surface_coating",
                  col: str = "targeting_ligand") -> DataFrame:
    """(measure, row, col, value): the share of true among the known outcomes of each cell."""
    outcomes = F.explode(F.array(*[F.struct(F.lit(t).alias("measure"), F.col(t).alias("known"))
                                   for t in S.TARGETS])).alias("o")
    return (typed.where(F.col(row).isNotNull() & F.col(col).isNotNull()).select(row, col, outcomes)
            .where("o.known is not null").groupBy("o.measure", row, col)
            .agg(F.avg(F.col("o.known").cast("int")).alias("value")))


def scale_matrix(cells: DataFrame, low_is_good: Column | bool = False, by: Sequence[str] = (),
                 value: str = "value") -> DataFrame:
    """Add ``scaled`` to the cells of a matrix, or of one per ``by``: 1 is the best cell and 0
    the worst. Where all cells are equal it is 0.5."""
    cells = materialize(cells)
    ends = cells.groupBy(*by).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    share = (F.col(value) - F.col("_low")) / (F.col("_high") - F.col("_low"))
    low_is_good = low_is_good if isinstance(low_is_good, Column) else F.lit(low_is_good)
    scaled = (F.when(F.col("_low") == F.col("_high"), 0.5)
              .when(low_is_good, 1 - share).otherwise(share))
    joined = cells.join(ends, list(by)) if by else cells.crossJoin(ends)
    return joined.select(*cells.columns, scaled.alias("scaled"))


def untested_pairs(scored: DataFrame, records: DataFrame, measured: DataFrame, requests: DataFrame,
                   material: str = "Au") -> DataFrame:
    """Coating and ligand pairs of a scored grid without a record of ``material`` or a measured
    design, ranked by their best design, with the number of requests that ask for them.

    Scores that agree to six decimals are ties, which the smaller design id wins.
    """
    def pair(frame: DataFrame, coating: str, ligand: str, *more: str) -> DataFrame:
        return frame.select(utrim(F.col(coating)).alias("_coating"), utrim(F.col(ligand)).alias("_ligand"), *more)

    tried = pair(records.where(utrim(F.col("core_material")) == material), "surface_coating",
                 "targeting_ligand").unionByName(pair(measured, "coating", "ligand")).distinct()
    asked = (pair(requests, "coating", "ligand", "request_id").groupBy("_coating", "_ligand")
             .agg(F.count_distinct("request_id").alias("n_requests")))
    rounded = F.round("score", 6)
    best = best_per_group(scored.withColumn("_score", rounded), ["surface_coating", "targeting_ligand"],
                          [F.col("_score"), -F.col("design_id")], ["design_id", "score", "_score"])
    best = best.select("*", utrim(F.col("surface_coating")).alias("_coating"),
                       utrim(F.col("targeting_ligand")).alias("_ligand"))
    open_ = (best.join(tried, ["_coating", "_ligand"], "left_anti")
             .join(asked, ["_coating", "_ligand"], "left"))
    # One row for each pair of grid levels, so a single ordered window is small.
    rank = F.row_number().over(Window.orderBy(F.col("_score").desc(), "design_id")).cast("int")
    return open_.select(rank.alias("rank"), "surface_coating", "targeting_ligand", "design_id", "score",
                        F.coalesce("n_requests", F.lit(0)).alias("n_requests"))


def design_key(coating: Column, ligand: Column, payload: Column, charge: Column,
               size_label: Column) -> Column:
    return F.concat_ws(",", coating, ligand, payload, charge, size_label)


def percent(p: Column) -> Column:
    """Probability to an integer percentage, rounding half to even.

    Nine decimals remain before rounding, which removes no more than floating-point noise."""
    return F.bround((p * 100.0).cast("decimal(13,9)"), 0).cast("int")


def prediction_lookup(scored: DataFrame) -> DataFrame:
    return scored.select(
        design_key(F.col("surface_coating"), F.col("targeting_ligand"),
                   F.col("therapeutic_payload"), F.col("surface_charge_cat"),
                   F.col("size_label")).alias("design_key"),
        percent(F.col("accum")).alias("accum_pct"), percent(F.col("trans")).alias("trans_pct"),
        percent(F.col("tox")).alias("tox_pct"))


def grade(a: Column, t: Column, x: Column) -> Column:
    """Grade from integer percentages of accumulation, translocation and toxicity."""
    expr = None
    for name, th in GRADES:
        cond = F.lit(True)
        if "a_min" in th:
            cond = cond & (a >= th["a_min"])
        if "t_max" in th:
            cond = cond & (t <= th["t_max"])
        if "x_max" in th:
            cond = cond & (x <= th["x_max"])
        if "t_min" in th:
            cond = cond & (t >= th["t_min"])
        if "x_min" in th:
            cond = cond & (x >= th["x_min"])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_GRADE))


def risk(p: Column) -> Column:
    expr = None
    for name, bound in RISK_BANDS:
        expr = F.when(p < bound, F.lit(name)) if expr is None else expr.when(p < bound, F.lit(name))
    return expr.otherwise(F.lit("bad"))


def grade_designs(scored: DataFrame) -> DataFrame:
    """Grade of every design from its integer percentages; risk from its transfer."""
    return scored.select(
        design_key(F.col("surface_coating"), F.col("targeting_ligand"),
                   F.col("therapeutic_payload"), F.col("surface_charge_cat"),
                   F.col("size_label")).alias("design_key"),
        grade(percent(F.col("accum")), percent(F.col("trans")), percent(F.col("tox"))).alias("grade"),
        risk(F.col("trans")).alias("risk"))


def _designs(spark, rows: list[dict]) -> DataFrame:
    schema = ("surface_coating string, targeting_ligand string, therapeutic_payload string, "
              "size_nm double, surface_charge_cat string, gd double, dose_value double, "
              "zeta_potential_mV double, factor string, level double, label string")
    return spark.createDataFrame(
        [tuple(r.get(c) for c in ("surface_coating", "targeting_ligand", "therapeutic_payload",
                                  "size_nm", "surface_charge_cat", "gd", "dose_value",
                                  "zeta_potential_mV", "factor", "level", "label")) for r in rows],
        schema)


def level_modifiers(raw: DataFrame) -> DataFrame:
    """Mean predicted percentages of the nine-design panel at each day and each dose."""
    spark = raw.sparkSession
    rows = []
    for factor, levels in (("gd", MODIFIER_DAYS), ("dose", MODIFIER_DOSES)):
        for lv in levels:
            for c in PANEL_COATINGS:
                for lig in PANEL_LIGANDS:
                    rows.append(dict(PANEL_BASE, surface_coating=c, targeting_ligand=lig,
                                     gd=lv if factor == "gd" else DEFAULT_DAY,
                                     dose_value=lv if factor == "dose" else DEFAULT_DOSE,
                                     zeta_potential_mV=DEFAULT_ZETA, factor=factor, level=lv))
    scored = closed_form_score(_designs(spark, rows), raw)
    return scored.groupBy("factor", "level").agg(
        *[percent(F.avg(t)).alias(f"{t}_pct") for t in ("accum", "trans", "tox")])


def sensitivity_sweep(raw: DataFrame, grid_factors: DataFrame, preset: str = "analysis") -> DataFrame:
    """Vary one of coating, ligand, size and charge at a time around the baseline."""
    spark = raw.sparkSession
    levels = preset_levels(grid_factors, preset).filter(
        F.col("factor").isin(*[c for _, c in SWEEP_FACTORS])).select(
        "factor", "idx", "level", "level_num").orderBy("factor", "idx").collect()
    names = dict((c, n) for n, c in SWEEP_FACTORS)
    rows = []
    for lv in levels:
        col = lv["factor"]
        value = lv["level_num"] if col == "size_nm" else lv["level"]
        rows.append(dict(SWEEP_BASELINE, **{col: value}, gd=DEFAULT_DAY, dose_value=DEFAULT_DOSE,
                         zeta_potential_mV=DEFAULT_ZETA, factor=names[col], label=lv["level"]))
    scored = closed_form_score(_designs(spark, rows), raw)
    return scored.select("factor", F.col("label").alias("level"),
                         *[F.round(F.col(c), 3).alias(c) for c in ("accum", "trans", "tox", "score")])


def sensitivity_ranges(swept: DataFrame) -> DataFrame:
    return swept.groupBy("factor").agg(
        F.min("score").alias("score_min"), F.max("score").alias("score_max"),
        F.min("trans").alias("trans_min"), F.max("trans").alias("trans_max"))


def r3(c: Column) -> Column:
    """Round half-up to 3 places."""
    return F.round(c, 3)


def compare_observed(measured: DataFrame, scored: DataFrame, size_nm: float = 20.0,
                     charge: str = "neutral") -> DataFrame:
    """Predictions beside measured experiments with equal coating and ligand at a fixed
    size and charge (first design in grid order), plus the recommendation row."""
    cand = scored.filter((F.col("size_nm") == size_nm) & (F.col("surface_charge_cat") == charge))
    first = cand.groupBy(F.col("surface_coating").alias("coating"),
                         F.col("targeting_ligand").alias("ligand")).agg(
        F.min(F.struct("design_id", "accum", "trans", "tox", "score")).alias("d"))
    obs = measured.join(first, ["coating", "ligand"], "left").select(
        "name", "coating", "ligand", "actual_pf", "actual_uptake",
        r3(F.col("d.accum")).alias("pred_accum"), r3(F.col("d.trans")).alias("pred_trans"),
        r3(F.col("d.tox")).alias("pred_tox"), r3(F.col("d.score")).alias("score"))
    best = best_per_coating(scored).filter(F.col("rank") == 1).select(
        F.lit("recommendation").alias("name"), F.col("surface_coating").alias("coating"),
        F.col("targeting_ligand").alias("ligand"),
        F.lit(None).cast("double").alias("actual_pf"), F.lit(None).cast("double").alias("actual_uptake"),
        r3(F.col("accum")).alias("pred_accum"), r3(F.col("trans")).alias("pred_trans"),
        r3(F.col("tox")).alias("pred_tox"), r3(F.col("score")).alias("score"))
    return obs.unionByName(best)


def request_answers(requests: DataFrame, lookup: DataFrame, modifiers: DataFrame,
                    size_labels: DataFrame, dedupe: bool = True) -> DataFrame:
    """Answer each distinct request from the lookup, shifted by the day and dose modifiers
    (each step clamped to 0..100), rescored and graded. A design missing from the lookup,
    or any NULL factor, gives found = false and NULL answers."""
    req = requests.dropDuplicates(["request_id"]) if dedupe else requests
    tr = {c: utrim(F.col(c)) for c in ("coating", "ligand", "payload", "charge")}
    req = req.select("request_id", *[v.alias(k) for k, v in tr.items()], "size_nm", "gd", "dose")
    req = req.join(F.broadcast(size_labels), req["size_nm"] == size_labels["_size"], "left")
    key = design_key(F.col("coating"), F.col("ligand"), F.col("payload"), F.col("charge"),
                     F.col("_label"))
    complete = F.lit(True)
    for c in ("coating", "ligand", "payload", "charge", "size_nm", "gd", "dose"):
        complete = complete & F.col(c).isNotNull()
    req = req.withColumn("design_key", F.when(complete & F.col("_label").isNotNull(), key))
    df = req.join(F.broadcast(lookup), "design_key", "left")
    mods = modifiers

    def mod(factor, base, alias):
        # offsets against the base level, over the few modifier rows of one factor
        m = mods.filter(F.col("factor") == factor)
        at_base = Window.partitionBy("factor")
        return m.select(
            F.col("level").alias(f"_{alias}_level"),
            *[(F.col(f"{t}_pct") - F.max(F.when(F.col("level") == base, F.col(f"{t}_pct")))
               .over(at_base)).alias(f"_{alias}_{t}") for t in ("accum", "trans", "tox")])
    day = mod("gd", DEFAULT_DAY, "day")
    dose = mod("dose", DEFAULT_DOSE, "dose")
    df = (df.join(F.broadcast(day), (F.col("gd") == F.col("_day_level")) & (F.col("gd") != DEFAULT_DAY), "left")
          .join(F.broadcast(dose), (F.col("dose") == F.col("_dose_level")) & (F.col("dose") != DEFAULT_DOSE), "left"))
    out = {}
    for t in ("accum", "trans", "tox"):
        v = F.col(f"{t}_pct")
        v = F.when(F.col(f"_day_{t}").isNotNull(),
                   F.least(F.greatest(v + F.col(f"_day_{t}"), F.lit(0)), F.lit(100))).otherwise(v)
        v = F.when(F.col(f"_dose_{t}").isNotNull(),
                   F.least(F.greatest(v + F.col(f"_dose_{t}"), F.lit(0)), F.lit(100))).otherwise(v)
        out[t] = v.cast("int")
    found = F.col("accum_pct").isNotNull()
    a, t, x = out["accum"], out["trans"], out["tox"]
    score = F.lit(2.0) * a / 100.0 - F.lit(1.5) * t / 100.0 - x / 100.0
    return df.select(
        "request_id", found.alias("found"),
        F.when(found, a).alias("accum_pct"), F.when(found, t).alias("trans_pct"),
        F.when(found, x).alias("tox_pct"), F.when(found, score).alias("score"),
        F.when(found, grade(a, t, x)).alias("grade"))


def size_labels(grid_factors: DataFrame, preset: str = "analysis") -> DataFrame:
    """(size as a number, size as written) of a preset's size levels."""
    return (grid_factors.filter((F.col("preset") == preset) & (F.col("factor") == "size_nm"))
            .select(F.col("level_num").alias("_size"), F.col("level").alias("_label")).distinct())
