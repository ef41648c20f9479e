"""Feature preparation for the outcome models: category codes, medians, folds, balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine import schema as S
from litmine.operators.extract import utrim
from litmine.operators.medians import exact_medians
from litmine.operators.ordering import running_totals, sequence_within
from litmine.operators.typed import typed_records
from litmine.session import materialize

MISSING_LEVEL = "_missing_"
LARGE_PER_FOLD = 20
NO, YES, BOTH = 0, 1, 2


def encode_categories(typed: DataFrame, grid_factors: DataFrame | None,
                      features=S.CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, code): alphabetical codes over seen values, the feature's grid
    levels (normalised the same way) and ``_missing_``, which NULL and unseen values take."""
    seen = typed.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
        for f in features])).alias("x")).select("x.feature", "x.level")
    parts = [seen]
    if grid_factors is not None:
        lv = grid_factors.filter(F.col("factor").isin(*features)).select(
            F.col("factor").alias("feature"), F.col("level"))
        lv = lv.filter(~utrim(F.col("level")).isin(*S.MISSING_MARKERS))
        parts.append(lv)
    spark = typed.sparkSession
    parts.append(spark.createDataFrame([(f, MISSING_LEVEL) for f in features],
                                       "feature string, level string"))
    vocab = parts[0]
    for p in parts[1:]:
        vocab = vocab.unionByName(p)
    vocab = vocab.filter(F.col("level").isNotNull()).distinct()
    coded = sequence_within(vocab, ["feature"], [F.col("level").asc()], out="code")
    return coded.select("feature", "level", (F.col("code") - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, vocab: DataFrame, features=S.CATEGORICAL_FEATURES,
                suffix: str = "_code") -> DataFrame:
    """Add ``<feature>_code``; NULL and unseen values take the ``_missing_`` code."""
    out = df
    for f in features:
        v = vocab.filter(F.col("feature") == f)
        missing = v.filter(F.col("level") == MISSING_LEVEL).select("code").scalar()
        table = v.select(F.col("level").alias(f"_lv_{f}"), F.col("code").alias(f"_c_{f}"))
        out = (out.join(table, out[f].cast("string") == table[f"_lv_{f}"], "left")
               .withColumn(f + suffix, F.coalesce(F.col(f"_c_{f}"), missing).cast("int"))
               .drop(f"_lv_{f}", f"_c_{f}"))
    return out


def labelled_long(typed: DataFrame, targets=S.TARGETS) -> DataFrame:
    """One row per target and record whose target is known, with ``label`` 0/1."""
    items = F.explode(F.array(*[F.struct(F.lit(t).alias("target"),
                                         F.col(t).cast("int").alias("label")) for t in targets]))
    keep = [c for c in typed.columns if c not in targets]
    return (typed.select(*keep, items.alias("_t")).select(*keep, "_t.target", "_t.label")
            .filter(F.col("label").isNotNull()))


def impute_medians(long: DataFrame, features=S.NUMERIC_FEATURES,
                   by=("target",)) -> DataFrame:
    """(by..., feature, n, median): exact medians of non-NULL values per group."""
    return exact_medians(long, features, by)


def class_balance(typed: DataFrame, targets=S.TARGETS, min_rows: int = 30) -> DataFrame:
    long = labelled_long(typed.select("ord", *targets), targets)
    per = long.groupBy("target").agg(F.count("*").alias("n"),
                                     F.count_if(F.col("label") == 1).alias("n_yes"),
                                     F.count_if(F.col("label") == 0).alias("n_no"))
    every = typed.sparkSession.createDataFrame([(t,) for t in targets], "target string")
    per = every.join(per, "target", "left").fillna(0, subset=["n", "n_yes", "n_no"])
    hi = F.greatest("n_yes", "n_no")
    lo = F.least("n_yes", "n_no")
    return per.select(
        "target", "n", "n_yes", "n_no",
        F.when(hi > 0, lo / hi).alias("ratio"),
        ((F.col("n") >= min_rows) & (F.col("n_yes") > 0) & (F.col("n_no") > 0)).alias("trainable"),
        F.when(F.col("n_yes") > 0, F.col("n") / (2.0 * F.col("n_yes"))).alias("weight_yes"),
        F.when(F.col("n_no") > 0, F.col("n") / (2.0 * F.col("n_no"))).alias("weight_no"))


def assign_folds(long: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each (target, label) rows are shuffled by a seeded
    hash of ``ord`` and dealt round-robin, so class proportions hold and fold sizes of a
    class differ by at most one, whatever the partitioning."""
    shuffled = long.withColumn("_h", F.xxhash64(F.col("ord"), F.lit(seed)))
    seq = sequence_within(shuffled, ["target", "label"], [F.col("_h"), F.col("ord")], out="_s")
    return seq.withColumn("fold", ((F.col("_s") - 1) % k).cast("int")).drop("_h", "_s")


def assign_group_folds(long: DataFrame, group: str = "study_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that all rows of a group are in one fold of each target.

    Folds come out alike in size and in their share of yes. The few groups that hold a
    noticeable part of a fold are placed first, largest first, each where its classes are
    scarcest. The others are shuffled and dealt out, those with one class only apart from the
    rest, so that each fold gets as many rows of a class as it still lacks. A null group counts
    as one group.
    """
    groups = long.groupBy("target", F.col(group).alias("of")).agg(F.count("*").alias("n"), F.sum("label").alias("yes"))
    groups = materialize(groups)
    totals = groups.groupBy("target").agg(F.sum("n").alias("rows"), F.sum("yes").alias("rows_yes"))
    groups = groups.join(F.broadcast(totals), "target").withColumn("large", F.col("n") * (LARGE_PER_FOLD * k) > F.col("rows"))
    placed, room = [], []
    # Never more than LARGE_PER_FOLD * k groups of a target are large.
    large = sorted(groups.where("large").collect(), key=lambda g: (g["target"], -g["n"], str(g["of"])))
    for total in totals.collect():
        target, classes = total["target"], (total["rows"] - total["rows_yes"], total["rows_yes"])
        filled = [[0, 0] for _ in range(k)]
        for g in (g for g in large if g["target"] == target):
            added = (g["n"] - g["yes"], g["yes"])
            fold = min(range(k), key=lambda f: max((filled[f][c] + added[c]) / max(classes[c], 1) for c in (0, 1)))
            filled[fold] = [a + b for a, b in zip(filled[fold], added)]
            placed.append((target, g["of"], fold))
        for kind, wanted in ((NO, (1, 0)), (YES, (0, 1)), (BOTH, (1, 1))):
            lacking = [sum(w * max(c / k - n, 0.0) for w, c, n in zip(wanted, classes, f)) for f in filled]
            room.append((target, kind, [sum(lacking[:f + 1]) / max(sum(lacking), 1e-9) for f in range(k - 1)]))
    spark = long.sparkSession
    one_class = F.when(F.col("yes") == 0, NO).when(F.col("yes") == F.col("n"), YES).otherwise(BOTH)
    small = groups.where("not large").select("target", "of", "n", one_class.alias("kind"),
                                             F.xxhash64("of", F.lit(seed)).alias("shuffled"))
    lined = running_totals(small, ["target", "kind"], [F.col("shuffled"), F.col("of")], {"end": F.col("n")})
    sizes = small.groupBy("target", "kind").agg(F.sum("n").alias("all"))
    shares = spark.createDataFrame(room, "target string, kind int, bounds array<double>").join(sizes, ["target", "kind"])
    part = (F.col("end") - F.col("n") / 2) / F.col("all")
    dealt = lined.join(F.broadcast(shares), ["target", "kind"]).select(
        "target", "of", F.size(F.filter("bounds", lambda b: b <= part)).alias("fold"))
    placed = spark.createDataFrame(placed, f"target string, of {long.schema[group].dataType.simpleString()}, fold int")
    folds = materialize(dealt.unionByName(placed))
    folds = folds.withColumnRenamed("target", "its_target")
    same = (F.col("target") == F.col("its_target")) & F.col(group).eqNullSafe(F.col("of"))
    return long.drop("fold").join(folds, same).drop("its_target", "of")


def typed_for_models(raw: DataFrame) -> DataFrame:
    return typed_records(raw)


def balanced_weight(label: Column, n: Column, n_yes: Column, n_no: Column) -> Column:
    return F.when(label == 1, n / (2.0 * n_yes)).otherwise(n / (2.0 * n_no))
