"""Designs that no other design beats on every outcome."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.session import materialize

# Probabilities are whole multiples of 1 / STEPS.
STEPS = 10_000
FEW_POINTS = 1_000_000
OUTCOMES = ["accum", "trans", "tox"]


def _unbeaten(points: pd.DataFrame) -> pd.DataFrame:
    """The points (whole steps) with no other at least as good on all outcomes."""
    points = points.drop_duplicates().sort_values(["trans", "tox", "accum"], ascending=[True, True, False])
    best = np.full(STEPS + 1, -1)  # for each toxicity, the most accumulation seen at no more than it
    kept = np.zeros(len(points), bool)
    for i, (accum, tox) in enumerate(zip(points["accum"], points["tox"])):
        if accum > best[tox]:
            kept[i] = True
            np.maximum(best[tox:], accum, out=best[tox:])
    return points[kept]


def unbeaten_designs(scored: DataFrame) -> DataFrame:
    """The rows of ``scored`` whose accum, trans and tox no other row beats.

    High accumulation and low translocation and toxicity are good. A row beats another if it is
    as good on all three and better on one, so rows with equal outcomes stay or go together. Rows
    without one of the outcomes are left out.

    Each task first reduces its own designs. What remains is compared in one task: designs that
    are unbeaten among many, at most one for each pair of translocation and toxicity per task.
    """
    steps = [F.floor(F.col(c) * STEPS + 0.5).cast("int").alias(c) for c in OUTCOMES]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = pd.DataFrame(columns=OUTCOMES, dtype="int32")
        for batch in batches:
            left = _unbeaten(pd.concat([left, batch]))
        yield left

    kind = "accum int, trans int, tox int"
    points = scored.select(*steps).dropna().distinct()
    best = materialize(points.mapInPandas(reduce, kind).repartition(1).mapInPandas(reduce, kind))
    best = best.withColumnsRenamed({c: f"_{c}" for c in OUTCOMES})
    if best.count() <= FEW_POINTS:
        best = F.broadcast(best)
    same = [steps_of == F.col(f"_{c}") for c, steps_of in zip(OUTCOMES, steps)]
    return scored.join(best, same, "left_semi")
