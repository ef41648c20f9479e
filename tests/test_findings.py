"""Changed findings, nearest records and unbeaten designs on small made-up tables."""

import random

from pyspark.sql import functions as F
from litmine.operators.frontier import unbeaten_designs
from litmine.plans.design import closed_form_grid_scores
from litmine.schema import PAPERS_SCHEMA


def _papers(spark, versions):
    """Papers (pos, pmid, abstract), each harvested an hour after the one before."""
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(versions)], "hour int, pos long, pmid string, abstract string")
    known = {"pos": F.col("pos"), "pmid": F.col("pmid"), "abstract": F.col("abstract"),
             "retrieved_at": F.timestamp_seconds(F.col("hour") * 3600)}
    return rows.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAPERS_SCHEMA))


def test_unbeaten_designs_equal_brute_force(spark):
    rnd = random.Random(6)
    rows = [(i, *(rnd.randrange(30) / 10_000 for _ in range(3))) for i in range(400)]
    rows += [(400 + i, *rows[i][1:]) for i in range(100)] + [(900, None, 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "design_id long, accum double, trans double, tox double")
    points = [(a, -t, -x) for _, a, t, x in rows[:-1]]
    expected = [i for i, p in zip((r[0] for r in rows), points)
                if not any(q != p and all(b >= a for a, b in zip(p, q)) for q in points)]
    assert sorted(r.design_id for r in unbeaten_designs(frame).collect()) == expected
    assert unbeaten_designs(frame.limit(0)).count() == 0


def test_best_design_is_unbeaten(spark, sf01):
    scored = closed_form_grid_scores(spark, sf01)
    best = scored.orderBy(F.desc("score"), "design_id").first().design_id
    assert best in {r.design_id for r in unbeaten_designs(scored).collect()}
