"""Groups harvested papers that share an identifier into works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators.components import connected_components
from litmine.operators.curate import distinct_papers
from litmine.operators.extract import utrim
from litmine.session import materialize


def link_works(papers: DataFrame) -> DataFrame:
    """(pos, work, n_rows): the smallest ``pos`` of each paper's work and the work's size.

    Papers belong together if they share a PMID, a PMCID (with or without PMC) or a DOI (in any
    case), also by way of others. Each identifier links its papers to the first one only, so a
    frequent identifier gives as many links as it has papers.
    """
    names = F.array(
        F.struct(F.lit("pmid").alias("kind"), utrim(F.col("pmid")).alias("name")),
        F.struct(F.lit("pmcid").alias("kind"), F.regexp_replace(utrim(F.col("pmcid")), "^PMC", "").alias("name")),
        F.struct(F.lit("doi").alias("kind"), F.lower(utrim(F.col("doi"))).alias("name")))
    rows = distinct_papers(papers).select("pos", F.explode(names).alias("id")).select("pos", "id.*")
    rows = materialize(rows)
    named = rows.where("name <> ''")
    first = named.groupBy("kind", "name").agg(F.min("pos").alias("first"), F.count("*").alias("times"))
    links = (named.join(first.where("times > 1").drop("times"), ["kind", "name"])
             .where("pos <> first").select("pos", "first").distinct())
    groups = connected_components(links, "pos", "first").withColumnRenamed("node", "pos")
    works = materialize(rows.select("pos").distinct().join(groups, "pos", "left")
                        .select("pos", F.coalesce("component", "pos").alias("work")))
    return works.join(works.groupBy("work").agg(F.count("*").alias("n_rows")), "work").select("pos", "work", "n_rows")
