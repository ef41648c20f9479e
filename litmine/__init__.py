"""litmine: a Spark-native engine that curates a literature evidence table and recommends experiments.

Papers are screened and mined with declarative rule packs, merged into a curated table of
study records, profiled and searched, used to cross-validate classifiers for three yes/no
outcomes, and finally used to score and rank large grids of candidate experiment designs.
Every step is a DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
