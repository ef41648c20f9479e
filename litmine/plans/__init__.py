"""Ready-made jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every job takes ``(spark, folder)`` so it can be scheduled as-is; the operators it
composes live in :mod:`litmine.operators`.
"""
