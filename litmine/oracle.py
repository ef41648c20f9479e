"""DuckDB statements of what some jobs return, kept as .sql files beside the jobs."""

from __future__ import annotations

from importlib import resources


def sql_text(filename: str) -> str:
    """Text of one statement file of :mod:`litmine.plans`."""
    return (resources.files("litmine.plans") / filename).read_text(encoding="utf-8")
