"""Names of the ready-made jobs, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowforge.plans import books, heroes, logs, models, people, ratings, similarity, spend, weather
from rowforge.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module) -> dict[str, Job]:
    names = [
        n
        for n, f in vars(module).items()
        if callable(f)
        and not n.startswith("_")
        and f.__doc__
        and getattr(f, "__module__", None) == module.__name__
        and list(getattr(f, "__code__", None).co_varnames[:2]) == ["spark", "base_dir"]
    ]
    return {n: getattr(module, n) for n in sorted(names)}


def jobs() -> dict[str, Job]:
    """Every job that takes ``(spark, tables_dir)`` and returns a DataFrame, by function name."""
    out: dict[str, Job] = {}
    for module in (ratings, similarity, models, heroes, books, weather, spend, people, logs, streams):
        out.update(_public_jobs(module))
    return out
