"""Each job with reference SQL beside it returns the same rows as DuckDB,
on the small tables and on the odd tables (nulls, repeats, repeated keys)."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = ["ratings", "similarity", "heroes", "books", "weather", "spend", "people", "logs", "models", "pages", "site"]
# Jobs whose SQL constant is named for what it computes rather than after the function.
RENAMED = {("logs", "PARSE_ACCESS_LOG_SQL"): "parse_access_log_lines"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"rowforge.plans.{m}")
        for attr in dir(mod):
            if not attr.endswith("_SQL"):
                continue
            fn = RENAMED.get((m, attr), attr[: -len("_SQL")].lower())
            if callable(getattr(mod, fn, None)):
                out.append((m, fn, attr))
    return out


PAIRS = _pairs()


def test_every_module_has_checked_jobs():
    assert {m for m, _, _ in PAIRS} == set(MODULES)
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,fn,attr", PAIRS)
def test_job_matches_sql(spark, folder, module, fn, attr):
    base = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"rowforge.plans.{module}")
    assert_same_rows(getattr(mod, fn)(spark, base), base, getattr(mod, attr))


@pytest.mark.parametrize("module,fn", [("books", "word_count_sorted"), ("books", "word_count_ascii_sorted"), ("spend", "total_spent_sorted")])
def test_numbered_rows_come_in_order(spark, module, fn):
    base = os.path.join(data_root(), "sf0.01")
    rows = getattr(importlib.import_module(f"rowforge.plans.{module}"), fn)(spark, base).select("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
