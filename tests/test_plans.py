"""Physical plan shape of the core jobs: shuffles, pruning and no Python."""

import re

import pytest

from listwright.operators import clean as C
from listwright.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", plan)


def test_clean_has_one_shuffle_with_partial_limit(spark, sf0001):
    rows = read_table(spark, sf0001, "contact_rows")
    plan = _plan(C.clean(rows, C.block_lists(spark)))
    assert _exchanges(plan) == ["hashpartitioning"]
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_summary_groups_once_and_prunes_columns(spark, sf0001):
    rows = read_table(spark, sf0001, "contact_rows")
    plan = _plan(C.cleaning_summary(rows, C.block_lists(spark)))
    assert _exchanges(plan).count("hashpartitioning") == 1
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(s.strip() == "email#" + s.split("#")[1] for s in scans)


@pytest.mark.parametrize("module,name", [
    ("listwright.plans.cleaning", "quick_clean"),
    ("listwright.plans.matching", "match_lists"),
    ("listwright.plans.matching", "list_overlap"),
    ("listwright.plans.verification", "verify_addresses"),
    ("listwright.plans.combining", "combine_files"),
    ("listwright.plans.analysis", "profile_file"),
])
def test_jobs_stay_on_the_jvm(spark, sf0001, module, name):
    import importlib

    df = getattr(importlib.import_module(module), name)(spark, sf0001)
    plan = _plan(df)
    assert not any(p in plan for p in PYTHON_NODES)
