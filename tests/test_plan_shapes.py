"""Physical-plan checks: no row-at-a-time Python, no cartesian products, nested-loop joins only where the
output is all pairs by definition, windows without a partition key only over tables of one row per
slice or a top-k, and scans that read only the columns a job uses."""

import importlib
import re

import pytest

from tablecraft.plans import staff

MODULES = ["sales", "staff", "pay", "web", "ledger", "sensors", "trips", "posts", "logs", "catalog", "products"]

# Jobs whose output is every pair of a small, fixed list.
NESTED_LOOP_OK = {"department_pairings"}
# Jobs with a window over one row per slice (range-split scans) or over the k rows of a top-k.
GLOBAL_WINDOW_OK = {"contact_consistent_positions", "top_customers_by_spend"}
# The one job whose purpose is to run a user-supplied Python function.
PYTHON_OK = {"reverse_product_name_words_udf"}


# A window specification whose first element is already an ordering has no partition key.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]*? (ASC|DESC) NULLS")


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tablecraft.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None)):
                out.append(pytest.param(getattr(mod, name[:-4].lower()), id=name[:-4].lower()))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_plan_shape(spark, sf_dir, job):
    name = job.__name__
    plan = _plan(job(spark, sf_dir))
    assert "CartesianProduct" not in plan
    if name not in NESTED_LOOP_OK:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_OK:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in GLOBAL_WINDOW_OK:
        assert not UNPARTITIONED_WINDOW.search(plan), "window without a partition key"


def test_unpartitioned_window_is_detected(spark, sf_dir):
    plan = _plan(staff.contact_consistent_positions(spark, sf_dir))
    assert UNPARTITIONED_WINDOW.search(plan)
    assert not UNPARTITIONED_WINDOW.search(_plan(staff.drop_first_staff_duplicate(spark, sf_dir)))


def test_scan_reads_only_used_columns(spark, sf_dir):
    plan = _plan(staff.staff_with_department(spark, sf_dir))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    staff_scan = [s for s in scans if "emp_id" in s][0]
    assert "hire_date" not in staff_scan and "salary" not in staff_scan and "email" not in staff_scan
