"""Every job that has reference SQL must return the same rows as that SQL run by DuckDB over the same
tables: at sf0.01, and on the small tables full of NULLs, repeats and repeated keys."""

import importlib

import pytest

from oracle import assert_same

MODULES = ["sales", "staff", "pay", "web", "ledger", "sensors", "trips", "posts", "logs", "catalog", "products", "files", "sales_reports"]

# Jobs whose SQL constant is not named <JOB>_SQL or that take DataFrames rather than (spark, folder).
SKIP = {"high_value_customers", "server_log_csv_parse", "post_json_flatten"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tablecraft.plans.{m}")
        for name in dir(mod):
            if not name.endswith("_SQL"):
                continue
            job = name[:-4].lower()
            if job in SKIP or not callable(getattr(mod, job, None)):
                continue
            out.append(pytest.param(mod, job, getattr(mod, name), id=f"{m}.{job}"))
    return out


CASES = _cases()


@pytest.mark.parametrize("mod,job,sql", CASES)
def test_matches_sql_sf001(spark, sf_dir, mod, job, sql):
    assert_same(getattr(mod, job)(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("mod,job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, mod, job, sql):
    assert_same(getattr(mod, job)(spark, odd_dir), odd_dir, sql, allow_empty=True)


def test_high_value_customers_sql(spark, sf_dir):
    from tablecraft.plans import sales

    assert_same(sales.high_value_customers_sql(spark, sf_dir), sf_dir, sales.HIGH_VALUE_CUSTOMERS_SQL)


def test_case_count():
    assert len(CASES) >= 70
