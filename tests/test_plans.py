"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

import pytest

from lectern import entrypoints as E
from lectern.plans import models
from lectern.plans.loads import Sources
from lectern.plans.warehouse import Warehouse
from tests.conftest import sf_dir

JOBS = ["fct_reading_sessions", "fct_transactions", "user_stats", "book_performance",
        "report_monthly_revenue", "daily_active_readers", "monthly_recurring_revenue",
        "overlapping_sessions", "dq_relationships_report", "new_book_first_week",
        "reading_sessions_by_genre_and_country", "subscription_lifecycle"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian(spark, name):
    plan = _plan(getattr(E, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cursor_filter_and_pruning_reach_the_scan(spark):
    df = Sources(spark, sf_dir("sf0.001")).subscriptions.select("subscription_id", "plan_type")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(last_change_at), GreaterThan(last_change_at,2000-01-01)" \
        in plan
    changed = E.read_changed_rows(spark, sf_dir("sf0.001")).select("user_id")
    assert "GreaterThan(last_change_at,2024-06-30)" in _plan(changed)


def _scans(df, table: str) -> int:
    """How often the optimized plan reads a table, before equal parts are shared."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(line.count("Relation [") for line in plan.splitlines() if SIGNS[table] in line)


SIGNS = {"reading_sessions": "session_id#", "payments": "payment_id#"}


def test_inputs_of_wide_marts_are_computed_once(spark):
    w = Warehouse(spark, sf_dir("sf0.001"))
    books = models.book_measures(w.dim_books, w.fct_reading_sessions, w.fct_reviews)
    users = models.user_measures(w.dim_users, w.fct_reading_sessions, w.fct_reviews, w.fct_transactions)
    for df in (books, users):
        assert _scans(df, "reading_sessions") == 1
        assert "Expand" not in _plan(df)


def test_shares_read_their_table_once(spark):
    d = sf_dir("sf0.001")
    assert _scans(E.report_monthly_revenue(spark, d), "payments") == _scans(E.fct_transactions(spark, d), "payments")
    assert _scans(E.genre_monthly_share(spark, d), "reading_sessions") == 1
