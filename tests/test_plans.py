"""Physical-plan properties: no Python in the hot path, no cartesian
products, pushed-down filters and one-pass per-group top-k."""

from __future__ import annotations

import pytest

from bizframe.plans import charts, logistics, orders, retail, supply_chain


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [retail.category_share_job, retail.product_rank_job, retail.customer_spend_tiers_job,
        logistics.warehouse_kpis_job, logistics.orphan_audit_job, orders.customer_totals_job,
        orders.clean_strict_job, supply_chain.region_revenue_collated_job, supply_chain.products_job,
        charts.top_artists_by_country_job, charts.profile_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_or_cartesian_products(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_per_country_top_k_uses_window_group_limit(spark, sf_tiny):
    df = charts.top_songs_by_country_job(spark, sf_tiny)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf_tiny):
    text = plan_text(retail.monthly_revenue_job(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
