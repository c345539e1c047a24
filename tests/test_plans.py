"""Physical plans: pruned scans, checked broadcasts, no Python in the hot path."""

from __future__ import annotations

from support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_joins_outside_one_row_scorecards(spark):
    from subscription_mart.plans import jobs
    one_row = {"scorecard_executive", "scorecard_churn", "scorecard_product", "scorecard_customer_geo",
               "revenue_growth_retention", "fact_fanout_report", "customer_concentration"}
    reports = ["monthly_revenue_trend", "yearly_performance", "revenue_ytd", "cohort_retention",
               "revenue_by_region", "product_profitability", "top_customers", "churn_by_contract",
               "risk_watchlist", "ltv_by_segment", "revenue_split", "discount_band_margin",
               "approx_revenue_by_region", "revenue_growth_retention", "late_landing_lines",
               "subscriber_changes", "cohort_retention"]
    for name in reports:
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in text, name
        if name not in one_row:
            assert "BroadcastNestedLoopJoin" not in text, name
