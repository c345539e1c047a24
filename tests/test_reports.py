"""Reports over a handful of made-up lines, with results worked out by hand.

Monterrey is filed under two subregions, so the revenue fact repeats its
three lines.  "Notes" and "notes" share a product key.  Subscriber A has two
rows and therefore four churn fact rows, two of them churned.
"""

from __future__ import annotations

import pytest

from rows import sales_frame, subscriber_frame
from subscription_mart.plans import jobs

SALES = [
    dict(row_id="1", order_id="AMER-2020-1", order_date="1/4/2020", sales="100", profit="40", discount="0",
         customer_id="1", customer="Acme", product="Notes - Gold"),
    dict(row_id="2", order_id="AMER-2020-1", order_date="1/4/2020", sales="300", profit="-30", discount="0.2",
         customer_id="1", customer="Acme", product="Notes"),
    dict(row_id="3", order_id="EMEA-2021-2", order_date="2/5/2021", sales="600", profit="-1500", discount="0.6",
         customer_id="2", customer="Beta", product="notes", country="France", city="Paris", region="EMEA", subregion="EU"),
    dict(row_id="4", order_id="AMER-2021-3", order_date="2/30/2021", sales="N/A", profit=None, discount=None,
         customer_id=None, customer="Gone", product=None, subregion="MX"),
    dict(row_id="5", order_id="AMER-2021-4", order_date="3/6/2021", sales="500", profit="100", discount="0.1",
         customer_id="1", customer="Acme", product="Notes - Gold", country="Peru", city="Lima"),
]
SUBSCRIBERS = [
    dict(customerid="A", tenuremonths="3", monthlycharges="80", totalcharges="240", churn="Yes"),
    dict(customerid="A", tenuremonths="4", monthlycharges="80", totalcharges="320", churn="No",
         source_file="subscriber_extract_b.csv"),
    dict(customerid="B", tenuremonths="60", monthlycharges="20", totalcharges="1200", contract="Two year", churn="No"),
    dict(customerid=" ", totalcharges=" ", churn=None),
]

# Rows of each report; numbers with decimals as text.
EXPECTED = {
    "null_profile_subscribers": [  # total_rows, null_customerids, null_monthly_charges, null_total_charges, null_churn, null_tenure
        (4, 0, 0, 0, 1, 0),
    ],
    "duplicate_subscriber_ids": [  # customerid, appearance_count
        ('A', 2),
    ],
    "distinct_values": [  # column_name, value
        ('internetservice', 'DSL'),
        ('churn', 'Yes'),
        ('churn', 'No'),
        ('contract', 'Two year'),
        ('contract', 'Month-to-month'),
        ('churn', None),
    ],
    "unparseable_total_charges": [  # totalcharges, row_count
        (' ', 1),
    ],
    "null_profile_sales": [  # total_rows, null_order_ids, null_sales, null_profit
        (5, 0, 0, 1),
    ],
    "date_format_sample": [  # order_date, date_length
        ('1/4/2020', 8),
        ('2/30/2021', 9),
        ('2/5/2021', 8),
        ('3/6/2021', 8),
    ],
    "numeric_ranges": [  # min_sales, max_sales, avg_sales, min_profit, max_profit, avg_profit
        (100, 600, '375.0', -1500, 100, '-347.5'),
    ],
    "bronze_row_counts": [  # table_name, row_count
        ('raw_subscribers', 4),
        ('raw_sales', 5),
    ],
    "silver_row_counts": [  # table_name, row_count
        ('clean_subscribers', 3),
        ('clean_sales', 5),
    ],
    "gold_row_counts": [  # table_name, row_count
        ('dim_customer', 3),
        ('dim_product', 4),
        ('dim_geography', 4),
        ('dim_date', 4),
        ('fact_revenue', 8),
        ('fact_churn', 5),
    ],
    "scorecard_executive": [  # total_revenue, total_profit, avg_line_margin_pct, profit_margin_pct, churn_rate_pct
        ('1900.00', '-1380.00', '-21.25', '-72.63', '40.00'),
    ],
    "scorecard_product": [  # top_product_revenue, best_product_margin, unprofitable_products, avg_discount_pct
        ('1200.00', '33.33', 2, '18.33'),
    ],
    "scorecard_customer_geo": [  # top_customer_name, top_customer_revenue, revenue_per_customer, total_profit, loss_subregions
        ('Gone', None, '950.00', '-1380.00', 1),
    ],
    "revenue_growth_retention": [  # first_year, last_year, first_year_revenue, last_year_revenue, growth_pct, new_customers, net_retention_pct
        (2020, 2021, '800.00', '1100.00', '37.50', 1, '62.50'),
    ],
    "revenue_split": [  # dimension, value, revenue, share_pct
        ('industry', 'Energy', '1900.00', '100.00'),
        ('product_category', 'Other', '3100.00', '100.00'),
        ('region', 'AMER', '2100.00', '77.78'),
        ('region', 'EMEA', '600.00', '22.22'),
    ],
    "cohort_retention": [  # cohort_year, order_year, cohort_size, active_customers, revenue, retention_pct
        (2020, 2020, 1, 1, '800.00', '100.00'),
        (2020, 2021, 1, 1, '500.00', '100.00'),
        (2021, 2021, 1, 1, '600.00', '100.00'),
    ],
    "geography_key_collisions": [  # geography_key, variant_count, subregions
        ('GEO-MEXICO-MONTERREY', 2, ['LATAM', 'MX']),
    ],
    "product_key_collisions": [  # product_key, variant_count, product_names
        ('PROD-NOTES', 2, ['Notes', 'notes']),
    ],
    "fact_fanout_report": [  # table_name, source_rows, fact_rows, fanned_source_rows, extra_rows
        ('fact_revenue', 5, 8, 3, 3),
        ('fact_churn', 3, 5, 2, 2),
    ],
    "late_landing_lines": [  # landing_year, landing_month, lines, dated_lines, late_lines, late_pct, max_lag_days
        (2024, 1, 5, 4, 4, '100.00', 1459),
    ],
    "customer_concentration": [  # customers, total_revenue, top_customer_share_pct, top_10_share_pct, hhi
        (2, '1500.00', '60.00', '100.00', '5200.00'),
    ],
    "discount_band_margin": [  # discount_band, band_order, lines, revenue, profit, avg_margin_pct, profit_margin_pct
        ('0%', 1, 1, '100.00', '40.00', '40.00', '40.00'),
        ('0-10%', 2, 1, '500.00', '100.00', '20.00', '20.00'),
        ('10-20%', 3, 1, '300.00', '-30.00', '-10.00', '-10.00'),
        ('50%+', 6, 1, '600.00', '-1500.00', '-250.00', '-250.00'),
        ('unknown', 7, 1, None, None, '0.00', None),
    ],
    "tier_category_sales": [  # product_tier, product_category, transaction_count, total_sales
        ('Standard', 'Other', 3, '900.00'),
        ('Gold', 'Other', 2, '600.00'),
    ],
    "record_flag_counts": [  # record_flag, row_count
        ('HIGH_LOSS', 1),
        ('NORMAL', 4),
    ],
    "yearly_performance": [  # year, total_orders, unique_customers, annual_revenue, annual_profit, avg_margin_pct, revenue_per_customer, yoy_growth_pct
        (2020, 1, 1, '800.00', '20.00', '15.00', '800.00', None),
        (2021, 2, 2, '1100.00', '-1400.00', '-115.00', '550.00', '37.50'),
    ],
    "revenue_totals": [  # total_orders, unique_customers, total_revenue, total_profit, avg_profit_margin, avg_order_value
        (4, 2, '1900.00', '-1380.00', '-21.25', '475.00'),
    ],
    "churn_distribution": [  # churn_flag, customer_count, percentage
        ('YES', 1, '33.33'),
        ('NO', 2, '66.67'),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    sales_frame(spark, SALES).write.parquet(f"{folder}/order_lines.parquet")
    subscriber_frame(spark, SUBSCRIBERS).write.parquet(f"{folder}/subscriber_snapshot.parquet")
    return folder


def shown(row) -> str:
    return repr(tuple(v if v is None or isinstance(v, (int, str, list)) else str(v) for v in row))


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, tables, report):
    rows = getattr(jobs, report)(spark, tables).collect()
    assert sorted(map(shown, rows)) == sorted(map(repr, EXPECTED[report]))


PUBLISHED = ["clean_sales", "clean_subscribers", "dedup_order_lines", "subscriber_upsert", "sales_mart_refresh",
             "churn_mart_refresh", "streaming_monthly_revenue", "streaming_high_loss_alerts"]


@pytest.mark.parametrize("job", PUBLISHED)
def test_second_run_replaces_or_continues_the_table(spark, tables, job):
    first, second = (getattr(jobs, job)(spark, tables) for _ in range(2))
    ignored = {"silver_loaded_at", "gold_loaded_at", "loaded_at"}
    columns = [c for c in first.columns if c not in ignored]
    assert sorted(map(shown, first.select(columns).collect())) == sorted(map(shown, second.select(columns).collect()))
    if first.inputFiles() and second.inputFiles():
        tables_of = [{f.rpartition("/subscription-mart/")[2].split("/version=")[0].split("/batch=")[0] for f in df.inputFiles()}
                     for df in (first, second)]
        assert tables_of[0] == tables_of[1]


def test_published_reports_add_up_to_the_reports_themselves(spark, tables):
    rows = {r.report_name: r for r in jobs.kpi_tables_refresh(spark, tables).collect()}
    assert len(rows) == 8 and str(rows["yearly_performance"].control_total) == "1900.00"
    assert rows["churn_by_contract"].row_count == jobs.churn_by_contract(spark, tables).count()


def test_churn_model_report(spark, tmp_path):
    # Made-up extracts: short tenure means churn.
    people = [dict(customerid=f"C{i}", tenuremonths=str(i % 60), churn="Yes" if i % 60 < 20 else "No") for i in range(600)]
    sales_frame(spark, SALES).write.parquet(f"{tmp_path}/order_lines.parquet")
    subscriber_frame(spark, people).write.parquet(f"{tmp_path}/subscriber_snapshot.parquet")
    report = jobs.churn_model_report(spark, str(tmp_path)).first()
    assert report.auc > 0.9 and 0 < report.log_loss < 0.6 and report.training_rows + report.holdout_rows == 600
