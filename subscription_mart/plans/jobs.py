"""Entry points: one job per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables ``order_lines``,
``subscriber_snapshot`` and ``landing_lines`` as Parquet.  Each job builds
what it needs from the raw tables and returns a DataFrame.  Jobs whose
purpose is to publish a table write it to a fixed place (see
``session.published_path``), where a later run replaces or continues it, and
return the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.operators import (
    accounts,
    approx,
    bridge,
    clean,
    cube,
    forecast,
    kpi,
    ml,
    profile,
    quality,
    reconcile,
    scorecards,
    survival,
)
from subscription_mart.operators.history import merge_history
from subscription_mart.operators.upsert import merge_subscribers
from subscription_mart.plans.incremental import SALES_FEED, SUBSCRIBER_FEED, load_new_lines
from subscription_mart.plans.marts import (
    ChurnMart,
    SalesMart,
    publish_churn_mart,
    publish_sales_mart,
    published_counts,
)
from subscription_mart.plans.restatement import restate_monthly_revenue
from subscription_mart.plans.updates import update_tables
from subscription_mart.plans.warehouse import refresh_warehouse
from subscription_mart.schemas import SALES_FEED_COLUMNS, SALES_FILE_PREFIX
from subscription_mart.session import published_path
from subscription_mart.sources import csv_lines, landing
from subscription_mart.sources.csv_texts import parse_texts
from subscription_mart.sources.sinks import publish_table, read_published
from subscription_mart.sources.tables import (
    ORDER_LINES,
    read_landing_lines,
    read_order_lines,
    read_subscriber_snapshot,
    read_table,
    stream_table,
    table_path,
)
from subscription_mart.streaming import high_loss_alerts, monthly_revenue


def _sales(spark: SparkSession, data_dir: str) -> SalesMart:
    return SalesMart(read_order_lines(spark, data_dir))


def _churn(spark: SparkSession, data_dir: str, store: tuple[str, ...] = ()) -> ChurnMart:
    return ChurnMart(read_subscriber_snapshot(spark, data_dir), store)


# Clean columns that subscriber reports store before they read them several times.
CHURN_COUNTS = ("customer_id", "record_quality", "is_churned")
CHURN_MEASURES = (*CHURN_COUNTS, "contract_type", "tenure_months", "monthly_charges", "total_charges")
WATCHLIST_COLUMNS = (*CHURN_MEASURES, "churn_flag", "payment_method", "internet_service", "tenure_segment",
                     "customer_value_segment")


# ------------------------------------------------------------------ loading

def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales CSV files parsed into the bronze sales table, published as its new version."""
    records = csv_lines.parse_sales_records(read_landing_lines(spark, data_dir))
    return publish_table(records, published_path(spark, data_dir, "bronze/raw_sales"))


def load_subscribers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed subscriber extract files parsed into the bronze subscriber table, published as its new version."""
    records = csv_lines.parse_subscriber_records(read_landing_lines(spark, data_dir))
    return publish_table(records, published_path(spark, data_dir, "bronze/raw_subscribers"))


def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze sales table after appending landed files not loaded before; subscriber extracts get their own table."""
    lines = read_landing_lines(spark, data_dir)
    load_new_lines(lines, published_path(spark, data_dir, "bronze/new_subscribers"), SUBSCRIBER_FEED)
    return load_new_lines(lines, published_path(spark, data_dir, "bronze/new_sales"), SALES_FEED)


def load_damaged_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sales files with quoted line breaks as a bronze table; records cut off inside quotes go to a rejects table."""
    records, rejects = parse_texts(read_table(spark, data_dir, "landing_files"), SALES_FILE_PREFIX, SALES_FEED_COLUMNS)
    publish_table(rejects, published_path(spark, data_dir, "bronze/damaged_sales_rejects"))
    return publish_table(records, published_path(spark, data_dir, "bronze/damaged_sales"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_manifest(read_landing_lines(spark, data_dir))


def landing_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_checks(read_landing_lines(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five raw sales rows, as stored."""
    return profile.raw_preview(spark.read.parquet(table_path(data_dir, ORDER_LINES)))


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.bronze_row_counts(read_subscriber_snapshot(spark, data_dir),
                                       read_order_lines(spark, data_dir))


# ------------------------------------------------------------------ profiling

def null_profile_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile_subscribers(read_subscriber_snapshot(spark, data_dir))


def duplicate_subscriber_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_subscriber_ids(read_subscriber_snapshot(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(read_subscriber_snapshot(spark, data_dir))


def unparseable_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.unparseable_total_charges(read_subscriber_snapshot(spark, data_dir))


def null_profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile_sales(read_order_lines(spark, data_dir))


def date_format_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_format_sample(read_order_lines(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_ranges(read_order_lines(spark, data_dir))


# ------------------------------------------------------------------ data quality

def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated sales table, written and read back."""
    deduped = quality.dedup_order_lines(read_order_lines(spark, data_dir))
    return publish_table(deduped, published_path(spark, data_dir, "silver/order_lines_dedup"))


def quarantine_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sales lines; validated lines are written beside them."""
    routed = quality.route_sales_rows(read_order_lines(spark, data_dir), published_path(spark, data_dir, "silver/routed_sales"))
    return routed["quarantine"]


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every subscriber after merging all landed extracts."""
    return merge_subscribers(read_subscriber_snapshot(spark, data_dir), published_path(spark, data_dir, "silver/subscribers_current"))


def subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.subscriber_changes(read_subscriber_snapshot(spark, data_dir))


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber's versions across all landed extracts, merged into the published history."""
    return merge_history(read_subscriber_snapshot(spark, data_dir), published_path(spark, data_dir, "churn_mart/subscriber_history"))


def late_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_landing_lines(read_order_lines(spark, data_dir))


def geography_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.geography_key_collisions(_sales(spark, data_dir).dim_geography)


def product_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_key_collisions(_sales(spark, data_dir).dim_product)


def fact_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s, c = _sales(spark, data_dir), _churn(spark, data_dir)
    return quality.fact_fanout_report(s.clean_sales, s.fact_revenue, s.dim_geography,
                                      c.clean_subscribers, c.fact_churn_compact)


# ------------------------------------------------------------------ silver and gold tables

def _published_sales(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return publish_sales_mart(read_order_lines(spark, data_dir), published_path(spark, data_dir, "sales_mart"))


def _published_churn(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return publish_churn_mart(read_subscriber_snapshot(spark, data_dir), published_path(spark, data_dir, "churn_mart"))


def sales_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_counts(_published_sales(spark, data_dir))


def churn_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_counts(_published_churn(spark, data_dir))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files of both feeds to raw, clean and gold tables, which readers all see change at once."""
    return refresh_warehouse(read_landing_lines(spark, data_dir), published_path(spark, data_dir, "warehouse"))


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly landed rows of both feeds to their clean and gold tables; return what each table gained per landing month."""
    return update_tables(read_order_lines(spark, data_dir), read_subscriber_snapshot(spark, data_dir),
                         published_path(spark, data_dir, "updated_warehouse"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_sales(spark, data_dir).clean_sales, published_path(spark, data_dir, "sales_mart/clean_sales"))


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_churn(spark, data_dir).clean_subscribers, published_path(spark, data_dir, "churn_mart/clean_subscribers"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_churn(spark, data_dir).dim_customer, published_path(spark, data_dir, "churn_mart/dim_customer"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_sales(spark, data_dir).dim_product, published_path(spark, data_dir, "sales_mart/dim_product"))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_sales(spark, data_dir).dim_geography, published_path(spark, data_dir, "sales_mart/dim_geography"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(_sales(spark, data_dir).dim_date, published_path(spark, data_dir, "sales_mart/dim_date"))


def fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue fact, published after its three dimensions."""
    return _published_sales(spark, data_dir)["fact_revenue"]


def fact_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn fact, published after the customer dimension."""
    return _published_churn(spark, data_dir)["fact_churn"]


# ------------------------------------------------------------------ reconciliation

def silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.silver_row_counts(_churn(spark, data_dir).clean_subscribers, _sales(spark, data_dir).clean_sales)


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.churn_distribution(_churn(spark, data_dir).clean_subscribers)


def tier_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.tier_category_sales(_sales(spark, data_dir).clean_sales)


def record_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.record_flag_counts(_sales(spark, data_dir).clean_sales)


def gold_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s, c = _sales(spark, data_dir), _churn(spark, data_dir)
    return reconcile.gold_row_counts(c.dim_customer, s.dim_product, s.dim_geography, s.dim_date,
                                     s.fact_revenue, c.fact_churn_compact)


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.revenue_totals(_sales(spark, data_dir).fact_revenue)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.risk_distribution(_churn(spark, data_dir).fact_churn_compact)


# ------------------------------------------------------------------ KPIs

def raw_to_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw sales lines to the monthly revenue trend, all in memory."""
    return kpi.monthly_revenue_trend(_sales(spark, data_dir).fact_revenue)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.monthly_revenue_trend(_sales(spark, data_dir).fact_revenue)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return kpi.revenue_by_region(s.fact_revenue, s.dim_geography)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return kpi.product_profitability(s.fact_revenue, s.dim_product)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.top_customers(_sales(spark, data_dir).fact_revenue)


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.yearly_performance(_sales(spark, data_dir).fact_revenue)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridge.revenue_bridge(read_order_lines(spark, data_dir))


def product_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridge.product_profit_bridge(read_order_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.revenue_cube(read_order_lines(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revenue_forecast(read_order_lines(spark, data_dir))


def lapsing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.lapsing_accounts(read_order_lines(spark, data_dir))


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.cross_sell_offers(read_order_lines(spark, data_dir))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly landed lines into the published monthly revenue; return what each landing month changed."""
    return restate_monthly_revenue(read_order_lines(spark, data_dir), published_path(spark, data_dir, "restatement"))


def revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.revenue_ytd(_sales(spark, data_dir).fact_revenue)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.cohort_retention(_sales(spark, data_dir).fact_revenue)


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _churn(spark, data_dir, store=CHURN_MEASURES)
    return kpi.churn_by_contract(c.fact_churn_compact, c.dim_customer)


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _churn(spark, data_dir, store=WATCHLIST_COLUMNS)
    return kpi.risk_watchlist(c.fact_churn_compact, c.dim_customer)


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _churn(spark, data_dir, store=(*CHURN_MEASURES, "customer_value_segment"))
    return kpi.ltv_by_segment(c.fact_churn_compact, c.dim_customer)


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.subscriber_survival(read_subscriber_snapshot(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.customer_concentration(_sales(spark, data_dir).clean_sales)


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.discount_band_margin(_sales(spark, data_dir).clean_sales)


def kpi_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and, computed from them, the eight KPI reports as tables for dashboards.

    Returns one row per report with its number of rows and the sum of its
    main amount, to check a refresh by.
    """
    sales, churn = _published_sales(spark, data_dir), _published_churn(spark, data_dir)
    fact, churned, customers = sales["fact_revenue"], churn["fact_churn"], churn["dim_customer"]
    reports = {
        "monthly_revenue_trend": (kpi.monthly_revenue_trend(fact), "monthly_revenue"),
        "revenue_by_region": (kpi.revenue_by_region(fact, sales["dim_geography"]), "total_revenue"),
        "product_profitability": (kpi.product_profitability(fact, sales["dim_product"]), "total_revenue"),
        "top_customers": (kpi.top_customers(fact), "total_revenue"),
        "churn_by_contract": (kpi.churn_by_contract(churned, customers), "total_lost_revenue"),
        "risk_watchlist": (kpi.risk_watchlist(churned, customers), "monthly_charges"),
        "ltv_by_segment": (kpi.ltv_by_segment(churned, customers), "total_ltv"),
        "yearly_performance": (kpi.yearly_performance(fact), "annual_revenue"),
    }
    controls = []
    for name, (report, amount) in reports.items():
        table = publish_table(report, published_path(spark, data_dir, f"reports/{name}"))
        controls.append(table.agg(F.count("*").alias("row_count"), F.sum(amount).cast("decimal(38,2)").alias("control_total"))
                        .select(F.lit(name).alias("report_name"), "row_count", "control_total"))
    return reduce(DataFrame.union, controls)


# ------------------------------------------------------------------ scorecards

def scorecard_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.scorecard_executive(_sales(spark, data_dir).fact_revenue,
                                          _churn(spark, data_dir, store=CHURN_COUNTS).fact_churn_compact)


def scorecard_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _churn(spark, data_dir, store=CHURN_MEASURES)
    return scorecards.scorecard_churn(c.fact_churn_compact, c.dim_customer)


def scorecard_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return scorecards.scorecard_product(kpi.product_profitability(s.fact_revenue, s.dim_product), s.fact_revenue)


def scorecard_customer_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return scorecards.scorecard_customer_geo(s.fact_revenue, s.dim_geography)


def revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return scorecards.revenue_split(s.fact_revenue, s.dim_geography, s.dim_product)


def revenue_growth_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.revenue_growth_retention(_sales(spark, data_dir).fact_revenue)


# ------------------------------------------------------------------ approximate reports

def approx_unique_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers_monthly(_sales(spark, data_dir).fact_revenue)


def rolling_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers over the twelve months up to each month; the monthly sketches are published."""
    sketches = approx.monthly_customer_sketches(_sales(spark, data_dir).fact_revenue)
    return approx.rolling_unique_customers(publish_table(sketches, published_path(spark, data_dir, "reports/monthly_customer_sketches")))


def approx_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sales(spark, data_dir)
    return approx.approx_revenue_by_region(s.fact_revenue, s.dim_geography)


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_deal_size_quantiles(_sales(spark, data_dir).clean_sales)


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_charge_quantiles(_churn(spark, data_dir).clean_subscribers)


# ------------------------------------------------------------------ models

def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every clean subscriber row; the model becomes the current one for later scoring."""
    return ml.publish_churn_model(_churn(spark, data_dir).clean_subscribers, published_path(spark, data_dir, "models/churn")).scores


def score_new_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of newly landed subscriber records under the current model, as a published table.

    Scoring never trains.  Only where no model has been published yet is the
    model job run first.
    """
    models, place = published_path(spark, data_dir, "models/churn"), ("source_file", "source_line")
    if ml.load_churn_model(spark, models) is None:
        churn_model(spark, data_dir)
    records = csv_lines.parse_subscriber_records(read_landing_lines(spark, data_dir))
    scores = ml.score_churn(ml.load_churn_model(spark, models), clean.clean_subscribers(records, place), place)
    return publish_table(scores, published_path(spark, data_dir, "models/new_subscriber_scores"))


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on how good the churn model is: held-out AUC and log loss, rows trained on and held out."""
    metrics = ml.churn_model(_churn(spark, data_dir).clean_subscribers).metrics
    return metrics.withColumnRenamed("holdout_auc", "auc")


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.subscriber_segments(_churn(spark, data_dir).clean_subscribers)


# ------------------------------------------------------------------ streaming

def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table through the running monthly aggregate; return the last published table."""
    run = published_path(spark, data_dir, "streams/monthly_revenue")
    query = monthly_revenue.start_monthly_revenue(
        stream_table(spark, data_dir, ORDER_LINES), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return read_published(spark, f"{run}/table")


def streaming_high_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table through the high-loss alert rule; return the alert table."""
    run = published_path(spark, data_dir, "streams/high_loss_alerts")
    query = high_loss_alerts.start_high_loss_alerts(
        stream_table(spark, data_dir, ORDER_LINES), f"{run}/alerts", f"{run}/checkpoint")
    query.awaitTermination()
    return high_loss_alerts.read_alerts(spark, f"{run}/alerts")
