"""Monthly revenue forecast per product and subregion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.functions.keys import product_key
from subscription_mart.operators.clean import clean_sales
from subscription_mart.operators.lookups import stored_lookup
from subscription_mart.operators.records import distinct_sales

# Months of revenue that a trend needs; with fewer, revenue is expected to stay where it is.
TREND_MONTHS = 24

RESULT = ("product_key string, subregion string, month date, forecast_revenue double, "
          "actual_revenue decimal(38,2), is_backtest boolean")


def _growth(monthly: DataFrame, end: int) -> Column:
    """Expected revenue of all series in month ``t`` over their mean in the year up to month ``end``."""
    months = monthly.where(F.col("t") <= end).groupBy("t").agg(F.sum("revenue").cast("double").alias("revenue"))
    n, slope, start, level = months.agg(
        F.count(F.lit(1)), F.regr_slope("revenue", F.col("t") - end), F.regr_intercept("revenue", F.col("t") - end),
        F.sum(F.when(F.col("t") > end - 12, F.col("revenue"))) / 12).first()
    if n < TREND_MONTHS or not level or level < 0:
        return F.lit(1.0)
    return F.greatest(F.lit(0.0), (start + slope * (F.col("t") - end)) / level)


def revenue_forecast(raw_sales: DataFrame) -> DataFrame:
    """Revenue per product, subregion and month: twelve months ahead, and a backtest over the last twelve.

    A series is expected to earn its monthly mean of the last year, moved
    along the straight trend of all revenue.  Single series are too noisy for
    trends of their own.  The backtest learns only from months before it.
    Copies and resends of a line count once; lines without a date are ignored.

    Months are counted from year 0 as ``t``.  Lines collapse to one row per
    series and month, which is written once; what follows reads that table.
    """
    lines = clean_sales(distinct_sales(raw_sales)).where("order_date IS NOT NULL")
    monthly = stored_lookup(
        lines.groupBy(product_key(F.col("product_name")).alias("product_key"), "subregion",
                      (F.col("order_year") * 12 + F.col("order_month") - 1).alias("t"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    latest = monthly.agg(F.max("t")).first()[0]
    if latest is None:
        return raw_sales.sparkSession.createDataFrame([], RESULT)

    def mean_until(end: int) -> Column:
        in_year = F.col("t").between(end - 11, end)
        return F.coalesce(F.sum(F.when(in_year, F.col("revenue"))).cast("double") / 12, F.lit(0.0))

    known = F.when(F.col("t") > latest - 12, F.struct("t", "revenue"))
    series = monthly.groupBy("product_key", "subregion").agg(
        mean_until(latest - 12).alias("level_before"), mean_until(latest).alias("level"),
        F.map_from_entries(F.collect_list(known)).alias("actual"))
    months = series.withColumn("t", F.explode(F.sequence(F.lit(latest - 11), F.lit(latest + 12))))
    backtest = F.col("t") <= latest
    forecast = (F.when(backtest, F.col("level_before") * _growth(monthly, latest - 12))
                .otherwise(F.col("level") * _growth(monthly, latest)))
    actual = F.when(backtest, F.coalesce(F.col("actual")[F.col("t")], F.lit(0).cast("decimal(38,2)")))
    month = F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1, F.lit(1))
    return months.select("product_key", "subregion", month.alias("month"),
                         forecast.alias("forecast_revenue"), actual.alias("actual_revenue"), backtest.alias("is_backtest"))
