"""The sales and subscriber marts, built in memory or published.

``SalesMart`` and ``ChurnMart`` hold the silver and gold tables derived from
one raw table.  Tables are lazy DataFrames; lookups that later joins
broadcast are materialised once per mart and shared by every report built
from it.

``refresh_sales_mart`` and ``refresh_churn_mart`` publish each table (as a
new version, see ``sources.sinks``) in dependency order: clean, then
dimensions, then the fact.  Every later table is built from the published
one, so each stage is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.operators import clean, model
from subscription_mart.operators.lookups import stored_lookup
from subscription_mart.operators.reconcile import row_counts
from subscription_mart.sources.sinks import publish_table, read_published


@dataclass
class SalesMart:
    """Silver and gold sales tables derived from the raw sales lines."""

    raw: DataFrame

    @cached_property
    def clean_sales(self) -> DataFrame:
        return clean.clean_sales(self.raw)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(self.clean_sales)

    @cached_property
    def dim_geography(self) -> DataFrame:
        """Stored once (and marked for broadcast when small): the fact and reports join it."""
        return stored_lookup(model.dim_geography(self.clean_sales))

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.clean_sales)

    @cached_property
    def fact_revenue(self) -> DataFrame:
        return model.fact_revenue(self.clean_sales, self.dim_geography)


@dataclass
class ChurnMart:
    """Silver and gold subscriber tables derived from the raw subscriber records.

    With ``store``, these columns of the clean rows are written once, so that
    a report which needs them several times reads the raw records only once.
    All other columns are NULL then.
    """

    raw: DataFrame
    store: tuple[str, ...] = ()

    @cached_property
    def clean_subscribers(self) -> DataFrame:
        rows = clean.clean_subscribers(self.raw)
        if not self.store:
            return rows
        narrow = stored_lookup(rows.select(*self.store))
        return narrow.select(*[F.col(c.name) if c.name in self.store else F.lit(None).cast(c.dataType).alias(c.name)
                               for c in rows.schema])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(self.clean_subscribers)

    @cached_property
    def fact_churn_compact(self) -> DataFrame:
        """The churn fact at clean-row grain with its ``fanout``; reports read this."""
        return model.churn_fact_compact(self.clean_subscribers, self.dim_customer)

    @cached_property
    def fact_churn(self) -> DataFrame:
        return model.fact_churn(self.clean_subscribers, self.dim_customer)


def publish_sales_mart(raw_sales: DataFrame, target: str) -> dict[str, DataFrame]:
    """Rebuild and publish clean_sales, the three sales dimensions and fact_revenue.

    Each table is published as a new version under ``target/<table>`` (see
    ``sources.sinks``), which replaces the earlier one for readers.  The
    dimensions are built from the published clean table and the fact after
    them.  Returns the published tables, read back from storage.
    """
    published: dict[str, DataFrame] = {}
    published["clean_sales"] = publish_table(clean.clean_sales(raw_sales), f"{target}/clean_sales")
    silver = published["clean_sales"]
    published["dim_product"] = publish_table(model.dim_product(silver), f"{target}/dim_product")
    published["dim_geography"] = publish_table(model.dim_geography(silver), f"{target}/dim_geography")
    published["dim_date"] = publish_table(model.dim_date(silver), f"{target}/dim_date")
    published["fact_revenue"] = publish_table(
        model.fact_revenue(silver, published["dim_geography"]), f"{target}/fact_revenue")
    return published


def publish_churn_mart(raw_subscribers: DataFrame, target: str) -> dict[str, DataFrame]:
    """Rebuild and publish clean_subscribers, dim_customer and fact_churn (after the dimension)."""
    silver = publish_table(clean.clean_subscribers(raw_subscribers), f"{target}/clean_subscribers")
    customers = publish_table(model.dim_customer(silver), f"{target}/dim_customer")
    fact = publish_table(model.fact_churn(silver, customers), f"{target}/fact_churn")
    return {"clean_subscribers": silver, "dim_customer": customers, "fact_churn": fact}


SALES_TABLES = ("clean_sales", "dim_product", "dim_geography", "dim_date", "fact_revenue")
CHURN_TABLES = ("clean_subscribers", "dim_customer", "fact_churn")


def read_sales_mart(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The published sales tables under ``target``; every sales report accepts them in place of fresh ones."""
    return {name: read_published(spark, f"{target}/{name}") for name in SALES_TABLES}


def read_churn_mart(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The published subscriber tables under ``target``."""
    return {name: read_published(spark, f"{target}/{name}") for name in CHURN_TABLES}


def published_counts(published: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of published tables, in publishing order."""
    return row_counts(published)


def refresh_sales_mart(raw_sales: DataFrame, target: str) -> DataFrame:
    """Publish the sales mart under ``target`` and return its row counts."""
    return published_counts(publish_sales_mart(raw_sales, target))


def refresh_churn_mart(raw_subscribers: DataFrame, target: str) -> DataFrame:
    """Publish the subscriber mart under ``target`` and return its row counts."""
    return published_counts(publish_churn_mart(raw_subscribers, target))
