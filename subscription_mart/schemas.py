"""Column layouts of the two landed feeds.

Both feeds arrive as text: every column is a nullable string so that a load
never fails on a type.  The order is the position of the field in a CSV
record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sales feed: the 19 fields of one order line, in file order.
SALES_FEED_COLUMNS = [
    "row_id", "order_id", "order_date", "date_key", "contact_name",
    "country", "city", "region", "subregion",
    "customer", "customer_id", "industry", "segment",
    "product", "license",
    "sales", "quantity", "discount", "profit",
]

# Subscriber feed: the 21 fields of one subscriber record, in file order.
SUBSCRIBER_FEED_COLUMNS = [
    "customerid", "gender", "seniorcitizen", "partner", "dependents",
    "tenuremonths", "phoneservice", "multiplelines", "internetservice",
    "onlinesecurity", "onlinebackup", "deviceprotection", "techsupport",
    "streamingtv", "streamingmovies",
    "contract", "paperlessbilling", "paymentmethod",
    "monthlycharges", "totalcharges", "churn",
]

# Landed file names start with these prefixes.
SALES_FILE_PREFIX = "sales_feed_"
SUBSCRIBER_FILE_PREFIX = "subscriber_extract_"


def text_schema(columns: list[str]) -> T.StructType:
    """An all-string, all-nullable schema with the given columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])

