"""Builders of small raw tables for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from subscription_mart.schemas import SALES_FEED_COLUMNS, SUBSCRIBER_FEED_COLUMNS

LANDED = dt.datetime(2024, 1, 2, 3, 4, 5)
SALES_SCHEMA = ", ".join(f"{c} string" for c in SALES_FEED_COLUMNS) + ", source_file string, landed_at timestamp"
SUBSCRIBER_SCHEMA = (", ".join(f"{c} string" for c in SUBSCRIBER_FEED_COLUMNS)
                     + ", source_file string, landed_at timestamp")


def sales_row(**values) -> tuple:
    base = {
        "row_id": "1", "order_id": "AMER-2020-1", "order_date": "1/4/2020", "date_key": "20200104",
        "contact_name": "Ada Example", "country": "Mexico", "city": "Monterrey", "region": "AMER",
        "subregion": "LATAM", "customer": "Acme", "customer_id": "5001", "industry": "Energy",
        "segment": "Mid-Market", "product": "Gold Notes", "license": "LIC0000001", "sales": "100",
        "quantity": "1", "discount": "0", "profit": "10", "source_file": "sales_feed_test.csv",
        "landed_at": LANDED,
    }
    base.update(values)
    return tuple(base[c] for c in [*SALES_FEED_COLUMNS, "source_file", "landed_at"])


def subscriber_row(**values) -> tuple:
    base = {
        "customerid": "0001-AAAAA", "gender": "Female", "seniorcitizen": "0", "partner": "Yes",
        "dependents": "No", "tenuremonths": "12", "phoneservice": "Yes", "multiplelines": "No",
        "internetservice": "DSL", "onlinesecurity": "No", "onlinebackup": "No", "deviceprotection": "No",
        "techsupport": "No", "streamingtv": "No", "streamingmovies": "No", "contract": "Month-to-month",
        "paperlessbilling": "Yes", "paymentmethod": "Mailed check", "monthlycharges": "50",
        "totalcharges": "600", "churn": "No", "source_file": "subscriber_extract_test.csv",
        "landed_at": LANDED,
    }
    base.update(values)
    return tuple(base[c] for c in [*SUBSCRIBER_FEED_COLUMNS, "source_file", "landed_at"])


def sales_frame(spark, rows: list[dict]):
    return spark.createDataFrame([sales_row(**r) for r in rows], SALES_SCHEMA)


def subscriber_frame(spark, rows: list[dict]):
    return spark.createDataFrame([subscriber_row(**r) for r in rows], SUBSCRIBER_SCHEMA)
