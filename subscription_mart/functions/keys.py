"""Surrogate keys derived from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(c: Column) -> Column:
    """Each space replaced by '_' and then upper-cased; NULL stays NULL."""
    return F.upper(F.replace(c, F.lit(" "), F.lit("_")))


def product_key(name: Column) -> Column:
    """'PROD-' followed by the slug of the product name."""
    return F.concat(F.lit("PROD-"), slug(name))


def geography_key(country: Column, city: Column) -> Column:
    """'GEO-' + slug(country) + '-' + slug(city); NULL if either is NULL."""
    return F.concat(F.lit("GEO-"), slug(country), F.lit("-"), slug(city))


def customer_key(customer_id: Column) -> Column:
    """'CUST-' followed by the subscriber id."""
    return F.concat(F.lit("CUST-"), customer_id)
