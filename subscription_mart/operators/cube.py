"""Revenue cube: every subtotal behind the filters of a dashboard."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.operators.clean import clean_sales
from subscription_mart.operators.records import fingerprint
from subscription_mart.schemas import SALES_FEED_COLUMNS

DIMENSIONS = ("order_year", "region", "product_category", "segment", "industry")
SUBSETS = tuple(chosen for size in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, size))
# Ten orders of the five dimensions; each subset holds the leading dimensions of at least one of them.
SORT_ORDERS = tuple(tuple(DIMENSIONS[(start + step) % 5] for step in steps)
                    for steps in ((0, 1, 2, 3, 4), (0, 2, 3, 1, 4)) for start in range(5))


def revenue_cube(raw_sales: DataFrame) -> DataFrame:
    """Lines, orders, customers, revenue and profit for every combination of values of every subset of ``DIMENSIONS``.

    ``grouped_by`` names the subset; the other dimensions are NULL.  NULL also
    is a value of its own within a subset.  Orders and customers are exact
    distinct counts.  Copies and resends of a line count once.

    Everything is first counted per cell, the finest combination, so that
    subtotals are formed from as many rows as there are cells.  An order or
    customer that lies in several cells must count once in a subtotal of them,
    so each cell has one count per subset (see ``first_cells``).
    """
    lines = (clean_sales(raw_sales.withColumn("record", fingerprint(SALES_FEED_COLUMNS)), carry=("record",))
             .select("record", *DIMENSIONS, "order_id", "customer_id", "sales_amount", "profit_amount").distinct())
    none = F.lit(None).cast("decimal(38,2)")
    sums = lines.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales_amount").cast("decimal(38,2)").alias("revenue"),
        F.sum("profit_amount").cast("decimal(38,2)").alias("profit"))
    counted = (sums.select(*DIMENSIONS, F.lit("line").alias("kind"), F.array_repeat("n", len(SUBSETS)).alias("counts"), "revenue", "profit")
               .union(first_cells(lines).select(*DIMENSIONS, "kind", "counts", none, none)))
    subtotals = counted.select("kind", "revenue", "profit", F.inline(F.array(*[
        F.struct(F.lit(",".join(chosen)).alias("grouped_by"), F.col("counts")[i].alias("n"),
                 *[(F.col(d) if d in chosen else F.lit(None)).alias(d) for d in DIMENSIONS])
        for i, chosen in enumerate(SUBSETS)])))

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return subtotals.groupBy("grouped_by", *DIMENSIONS).agg(
        total("line").alias("line_count"), total("order").alias("total_orders"), total("customer").alias("unique_customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(38,2)").alias("total_profit"))


def first_cells(lines: DataFrame) -> DataFrame:
    """Per cell and kind ('order', 'customer'): for each of ``SUBSETS``, how many ids count here.

    An id counts in the first of its cells that agree on the subset, so the
    counts of a subtotal's cells add up to its distinct ids.  Cells that agree
    on a subset are neighbours once an id's cells are sorted by it, and one
    sort serves every subset that leads its order.
    """
    ids = lines.select(*DIMENSIONS, F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("order", "customer")])))
    # Sorting compares numbers faster than texts, so ids are told apart by a hash first.
    cells = ids.where(F.col("id").isNotNull()).distinct().withColumn("hash", F.xxhash64("kind", "id"))
    first = {}
    for i, order in enumerate(SORT_ORDERS):
        by_order = Window.partitionBy("hash", "kind", "id").orderBy(*order)
        # Leading dimensions in which a cell agrees with the one before it; -1 for an id's first cell.
        agreeing = reduce(lambda deeper, k: F.when(~F.col(order[k]).eqNullSafe(F.lag(order[k]).over(by_order)), k).otherwise(deeper),
                          reversed(range(len(order))), F.lit(len(order)))
        cells = cells.withColumn(f"agreeing_{i}", F.when(F.row_number().over(by_order) == 1, -1).otherwise(agreeing))
        for size in range(len(order) + 1):
            first.setdefault(frozenset(order[:size]), F.col(f"agreeing_{i}") < size)
    return cells.groupBy(*DIMENSIONS, "kind").agg(F.array(*[F.count_if(first[frozenset(s)]) for s in SUBSETS]).alias("counts"))
