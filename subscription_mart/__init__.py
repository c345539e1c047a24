"""Revenue and churn analytics on Spark.

The package loads raw B2B sales lines and subscriber extracts, profiles and
cleans them, models them as two star schemas (sales and subscribers) and
answers the business questions a revenue and retention dashboard asks:
monthly and yearly revenue, regional and product profitability, top
customers, churn by contract, lifetime value and retention risk.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans the shuffles.

Layout:

* ``functions``  - column expressions shared by all jobs (parsing, keys,
  calendar parts, exact rounding).
* ``sources``    - readers for the landed tables and CSV text, and table sinks.
* ``operators``  - profiling, cleaning, dimensions and facts, reconciliation,
  KPIs, scorecards, approximate reports and models.
* ``plans``      - end-to-end jobs: mart refreshes, incremental loads and one
  entry point per report taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over arriving sales lines.
"""

__version__ = "0.1.0"
