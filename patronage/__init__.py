"""patronage: customer analytics on Spark.

Plain functions from DataFrames to DataFrames that turn retail invoices,
streaming-service memberships, engagement logs, product reviews and business
account surveys into customer features, lifetime-value and churn estimates,
survival curves, sentiment and aspect insights, NPS and account-health trends,
and drift monitors.

Layout:
    sources    reading the raw tables with declared schemas; table sinks
    functions  column-level helpers (dates, text, special functions, ranking)
    operators  the analytic operators, grouped by subject
    plans      whole jobs that read a data folder and return a result
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
