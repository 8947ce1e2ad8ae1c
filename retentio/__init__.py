"""Customer analytics and churn retention on Spark.

The package turns order-level e-commerce extracts into staged tables,
recency-frequency-monetary (RFM) scores, point-in-time churn features and
labels, rolling customer value, BI marts, a churn model and a ranking of
retention offers. Every operator is a function from DataFrames to a
DataFrame so that Catalyst plans the whole chain and nothing customer-sized
passes through the driver.

Layout:

- ``sources``: table readers, typed CSV scans, column-type profiling, folder
  ingest, mart refresh and CSV exports.
- ``functions``: reusable column expressions (on-time flag, heavy-or-bulky
  rule, exact rounded ratios, score formulas).
- ``operators``: the table operators (staging, RFM, features, BI marts,
  data-quality checks, model, offers, approximate aggregates, incremental
  RFM) and the distributed exact-ranking helper they share.
- ``plans``: runnable jobs that read a folder of tables and return one
  result, writing marts where the job stores them.
- ``streaming``: Structured Streaming versions of the daily and rolling
  marts.
"""

__version__ = "0.1.0"
