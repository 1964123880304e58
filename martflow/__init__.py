"""martflow: an online-shop analytics warehouse on Spark.

App-log lines and daily shop-database extracts become a dimensional model,
daily summaries, to-date topic tables and one-day reports, using only the
DataFrame API and Structured Streaming.
"""

__version__ = "0.1.0"
