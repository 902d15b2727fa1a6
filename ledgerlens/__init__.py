"""Spark-native analytics for personal transaction ledgers.

The package turns a raw export of income and expense records into a cleaned
ledger, daily and monthly features, behaviour patterns, signals, anomaly flags,
personas, forecasts and one structured report per user and month.  Every step
is a DataFrame-in, DataFrame-out function that runs over all users at once.
"""

__all__ = ["config"]
