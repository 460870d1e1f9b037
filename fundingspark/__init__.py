"""Perpetual-futures funding-rate analytics on Spark.

The package turns landed venue payloads into one canonical funding time
series, stores it as day-partitioned Parquet, and answers the analyses a
funding desk runs over it: latest observations, persistent anomalies,
cross-venue spreads, breakeven rankings, alerts, feed health and research
studies.  Every operator is a function from DataFrames to a DataFrame built
with the DataFrame API, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["schema", "session"]
