"""ticklake: market-tick analytics on Spark DataFrames.

Quote snapshots from minute bars, idempotent tick ingestion into a
month-partitioned table, rolling marts (moving averages, volume spikes,
top movers), data-quality checks and chart-ready serving queries.
"""

__version__ = "0.1.0"
