"""pricegrid: day-ahead forecasting of regular quarter-hour series on Spark.

The package turns day-per-row sheets and a measured-actuals feed into aligned
per-series panels, checks their quality, builds calendar, supply-and-demand,
lag and wavelet features, trains and backtests boosted-tree and seasonal
models, and monitors forecast error and drift. Every step is a DataFrame
transform keyed by ``series_id`` so that many series are processed at once.
"""

__version__ = "0.1.0"
