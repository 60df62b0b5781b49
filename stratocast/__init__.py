"""stratocast: a Spark-native pipeline for weather observations and self-scoring forecasts.

The package turns landed provider payloads into an append-only observation log,
reduces the log to one reading per location and day, derives seasonal, lag and
rolling features, fits a random forest per location to forecast the next day's
temperature, scores earlier forecasts as readings arrive, and builds trend
tables whose resolution adapts to the date span.

Every step is a ``DataFrame -> DataFrame`` function, so steps chain with
``DataFrame.transform`` and Catalyst sees the whole plan.
"""

from stratocast import schemas

__all__ = ["schemas"]
