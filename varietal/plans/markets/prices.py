"""Deduplicate overlapping price downloads into one daily series per index.

Downloads are reduced to one row per symbol and date in the period before any grouping by symbol.
Each series is therefore bounded by the number of days, however often the index was fetched.
"""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, struct

from varietal.operators.series import percent_return
from varietal.sources.keyed_table import KeyedTable
from varietal.sources.tables import SCHEMAS

PRICE_KEY = ("symbol", "trade_date")
# Keep the most recently fetched close for each key, breaking ties by highest price.
PRECEDENCE_COLUMNS = ("fetched_at", "close_price")


class Period(NamedTuple):
    """The inclusive date range to analyse."""

    first_day: date = date(1995, 1, 1)
    last_day: date = date(2023, 11, 14)


DEFAULT_DATE_RANGE = Period()


def trade_date_window(descending: bool = False) -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date, ascending by default."""
    return Window.partitionBy("symbol").orderBy(
        (desc if descending else asc)("trade_date")
    )


def filter_valid_closes(
    downloads: DataFrame, period: Period = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the rows within the period that have a finite, positive close price."""
    close = col("close_price")
    in_period_df = downloads.filter(col("trade_date").between(*period))
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return in_period_df.filter((close > 0) & (close < math.inf))


def get_daily_closes(
    downloads: DataFrame, period: Period = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the latest valid close per symbol and date, ignoring invalid restatements."""
    valid_df = filter_valid_closes(downloads, period)
    latest_df = valid_df.groupBy(*PRICE_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest_df.select(*PRICE_KEY, "latest.close_price", "latest.fetched_at")


def daily_returns(closes: DataFrame, descending: bool = False) -> DataFrame:
    """Compute the percent change from a symbol's previous close, across any gap; 0 on its first day.

    With ``descending``, the order is reversed and each close is compared with the next day's.
    """
    pct_change = percent_return("close_price", trade_date_window(descending))
    return closes.select(*PRICE_KEY, "close_price", pct_change.alias("daily_return"))


class PriceTable:
    """A persistent table of daily closes into which downloads can be upserted in any order."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_DATE_RANGE
    ) -> None:
        self._closes = KeyedTable(
            spark, path, SCHEMAS["index_prices"], PRICE_KEY, PRECEDENCE_COLUMNS
        )
        self._period = period

    def merge(self, download: DataFrame) -> None:
        """Upsert a download, with the same result as including it in the initial load."""
        self._closes.upsert(get_daily_closes(download, self._period))

    def series(self) -> DataFrame:
        """Return each symbol's closes with a 1-based trading day number."""
        day_no = row_number().over(trade_date_window())
        return self._closes.read().select(
            *PRICE_KEY, day_no.alias("day_no"), "close_price"
        )
