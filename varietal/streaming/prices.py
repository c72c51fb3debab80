"""Streaming job that computes daily returns from price downloads."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from varietal.operators.batches import deduplicate_within_batches
from varietal.plans.markets import prices
from varietal.plans.markets.prices import PRICE_KEY, DEFAULT_DATE_RANGE, Period
from varietal.sources.keyed_table import KeyedTable
from varietal.streaming.job import StreamJob, upsert_updates

_RETURN_SCHEMA = (
    "symbol string, trade_date date, close_price double, daily_return double"
)
# One entry of a stored series. Deduplication sorts by these fields and keeps each day's last close.
_CLOSE_DTYPE = np.dtype([("day", "<i4"), ("fetched", "<i8"), ("close_price", "<f8")])


class DailyReturnStream(StreamJob):
    """Maintains daily returns, handling out-of-order and restated closing prices.

    The state store holds each symbol's price series, with at most one close per day in the period.
    A micro-batch looks up only the symbols it contains and upserts only the affected days: each day
    with a new close and the next day in the series.
    """

    table = "index_prices"

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = DEFAULT_DATE_RANGE
    ) -> None:
        super().__init__(spark, folder)
        self._returns = KeyedTable(
            spark, f"{folder}/returns", _RETURN_SCHEMA, PRICE_KEY
        )
        self._period = period

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        closes = prices.filter_valid_closes(arrivals, self._period).select(
            "symbol",
            unix_date("trade_date").alias("day"),
            unix_micros("fetched_at").alias("fetched"),
            "close_price",
        )
        updates = (
            deduplicate_within_batches(closes)
            .groupBy("symbol")
            .applyInPandasWithState(
                _update_price_series,
                outputStructType="symbol string, day int, close_price double, daily_return double",
                stateStructType="series binary",
                outputMode="update",
                timeoutConf="NoTimeout",
            )
            .withColumn("trade_date", date_from_unix_date("day"))
        )
        return upsert_updates(updates.drop("day"), self._returns)

    def result(self) -> DataFrame:
        return self._returns.read()


def _update_price_series(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new closes into a symbol's series and emit the days whose close or return changed."""
    series = previous_series = np.frombuffer(
        state.get[0] if state.exists else b"", _CLOSE_DTYPE
    )
    for pdf in arrivals:
        new_closes = np.asarray(
            pdf[list(_CLOSE_DTYPE.names)].to_records(index=False), _CLOSE_DTYPE
        )
        merged = np.concatenate([series, new_closes])
        merged = merged[
            np.lexsort([merged[name] for name in reversed(_CLOSE_DTYPE.names)])
        ]
        series = merged[np.append(np.diff(merged["day"]) > 0, True)]
    state.update((series.tobytes(),))
    changed_rows = (
        (*key, *row) for row in _returns(series) - _returns(previous_series)
    )
    yield pd.DataFrame(
        changed_rows, columns=["symbol", "day", "close_price", "daily_return"]
    )


def _returns(series: np.ndarray) -> set[tuple[int, float, float]]:
    closes = series["close_price"]
    with np.errstate(over="ignore"):
        returns = 100 * (closes / np.concatenate([closes[:1], closes[:-1]]) - 1)
    return set(
        zip(series["day"].tolist(), closes.tolist(), returns.tolist(), strict=True)
    )
