"""Streaming job that computes learning curves from prediction logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from varietal.operators.batches import deduplicate_within_batches
from varietal.plans.predictions import curves
from varietal.plans.predictions.curves import CURVE_KEY, CURVE_SCHEMA
from varietal.sources.keyed_table import KeyedTable
from varietal.streaming.job import StreamJob, upsert_updates


class LearningCurveStream(StreamJob):
    """Maintains accuracy and loss per run, epoch and split.

    The state store retains every prediction key, so predictions are deduplicated across all
    micro-batches.
    """

    table = "prediction_log"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._curves = KeyedTable(spark, f"{folder}/curves", CURVE_SCHEMA, CURVE_KEY)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        # Streaming dropDuplicates has no map-side combine, so deduplicate locally first to avoid
        # shuffling every copy of a heavily duplicated row to a single task.
        deduplicated = deduplicate_within_batches(curves.score_predictions(arrivals))
        return upsert_updates(
            curves.compute_accuracy_curve(curves.deduplicate_predictions(deduplicated)),
            self._curves,
        )

    def result(self) -> DataFrame:
        return self._curves.read()
