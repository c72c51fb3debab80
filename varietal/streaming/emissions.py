"""Streaming jobs for events from the emission record service."""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from varietal.plans.emissions import estimates, records, totals
from varietal.sources.keyed_table import KeyedTable
from varietal.streaming.job import StreamJob, upsert_updates

_REJECT_SCHEMA = "event_id bigint, customer_name string, status string"
_CHANGELOG_COLUMNS = pd.Index(["record", "sign"])


class RecordStream(StreamJob):
    """Maintains the latest record for each customer and a table of rejected store events."""

    table = "emission_events"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._records = records.RecordTable(spark, f"{folder}/records")
        self._rejects = KeyedTable(
            spark, f"{folder}/rejects", _REJECT_SCHEMA, ["event_id"]
        )

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        return arrivals.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._records.records()

    def rejects(self) -> DataFrame:
        """Return one row per rejected store event, with the rejection reason in ``status``."""
        return self._rejects.read()

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        responses = estimates.ingest_responses(events).persist()
        try:
            rejected = responses.where(col("status") != estimates.STATUS_OK)
            self._rejects.upsert(
                rejected.select("event_id", "customer_name", "status"), batch_id
            )
            self._records.merge(records.changes(events, responses), batch_id)
        finally:
            responses.unpersist()


class CarbonTotalStream(StreamJob):
    """Maintains carbon totals per make and model as records are replaced and deleted.

    The state store holds each customer's latest change. A micro-batch looks up only the customers
    it contains, retracts their previous records from the totals and adds their new ones.
    Only the record fields needed for the totals are parsed, shuffled and stored.
    """

    table = "emission_events"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = totals.TOTALS_KEY
        self._totals = KeyedTable(spark, f"{folder}/totals", totals.TOTALS_SCHEMA, key)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        unused_fields = [
            name
            for name in estimates.RECORD_FIELDS
            if name not in totals.REQUIRED_FIELDS
        ]
        pruned_record = col("record").dropFields(*unused_fields)
        changes = records.changes(arrivals).withColumn("record", pruned_record)
        serialized = changes.withColumn("record", to_json("record"))
        changelog = (
            serialized.mapInArrow(_keep_latest_per_batch, serialized.schema)
            # Pack each change into one column, as Spark converts every column to pandas per group.
            .select(
                *records.CUSTOMER_KEY,
                to_json(struct("event_id", "record")).alias("change"),
            )
            .groupBy(*records.CUSTOMER_KEY)
            .applyInPandasWithState(
                _update_record_state,
                outputStructType="record string, sign int",
                stateStructType="event_id bigint, record string",
                outputMode="update",
                timeoutConf="NoTimeout",
            )
            .where(col("record").isNotNull())
            .withColumn(
                "record", from_json("record", changes.schema["record"].dataType)
            )
        )
        return upsert_updates(
            changelog.select("record.*", "sign"), self._totals, self._new_totals
        )

    def result(self) -> DataFrame:
        return totals.with_shares(self._totals.read())

    def _new_totals(self, changelog: DataFrame, batch_id: int) -> DataFrame:
        previous = self._totals.read(batch_id - 1).where(col("record_count") > 0)
        return totals.aggregate_totals(
            previous.unionByName(totals.compute_contributions(changelog, col("sign")))
        )


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each customer's latest change per Arrow batch to limit skew from hot keys.

    Stateful functions have no map-side combine, so this has to run before the shuffle.
    """
    for batch in batches:
        sorted_batch = batch.sort_by("event_id")
        customer_names = sorted_batch["customer_name"].to_pandas()
        yield sorted_batch.filter(pa.array(~customer_names.duplicated(keep="last")))


def _update_record_state(
    _: tuple, changes: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a customer's latest change, emitting the old record (sign -1) and the new one (+1).

    Either record may be null. This runs once per customer, where pandas column lookups and type
    inference would dominate the runtime, so rows are read and built as plain NumPy arrays.
    """
    parsed_changes = (
        json.loads(change) for pdf in changes for _, change in pdf.to_numpy()
    )
    latest_change = max(parsed_changes, key=lambda change: change["event_id"])
    event_id = latest_change["event_id"]
    record = latest_change.get("record")
    stored_event_id, stored_record = state.getOption or (None, None)
    if stored_event_id is None or event_id > stored_event_id:
        state.update((event_id, record))
        changelog = np.array([(stored_record, -1), (record, 1)], dtype=object)
        yield pd.DataFrame(changelog, columns=_CHANGELOG_COLUMNS, dtype=object)
