"""Maintain each customer's current record from a change log of upserts and deletes.

A change is a row with ``customer_name``, ``event_id`` and a ``record``, which is null for a
delete (a tombstone). The change with the highest ``event_id`` determines a customer's state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, try_add, when

from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.ordering import with_forward_fill
from varietal.operators.ranking import get_latest_per_key
from varietal.plans.emissions import estimates
from varietal.plans.emissions.estimates import STATUS_OK, RECORD_FIELDS
from varietal.sources.folders import materialize
from varietal.sources.keyed_table import KeyedTable

CUSTOMER_KEY = ("customer_name",)
ORDER_COLUMNS = ("event_id",)

_RECORD_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in RECORD_FIELDS.items()
)
_CHANGE_SCHEMA = (
    f"customer_name string, event_id bigint, record struct<{_RECORD_SCHEMA}>"
)


def to_upserts(outcomes_df: DataFrame) -> DataFrame:
    """Convert accepted estimates to change rows."""
    accepted_df = outcomes_df.filter(col("status") == STATUS_OK)
    return accepted_df.select(
        *CUSTOMER_KEY, *ORDER_COLUMNS, struct(*RECORD_FIELDS).alias("record")
    )


def changes(events_df: DataFrame, responses_df: DataFrame | None = None) -> DataFrame:
    """Union accepted upserts and deletes, keeping duplicates. Pass ``responses_df`` to skip parsing."""
    upserts_df = to_upserts(
        estimates.parse_responses(events_df) if responses_df is None else responses_df
    )
    return upserts_df.unionByName(
        _filter_events_by_op(events_df, "delete"), allowMissingColumns=True
    )


def select_live_records(latest_changes_df: DataFrame) -> DataFrame:
    """Drop tombstones from the latest changes and flatten the record fields into columns."""
    return latest_changes_df.filter(col("record").isNotNull()).select(
        *CUSTOMER_KEY, *ORDER_COLUMNS, "record.*"
    )


class RecordTable:
    """Latest record per customer. Tombstones are kept so a late, older upsert can't undo a delete."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.decided = KeyedTable(
            spark, table_dir, _CHANGE_SCHEMA, CUSTOMER_KEY, ORDER_COLUMNS
        )

    def merge(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Apply a batch of changes. Merges are idempotent and independent of batch order."""
        self.decided.upsert(
            get_latest_per_key(batch_df, CUSTOMER_KEY, ORDER_COLUMNS), version
        )

    def submit(
        self, events_df: DataFrame, catalog_df: DataFrame, report_dir: str
    ) -> None:
        """Estimate emissions for submitted forms, write all outcomes, and upsert the accepted ones."""
        outcomes_df = estimates.estimate_emissions(
            estimates.resolve_requests(events_df, catalog_df)
        )
        self.merge(to_upserts(estimates.write_outcomes(outcomes_df, report_dir)))

    def records(self) -> DataFrame:
        """Return the current record for each customer, excluding tombstones."""
        return select_live_records(self.decided.read())

    def fetch(self, names_df: DataFrame) -> DataFrame:
        """Answer each row's ``customer_name`` with the current record, or as not found."""
        current_df = self.decided.read(
            matching=names_df.select(*CUSTOMER_KEY).distinct()
        )
        lookup_df = current_df.select(
            *CUSTOMER_KEY, struct(*ORDER_COLUMNS, "record").alias("last_change")
        )
        joined_df = names_df.join(
            prepare_skew_join_lookup(lookup_df), list(CUSTOMER_KEY), "left"
        )
        return joined_df.select(*names_df.columns, *_response_columns())

    def delete(self, names_df: DataFrame) -> DataFrame:
        """Remove each row's ``customer_name``, and answer whether it had a record.

        The deletion ranks just after that record, so delivering its store again doesn't undo it.
        """
        responses_df = materialize(
            self.fetch(names_df).drop(*RECORD_FIELDS), "deletions"
        )
        tombstone_id = coalesce(try_add("stored_event_id", lit(1)), "stored_event_id")
        null_record = lit(None).cast(f"struct<{_RECORD_SCHEMA}>").alias("record")
        self.merge(
            responses_df.filter("found").select(
                *CUSTOMER_KEY, tombstone_id.alias(*ORDER_COLUMNS), null_record
            )
        )
        return responses_df.drop("stored_event_id")

    def delete_and_fetch(
        self, delete_names_df: DataFrame, fetch_names_df: DataFrame
    ) -> DataFrame:
        """Run the deletes, then the fetches, returning one response per operation and distinct name."""
        deletes_df, fetches_df = (
            names_df.select(lit(op).alias("op"), *CUSTOMER_KEY).dropna().distinct()
            for op, names_df in (("delete", delete_names_df), ("fetch", fetch_names_df))
        )
        return self.delete(deletes_df).unionByName(
            self.fetch(fetches_df), allowMissingColumns=True
        )


def resolve_fetches(events_df: DataFrame) -> DataFrame:
    """Return each fetch event with the customer's record as of that event."""
    return _with_last_change(events_df, "fetch").select(
        *ORDER_COLUMNS, *CUSTOMER_KEY, *_response_columns()
    )


def resolve_deletes(events_df: DataFrame) -> DataFrame:
    """Return each delete event with a flag for whether it removed a record."""
    found, status_code, *_ = _response_columns()
    deletes_df = _with_last_change(events_df, "delete")
    return deletes_df.select(
        *ORDER_COLUMNS, *CUSTOMER_KEY, found.alias("removed"), status_code
    )


def _filter_events_by_op(events_df: DataFrame, op: str) -> DataFrame:
    return events_df.filter(col("op") == op).select(*CUSTOMER_KEY, *ORDER_COLUMNS)


def _with_last_change(events_df: DataFrame, op: str) -> DataFrame:
    """Return events of type ``op`` with the customer's preceding change as ``last_change``.

    This as-of join runs over ranges of the merged timeline, so a hot key is spread over many tasks.
    """

    def build_sort_key(is_change: bool) -> Column:
        # A delete is both a lookup and a change; the lookup sorts first so it sees the prior state.
        return struct(*ORDER_COLUMNS, lit(is_change).alias("is_change")).alias("moment")

    changes_df = changes(events_df).select(
        *CUSTOMER_KEY,
        build_sort_key(True),
        struct(*ORDER_COLUMNS, "record").alias("change"),
    )
    requests_df = _filter_events_by_op(events_df, op).select(
        *CUSTOMER_KEY, build_sort_key(False)
    )
    timeline_df = changes_df.unionByName(
        requests_df, allowMissingColumns=True
    ).distinct()
    filled_df = with_forward_fill(
        timeline_df, col("change"), CUSTOMER_KEY, "moment", "last_change"
    )
    resolved_df = filled_df.filter(~col("moment.is_change"))
    return resolved_df.select("moment.event_id", *CUSTOMER_KEY, "last_change")


def _response_columns() -> list[Column]:
    found = col("last_change.record").isNotNull()
    return [
        found.alias("found"),
        when(found, 200).otherwise(404).alias("status_code"),
        when(found, col("last_change.event_id")).alias("stored_event_id"),
        col("last_change.record.*"),
    ]
