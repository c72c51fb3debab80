"""Audit the trips and values that enrichment would silently drop or set to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from varietal.functions.parsing import is_non_empty
from varietal.plans.trips.enrichment import SIDES, join_zones, typed_columns


def audit_trips(trips: DataFrame, zones: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the dropped trips and count missing and invalid values per column.

    Quarantined rows are written as Parquet to keep nulls distinct from empty strings.
    """
    joined = join_zones(trips, zones, "left")
    is_dropped = col("pickup_id").isNull() | col("dropoff_id").isNull()
    quarantined = joined.filter(is_dropped).select(
        *trips.columns, _drop_reason().alias("reason")
    )
    quarantined.write.parquet(quarantine_path)
    parsed_cols = {
        f"{side}_location": col(f"{side}_id") for side in SIDES
    } | typed_columns()
    totals = joined.agg(
        array(
            *[
                _count_missing_and_invalid(name, value)
                for name, value in parsed_cols.items()
            ]
        ).alias("columns"),
        count("*").alias("input_trips"),
        count_if(is_dropped).alias("dropped_trips"),
    )
    return totals.select(inline("columns"), "input_trips", "dropped_trips")


def _drop_reason() -> Column:
    """Return the reason a trip's locations failed validation, e.g. 'missing pickup_location'."""
    reasons = [
        when(~is_non_empty(col(f"{side}_location")), f"missing {side}_location").when(
            col(f"{side}_id").isNull(), f"invalid {side}_location"
        )
        for side in SIDES
    ]
    return concat_ws("; ", *reasons)


def _count_missing_and_invalid(col_name: str, parsed_value: Column) -> Column:
    is_present = is_non_empty(col(col_name))
    return struct(
        lit(col_name).alias("column_name"),
        count_if(~is_present).alias("missing_count"),
        count_if(is_present & parsed_value.isNull()).alias("invalid_count"),
    )
