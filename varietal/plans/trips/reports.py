"""Aggregate reports over enriched trips.

Each report uses a single scan with map-side partial aggregation, so a skewed zone or business
shuffles only one row per task. Ranking and sorting run on the aggregated rows. Months and days are
grouped across all years, and null is a valid grouping key unless a report states otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    dayofmonth,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from varietal.operators.ranking import descending_order, top_k, top_k_per_group
from varietal.plans.trips.enrichment import SIDES

BUSINESS_MONTH_SCHEMA = """
    business string, month_no int, business_month string, trip_count bigint,
    platform_profit decimal(28,2), driver_earnings decimal(28,2)"""

# Number of trips in a subtotal row. The presence of this column marks the input as pre-aggregated.
_SUMMED_TRIPS = "summed_trips"


def aggregate_trip_subtotals(trips: DataFrame) -> DataFrame:
    """Sum trip count, pay, profit and length per month, business, time of day and borough pair.

    Reports at this grain or coarser accept these rows instead of individual trips, so they can
    share one scan. The row count depends on the cardinality of the keys, not the number of trips.
    """
    avg_cols = ("driver_total_pay", "trip_length")
    group_cols = ("business", "time_of_day", "pickup_borough", "dropoff_borough")
    return trips.groupBy(_month_no(trips), *group_cols).agg(
        count("*").alias(_SUMMED_TRIPS),
        *[F.sum(name).alias(name) for name in ("rideshare_profit", *avg_cols)],
        *[count(name).alias(f"{name}_count") for name in avg_cols],
    )


def count_trips(trips: DataFrame) -> int:
    """Count trips, given either individual trips or the output of `aggregate_trip_subtotals`."""
    return trips.agg(_trip_count(trips)).first().trip_count or 0


def business_month_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, platform profit and driver earnings per business and month.

    Supports both batch and streaming input.
    """
    totals = trips.groupBy("business", _month_no(trips)).agg(
        _trip_count(trips),
        F.sum("rideshare_profit").cast("decimal(28,2)").alias("platform_profit"),
        F.sum("driver_total_pay").cast("decimal(28,2)").alias("driver_earnings"),
    )
    label = concat("business", lit("-"), "month_no").alias("business_month")
    return totals.select(
        "business",
        "month_no",
        label,
        "trip_count",
        "platform_profit",
        "driver_earnings",
    )


def top_boroughs_by_month(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k pickup boroughs and top k dropoff boroughs by trip count for each month."""
    borough_cols = [col(f"{side}_borough").alias(side) for side in SIDES]
    counts = (
        trips.groupBy(_month_no(trips), *borough_cols)
        .agg(_trip_count(trips))
        .unpivot(["month_no", "trip_count"], list(SIDES), "side", "borough")
        .groupBy("side", "month_no", "borough")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    ranked = top_k_per_group(
        counts, ["side", "month_no"], descending_order("trip_count", "borough"), k
    )
    return ranked.select("side", "month_no", "place", "borough", "trip_count")


def top_earning_routes(trips: DataFrame, k: int = 30) -> DataFrame:
    """Return the top k borough-to-borough routes by driver pay, reported as ``total_profit``."""
    total_pay = F.sum("driver_total_pay").cast("decimal(28,3)").alias("total_profit")
    totals = trips.groupBy(_route_label("borough")).agg(total_pay)
    return top_k(totals, descending_order("total_profit", "route"), k)


def time_of_day_earnings(trips: DataFrame) -> DataFrame:
    """Compute mean driver pay, mean trip length and their ratio per time of day.

    The ratio is null when ``time_of_day`` is null.
    """
    means = trips.groupBy("time_of_day").agg(
        _mean(trips, "driver_total_pay").alias("avg_driver_pay"),
        _mean(trips, "trip_length").alias("avg_trip_length"),
    )
    pay_per_mile = when(
        col("time_of_day").isNotNull(), try_divide("avg_driver_pay", "avg_trip_length")
    )
    return means.withColumn("earning_per_mile", pay_per_mile)


def daily_wait(trips: DataFrame, month: int = 1) -> DataFrame:
    """Compute the mean wait time per day of a month, truncating each wait to whole seconds."""
    return (
        trips.filter(F.month("trip_date") == month)
        .groupBy(dayofmonth("trip_date").alias("day_no"))
        .agg(avg(col("request_to_pickup").cast("bigint")).alias("avg_wait"))
    )


def low_volume_slots(trips: DataFrame, above: int = 0, below: int = 1000) -> DataFrame:
    """Return (pickup borough, time of day) pairs where ``above < trip_count < below``."""
    counts = _count_by_borough_and_time_of_day(trips)
    low_volume = counts.filter(
        (col("trip_count") > above) & (col("trip_count") < below)
    )
    return low_volume.orderBy(
        *descending_order("trip_count", "pickup_borough"), "time_of_day"
    )


def slot_by_borough(trips: DataFrame, slot: str = "evening") -> DataFrame:
    """Count trips per pickup borough for one time of day, sorted by descending count."""
    counts = _count_by_borough_and_time_of_day(trips.filter(col("time_of_day") == slot))
    return counts.orderBy(*descending_order("trip_count", "pickup_borough"))


def corridor_zones(
    trips: DataFrame,
    origin: str = "Brooklyn",
    destination: str = "Staten Island",
    k: int = 10,
) -> DataFrame:
    """Return the top k pickup zones by trip count for a borough pair, with the pair's total."""
    corridor_cols = ["pickup_borough", "dropoff_borough"]
    counts = (
        trips.filter(
            (col("pickup_borough") == origin) & (col("dropoff_borough") == destination)
        )
        .groupBy(*corridor_cols, "pickup_zone")
        .agg(_trip_count(trips))
        .withColumn(
            "corridor_trips",
            F.sum("trip_count").over(Window.partitionBy(*corridor_cols)),
        )
    )
    return top_k(counts, descending_order("trip_count", "pickup_zone"), k)


def top_shared_routes(
    trips: DataFrame, businesses: Sequence[str] = ("Uber", "Lyft"), k: int = 10
) -> DataFrame:
    """Return the top k zone-to-zone routes by trip count among those all ``businesses`` serve."""
    count_cols = {business: f"{business.lower()}_count" for business in businesses}
    counts = (
        trips.filter(col("business").isin(*businesses))
        .dropna(subset=["pickup_zone", "dropoff_zone"])
        .groupBy(_route_label("zone"))
        .agg(
            *[
                count_if(col("business") == business).alias(name)
                for business, name in count_cols.items()
            ],
            count("*").alias("total_count"),
        )
    )
    shared_routes = counts.filter(array_min(array(*count_cols.values())) > 0)
    return top_k(shared_routes, descending_order("total_count", "route"), k)


def approx_wait_quartiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate wait time quartiles per pickup zone and time of day using mergeable sketches.

    Each quartile is an observed value whose rank is off by at most ``rank_error`` times the
    group size.
    """
    quartiles = percentile_approx(
        "request_to_pickup", [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    return (
        trips.groupBy("pickup_location", "time_of_day")
        .agg(
            count("request_to_pickup").alias("wait_count"),
            quartiles[0].alias("wait_q25"),
            quartiles[1].alias("wait_median"),
            quartiles[2].alias("wait_q75"),
        )
        .filter(col("wait_count") > 0)
    )


def approx_distinct_routes(trips: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct routes per business and day.

    The theta sketch retains the ``2 ** sketch_bits`` smallest hashes. The count is exact up to that
    many routes and has a relative error of about ``2 ** (-sketch_bits / 2)`` beyond that. Row order
    and duplicates do not affect the result.
    """
    sketch = theta_sketch_agg(
        xxhash64("pickup_location", "dropoff_location"), sketch_bits
    )
    return trips.groupBy("business", "trip_date").agg(
        _trip_count(trips), theta_sketch_estimate(sketch).alias("route_count")
    )


def _count_by_borough_and_time_of_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_borough", "time_of_day").agg(_trip_count(trips))


def _is_preaggregated(trips: DataFrame) -> bool:
    return _SUMMED_TRIPS in trips.columns


def _trip_count(trips: DataFrame) -> Column:
    return (F.sum(_SUMMED_TRIPS) if _is_preaggregated(trips) else count("*")).alias(
        "trip_count"
    )


def _mean(trips: DataFrame, measure: str) -> Column:
    """Compute a mean, summing decimals exactly and dividing as double to avoid decimal rounding."""
    non_null_count = (
        F.sum(f"{measure}_count") if _is_preaggregated(trips) else count(measure)
    )
    return try_divide(F.sum(measure).cast("double"), non_null_count)


def _month_no(trips: DataFrame) -> Column:
    return (
        col("month_no")
        if _is_preaggregated(trips)
        else F.month("trip_date").alias("month_no")
    )


def _route_label(level: str) -> Column:
    """Build an 'A to B' label from borough or zone names; null if either name is null."""
    return concat(f"pickup_{level}", lit(" to "), f"dropoff_{level}").alias("route")
