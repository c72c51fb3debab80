"""Aggregate stored carbon emissions by vehicle make and by vehicle model.

Totals are kept as exact decimals with a record count, so replaced records can be retracted without
rounding error and empty groups can be detected. No decimal type covers the full range of a double,
so values of 1e10 and above are summed separately, in bands of ten orders of magnitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log10,
    map_from_arrays,
    when,
    zeroifnull,
)

from varietal.sources.folders import materialize

GROUP_KEY = ("dimension", "group_name")
TOTALS_KEY = (*GROUP_KEY, "band")
DIMENSIONS = ("make", "model")

_EXACT_DECIMAL_TYPE = "decimal(38,15)"
_BAND_DIGITS = 10
_UNITS = ("g", "kg", "mt")
_GRAMS, *_DOUBLES = _CARBON = [f"carbon_{unit}" for unit in _UNITS]

REQUIRED_FIELDS = (*(f"vehicle_{dimension}" for dimension in DIMENSIONS), *_CARBON)
TOTALS_SCHEMA = f"""dimension string, group_name string, band bigint, record_count bigint,
    carbon_g decimal(38,0), carbon_kg {_EXACT_DECIMAL_TYPE}, carbon_mt {_EXACT_DECIMAL_TYPE}"""


def compute_contributions(records_df: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute each record's contribution to its make and model totals; null names become 'Unknown'.

    A sign of -1 produces a retraction that exactly cancels the record's earlier contribution.
    """

    def get_band(col_name: str) -> Column:
        return floor(log10(greatest(F.abs(col_name), lit(1.0))) / _BAND_DIGITS)

    def scale_to_band(col_name: str) -> Column:
        scaled = when(
            get_band(col_name) == col("band"), sign * col(col_name) / _band_multiplier()
        )
        return zeroifnull(scaled).cast(_EXACT_DECIMAL_TYPE).alias(col_name)

    group_names = [
        coalesce(f"vehicle_{dimension}", lit("Unknown")) for dimension in DIMENSIONS
    ]
    bands = array_distinct(array(lit(0), *map(get_band, _DOUBLES)))
    grams = zeroifnull(when(col("band") == 0, col(_GRAMS))).cast("decimal(38,0)")
    return records_df.withColumn("band", explode(bands)).select(
        explode(map_from_arrays(lit(list(DIMENSIONS)), array(*group_names))).alias(
            *GROUP_KEY
        ),
        "band",
        lit(sign).alias("record_count"),
        (sign * grams).alias(_GRAMS),
        *map(scale_to_band, _DOUBLES),
    )


def aggregate_totals(amounts_df: DataFrame) -> DataFrame:
    """Sum contributions, retractions and earlier totals per group and band."""
    sums = [F.sum(name).alias(name) for name in ("record_count", *_CARBON)]
    return amounts_df.groupBy(*TOTALS_KEY).agg(*sums)


def with_shares(totals_df: DataFrame) -> DataFrame:
    """Return each non-empty group's totals and its share of the dimension total in every unit.

    A gram total that overflows a bigint is null, but its share is still computed.
    """
    rescaled_sums = [
        F.sum(col(name) * _band_multiplier()).alias(name) for name in _DOUBLES
    ]
    non_empty_df = totals_df.filter(col("record_count") > 0)
    group_totals_df = non_empty_df.groupBy(*GROUP_KEY).agg(
        F.sum(_GRAMS).alias(_GRAMS), *rescaled_sums
    )
    # Sum within each band first so that amounts that cancel out total exactly zero.
    band_totals_df = non_empty_df.groupBy("dimension", "band").agg(
        *[F.sum(name).alias(name) for name in _CARBON]
    )
    dimension_totals_df = band_totals_df.groupBy("dimension").agg(
        F.sum(_GRAMS), *rescaled_sums
    )
    shares = [
        expr(f"try_divide(double(carbon_{unit}), all_{unit}) AS share_{unit}")
        for unit in _UNITS
    ]
    denominators_df = broadcast(
        dimension_totals_df.toDF("dimension", *(f"all_{unit}" for unit in _UNITS))
    )
    grams = col(_GRAMS).try_cast("bigint").alias(_GRAMS)
    return group_totals_df.join(denominators_df, "dimension").select(
        *GROUP_KEY, grams, *_DOUBLES, *shares
    )


def build_totals_report(records_df: DataFrame) -> DataFrame:
    """Compute carbon totals and shares. Models with the same name are grouped across makes."""
    return with_shares(
        materialize(
            aggregate_totals(compute_contributions(records_df)), "carbon-totals"
        )
    )


def _band_multiplier() -> Column:
    return F.pow(10.0, _BAND_DIGITS * col("band"))
