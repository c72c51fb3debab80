"""Flatten saved vehicle API responses into a single table of makes and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, posexplode

from varietal.functions.parsing import number, parse_strict_json, parse_integer

MAKES_ENDPOINT = "vehicle_makes"

# Parse leaf fields as strings and cast later, so one malformed value doesn't affect other fields.
_ENTRY_SCHEMA = """data struct<
    id: string, attributes: struct<name: string, year: string, grams_per_mile: string>>"""


def load_catalog(responses_df: DataFrame) -> DataFrame:
    """Return one row per make and model with their array positions, keeping makes with no models.

    ``responses_df`` has ``endpoint`` and ``body`` columns. A body that isn't a complete JSON array
    yields no entries.
    """
    makes_df = _parse_entries(
        responses_df.filter(col("endpoint") == MAKES_ENDPOINT)
    ).select(
        concat(lit(f"{MAKES_ENDPOINT}/"), "id", lit("/vehicle_models")).alias(
            "endpoint"
        ),
        col("position").alias("make_pos"),
        col("id").alias("make_id"),
        col("name").alias("make_name"),
    )
    models_df = _parse_entries(responses_df).select(
        "endpoint",
        col("position").alias("model_pos"),
        col("id").alias("model_id"),
        col("name").alias("model_name"),
        parse_integer(col("year"), "int").alias("model_year"),
        number(col("grams_per_mile")).alias("grams_per_mile"),
    )
    return makes_df.join(models_df, "endpoint", "left").drop("endpoint")


def _parse_entries(responses_df: DataFrame) -> DataFrame:
    exploded_entries = posexplode(
        parse_strict_json(col("body"), "array<string>")
    ).alias("position", "text")
    return (
        responses_df.select("endpoint", exploded_entries)
        .withColumn("entry", from_json("text", _ENTRY_SCHEMA))
        .select("endpoint", "position", "entry.data.id", "entry.data.attributes.*")
    )
