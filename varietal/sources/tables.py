"""Schemas and Parquet reader for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "ride_trips": """
        business string, pickup_location string, dropoff_location string, trip_length string,
        request_to_pickup string, time_of_day string, trip_date string, driver_total_pay string,
        rideshare_profit string""",
    "taxi_zones": "location_id string, borough string, zone_name string, service_zone string",
    "index_prices": "symbol string, trade_date date, close_price double, fetched_at timestamp",
    "annual_gdp": "economy string, obs_year int, gdp double",
    "kg_triples": """
        graph_name string, s string, p string, o_kind string, o_lex string, o_datatype string,
        o_lang string""",
    "vehicle_catalog": "endpoint string, body string",
    "emission_events": """
        event_id bigint, received_at timestamp, op string, customer_name string,
        form struct<vehicle_make: string, vehicle_model: string, vehicle_year: string,
                    distance_value: string, distance_unit: string>,
        http_status int, response string""",
    "dishes": "filename string, dish_name string, ingredients string, benchmark_a string",
    "dish_photos": "file_path string, height int, width int, channels int, pixels binary",
    "labelled_images": "image_id bigint, split_name string, label int, pixels binary",
    "prediction_log": """
        run_id bigint, epoch_no int, split_name string, batch_no bigint, image_id bigint,
        label int, logits array<float>""",
    "network_weights": "tensor_name string, shape array<int>, weights array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with exact size stats for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A scan that already uses most of the cores is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
