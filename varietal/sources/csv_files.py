"""Read and write RFC 4180 CSV files with headers, preserving whitespace, quotes and line breaks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    octet_length,
    replace,
    when,
)
from pyspark.sql.types import StructType

READ_OPTIONS = {"header": True, "escape": '"'}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvScanResult:
    """The files in a folder that have multiline fields and, if there are none, the row count."""

    unsplittable: list[str]
    row_count: int | None


def scan_csv_lines(spark: SparkSession, folder: str) -> CsvScanResult:
    """Find multiline files, as `read_csv` does, and count rows in a folder from `write_csv`."""
    lines = spark.read.text(folder)
    multiline_file = when(_has_unpaired_quote(), col("_metadata.file_path"))
    unsplittable, line_count = lines.agg(
        collect_set(multiline_file), count("*")
    ).first()
    header_count = len(lines.inputFiles())
    return CsvScanResult(
        unsplittable, None if unsplittable else line_count - header_count
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    unsplittable: list[str] | None = None,
    **options,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, treating empty fields as null.

    A schema is applied by position. Without one, column names come from the header, all columns
    are strings, and a file with a mismatched header raises an error. Files are split across tasks
    unless a cheap pre-scan finds a line break inside quotes, in which case the file must be read
    from the start. Pass these files as ``unsplittable``, if already known, to skip the pre-scan.
    """

    def read(multi_line: bool) -> DataFrame:
        parser_options = {"multiLine": multi_line, "enforceSchema": schema is not None}
        reader = spark.read.options(**{**READ_OPTIONS, **parser_options, **options})
        return (reader.schema(schema) if schema else reader).csv(path)

    file_path = col("_metadata.file_path")
    if unsplittable is None:
        unpaired_quote_lines = spark.read.text(path).filter(_has_unpaired_quote())
        # Safe to collect: at most one entry per file, like the file listing Spark already holds.
        (unsplittable,) = unpaired_quote_lines.agg(collect_set(file_path)).first()
    if not unsplittable:
        return read(multi_line=False)
    multiline_df = read(multi_line=True).filter(file_path.isin(unsplittable))
    return multiline_df.unionByName(
        read(multi_line=False).filter(~file_path.isin(unsplittable))
    )


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per task."""
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(folder)


def write_single_csv(
    report: DataFrame,
    folder: str,
    order_by: Sequence[Column | str],
    mode: str = "errorifexists",
) -> None:
    """Write an aggregated report as one sorted file, keeping the upstream aggregation parallel."""
    write_csv(report.repartition(1).sortWithinPartitions(*order_by), folder, mode)


def _has_unpaired_quote() -> Column:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return quote_count % 2 == 1
