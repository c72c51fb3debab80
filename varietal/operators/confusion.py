"""Compute confusion matrices for multiple models at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)


def confusion_matrix(
    predictions: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
    num_classes: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per cell of each group's confusion matrix, including zero-count cells.

    Classes are numbered from 0. ``cell_share`` is ``cell_count`` divided by the true label's
    ``label_count``, so the diagonal is recall; ``accuracy`` is computed over the whole group. A
    group appears in the output even if all its rows have weight 0.
    """
    cell_index = (col(label_col) * num_classes + col(prediction_col)).alias("cell")
    matrices = (
        predictions.groupBy(*group_cols, cell_index)
        .agg(F.sum(lit(1) if weight is None else weight).alias("count"))
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("cell", "count"))).alias("cells"),
            F.sum("count").alias("total"),
        )
    )

    def get_cell_count(row: Column, column: Column) -> Column:
        return zeroifnull(try_element_at("cells", row * num_classes + column))

    class_ids = sequence(lit(0), lit(num_classes - 1))
    diagonal = transform(class_ids, lambda class_id: get_cell_count(class_id, class_id))
    return (
        matrices.withColumn("accuracy", try_divide(_array_sum(diagonal), "total"))
        .withColumn(label_col, explode(class_ids))
        .withColumn(
            "row",
            transform(class_ids, lambda column: get_cell_count(col(label_col), column)),
        )
        .select(
            *group_cols,
            label_col,
            "accuracy",
            _array_sum(col("row")).alias("label_count"),
            "row"
        )
        .select("*", posexplode("row").alias(prediction_col, "cell_count"))
        .withColumn("cell_share", try_divide("cell_count", "label_count"))
        .select(
            *group_cols,
            label_col,
            prediction_col,
            "label_count",
            "cell_count",
            "cell_share",
            "accuracy"
        )
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)
