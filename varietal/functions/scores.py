"""Column expressions that compute predictions and loss from classifier scores."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, exp, get, lit, log, size


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_name(label: Column, class_names: Sequence[str]) -> Column:
    """Return the name for a class index, or null if the index is out of range."""
    return get(lit(list(class_names)), label)


def all_finite(scores: Column, num_classes: int) -> Column:
    """Return whether there is exactly one finite score per class, or null if a score is null."""
    # Scaling each term prevents overflow, and Spark orders a NaN sum above infinity.
    mean_abs_score = sum(
        F.abs(score) / num_classes
        for score in _class_score_columns(scores, num_classes)
    )
    return (size(scores) == num_classes) & (mean_abs_score < math.inf)


def cross_entropy(logits: Column, label: Column, num_classes: int) -> Column:
    """Return the cross-entropy loss for the true label, using log-sum-exp to avoid overflow."""
    logit_cols = _class_score_columns(logits, num_classes)
    max_logit = array_max(logits).cast("double")
    return log(sum(exp(logit - max_logit) for logit in logit_cols)) + (
        max_logit - get(logits, label)
    )


def _class_score_columns(scores: Column, num_classes: int) -> list[Column]:
    """Return one column per class, since these support codegen while array lambdas do not."""
    return [get(scores, index).cast("double") for index in range(num_classes)]
