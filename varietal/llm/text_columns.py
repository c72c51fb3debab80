"""Column expressions for text normalization, tokenization and n-grams."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    greatest,
    lit,
    size,
    split,
    transform,
    translate,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: Column | str, separator_pattern: str = r"\s+") -> Column:
    """Split text into non-empty tokens, by default on ASCII whitespace. Null gives no tokens."""
    return array_remove(split(coalesce(text, lit("")), separator_pattern), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a column into a lambda and recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def ngrams(values: Column, n: Column | int) -> Column:
    """Return an array's n-grams in order, or an empty array if it has fewer than ``n`` elements."""
    n_ngrams = size(values) - n + 1
    first_elements = F.slice(values, 1, greatest(n_ngrams, lit(0)))
    return transform(first_elements, lambda _, i: F.slice(values, i + 1, n))
