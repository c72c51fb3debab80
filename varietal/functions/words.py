"""Unicode-aware tokenization and word matching for free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

_ALPHANUMERIC = r"\p{L}\p{N}"


def tokens(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more letters, digits or underscores."""
    return regexp_extract_all(lower(text), lit(f"[{_ALPHANUMERIC}_]{{2,}}"), 0)


def contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text contains any of ``words``, standalone or followed by an underscore.

    Matching is case-sensitive: 'egg' matches 'egg_yolk' but not 'eggs', 'Egg' or 'boiled_egg'.
    Returns false for null text.
    """
    alternatives = "|".join(map(re.escape, words))
    pattern = f"(?:^|[^{_ALPHANUMERIC}_])(?:{alternatives})(?![{_ALPHANUMERIC}])"
    return coalesce(text.rlike(pattern), lit(False))
