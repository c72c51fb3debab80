"""Synthetic documents and helpers for testing the text operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support import assert_same_rows
from varietal.llm.corpus import SCHEMAS
from varietal.sources.tables import create_local_table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va é ü".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, partitions: int = 2):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, padded with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_table(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.repartition(partitions)


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def assert_matches_text_sql(result, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query on the text tables."""
    expected = run_text_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def run_text_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))
