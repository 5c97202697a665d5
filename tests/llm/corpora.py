"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listpanel.llm.words import GOLDEN_RATIO_64
from tests.building import make_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "name",
    "kept",
    "new",
    "draw",
    "cell",
    "first",
    "verdict",
    "learned",
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and the columns in ``extra_ddl``.

    Additional columns are included to test name collisions and quoting.
    """
    df = make_df(spark, f"doc_id LONG, text STRING{extra_ddl}", rows)
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "_input_0", "a.b")}
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that each column added by :func:`documents` still has its own name as its value."""
    names = (*CONFLICTING_COLUMNS, "_input_0", "a.b")
    assert result.select(*(f"`{name}`" for name in names)).first() == names


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` after ``num_edits`` random substitutions."""
    edited = list(words)
    for word in random_words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def ngram_bucket(ngram: str, bits: int) -> int:
    """Compute the hash bucket of a character n-gram, one character at a time."""
    state = multiplier = int(GOLDEN_RATIO_64)
    for character in ngram:
        state = (state ^ ord(character)) * multiplier % 2**64
    return state >> (64 - bits)


def reference_component_ids(
    sets: Sequence[set], is_similar: Callable | None = None
) -> list[int]:
    """Return the lowest index in each set's connected component.

    By default, two sets are connected if their Jaccard similarity is at least 0.8.
    """
    is_similar = is_similar or (lambda a, b: a and 5 * len(a & b) >= 4 * len(a | b))
    labels = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and is_similar(sets[i], sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def query_duckdb(data_dir: str, tables: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query over the space-separated ``tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.execute(query).fetchall()
