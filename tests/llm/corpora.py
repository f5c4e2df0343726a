"""Small test corpora. All words, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.catalog import build_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉTÉ été\x0bΣ 中文\u00a0x 😀",
    "A a\r\nA a\r\n\n\n",
    "a a a a",
]
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_KEY_",
    "row",
    "count",
    "size",
    "words",
    "start",
    "hash",
    "group",
    "_spans",
    "a.b",
    "c`d",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows: Sequence[dict]) -> bool:
    """Return whether ``rows`` is non-empty and all ``CONFLICTING_COLUMNS`` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect the rows keyed by ``doc_id``, which must be unique."""
    records = collect_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    return {row["doc_id"]: row for row in records}


def stored(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(build_sql(name)))


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    """Generate ``count`` random lowercase words."""
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return [
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` words replaced at random."""
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(edited)), num_edits), generate_words(rng, num_edits, 10**9)
    ):
        edited[index] = word
    return edited


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
