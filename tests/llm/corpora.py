"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

CONFLICTING_COLUMN_NAMES = """
    block content count digest document fingerprint guess ids kept key learned length odd.name
    payload point position row score size space start ticket whole
""".split()
"""Column names that the operators use internally."""

SYLLABLES = {
    "en": "the ing and ou th er wh sh ly",
    "de": "sch ein ung ich keit ü der ß au",
    "fr": "eau é ment oi que les è aux ç",
    "es": "ción os ñ ado que ar el ía las",
    "ru": "ого ст ени пр ый ть на ще ов",
}

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def rows_to_arrow(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    df = spark.createDataFrame(rows_to_arrow(schema, rows)).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_table(
    directory: Path, name: str, schema: pa.Schema, rows: Iterable[tuple]
) -> str:
    pq.write_table(rows_to_arrow(schema, rows), directory / f"{name}.parquet")
    return str(directory)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``sorted_rows``, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return edge cases: nulls in every column, blank and long texts, ties, duplicate ids and rows."""
    base_rows = [
        (n, generate_text(n, 5 + 7 * n), "en", f"source {n % 3}") for n in range(20)
    ]
    return [
        *base_rows,
        base_rows[19],
        base_rows[19],
        (20, base_rows[3][1], None, None),
        (21, None, "en", "source 0"),
        (22, "", None, "silent"),
        (23, " \t\n\x0b\x0c\r", "en", None),
        (24, generate_text(24, 40_000), "en", "source 1"),
        (25, "One", "en", "É"),
        (25, "ÉCOLE École  two\x00Words\n", "fr", "É"),
        (None, base_rows[4][1], "en", "source 2"),
        (None, "only without an id", "en", None),
        (None, "only without an id", "en", None),
        (-(2**63), base_rows[5][1], "en", "source 2"),
        (2**63 - 1, base_rows[5][1], "en", "source 2"),
    ]


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return each node's connected component label, computed with union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        parents[find(a)] = find(b)
    return [find(node) for node in range(num_nodes)]
