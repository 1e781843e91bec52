"""Column expressions and joins shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.operators.sets import first_per_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def cast_long_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def coalesce_to_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def document_key(*columns: str) -> Column:
    """Build the ``document`` join key: a struct of ``doc_id`` and a hash of text and ``columns``.

    Decisions are computed on narrow rows and joined back on this key. Unlike the id alone, it is
    never null and it distinguishes different texts that share an id.
    """
    return struct(
        cast_long_id(), xxhash64(coalesce_to_empty(), *columns).alias("content")
    ).alias("document")


def join_documents(
    decisions: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join each decision to its full document row, added as the struct ``whole``.

    Documents are deduplicated on ``document_key(*columns)``. The texts are shuffled only once.
    """
    # Match the nullability of the key fields, or the join would cast them and shuffle again.
    key = (
        document_key(*columns)
        .cast(decisions.schema["document"].dataType)
        .alias("document")
    )
    keyed = documents.select(key, struct("*").alias("whole"))
    return decisions.join(first_per_key(keyed, ["document"], ["document"]), "document")


def filter_kept_documents(decisions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions``, with all their columns."""
    return join_documents(decisions.where("kept").select("document"), documents).select(
        "whole.*"
    )


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and the column values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
