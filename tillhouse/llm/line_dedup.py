"""Deduplicate lines that repeat across documents, such as menus, notices and licence lines.

Only line hashes are sorted, and the results are joined back as one compressed bitmap per document.
The implementation uses only built-in Spark functions, so no Python runs on the executors.

A keep bitmap is a run-length encoded list of ``(full_words, bits)``. Each entry represents
``full_words`` 64-bit words in which every line is kept, followed by one word in which the bits of
the dropped lines are cleared. All lines after the last entry are kept.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    equal_null,
    expr,
    first,
    flatten,
    get,
    getbit,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.documents import (
    WHITE_SPACE,
    document_key,
    uniform_hash,
    coalesce_to_empty,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.runtime.session import get_shuffle_partitions

HASH_BYTES = 16
WORD_BITS = 64

HOT_KEYS_PER_PARTITION = 10
"""A key is hot if its row count times this factor would fill an average shuffle partition."""

SAMPLES_PER_HOT_KEY = 20


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 1,
    min_documents: int = 2,
    keep: str = "smallest",
) -> DataFrame:
    """Return ``(doc_id, n_lines, n_dropped, text)`` for each ``(doc_id, text)`` row.

    ``build_keep_bitmaps`` determines which lines are dropped. The remaining lines are rejoined
    unchanged, and duplicate rows get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents, keep)
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 1,
    min_documents: int = 2,
    keep: str = "smallest",
) -> DataFrame:
    """Return ``(document, n_dropped, keep_bitmap)`` for documents with at least one dropped line.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_length`` code points and occurs under at least ``min_documents`` ids, it
    is kept only in the document with the ``"smallest"`` or ``"largest"`` id, according to ``keep``.
    All occurrences within that document are kept.

    Texts are never truncated, and a null text is treated as one empty line. Rows with the same id
    count as one document. Rows with a null id also count as one document, which sorts last.
    """
    sort_orders = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
    if keep not in sort_orders:
        raise ValueError(f"keep must be one of {sorted(sort_orders)}")
    lines_df = materialize_to_parquet(_hash_lines(documents, min_length))
    owner_agg = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    hot_keys_df = materialize_to_parquet(_find_hot_keys(lines_df, owner_agg))

    # Salt hot keys by document to reduce skew. This is safe as their aggregates are precomputed.
    salt = when(col("hot_documents").isNotNull(), xxhash64("doc_id", "content"))
    secondary_sort = [sort_orders[keep]("doc_id"), col("position")]
    partitioned_df = (
        lines_df.join(broadcast(hot_keys_df), "key", "left")
        .withColumn("stretch", salt)
        .repartitionByRange("key", "stretch")
        .sortWithinPartitions("key", "stretch", *secondary_sort)
    )

    key_window = Window.partitionBy("key", "stretch").orderBy(*secondary_sort)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_document = (row_number().over(key_window) == 1) | ~equal_null(
        lag("doc_id").over(key_window), "doc_id"
    )
    dropped_df = (
        partitioned_df.withColumns(
            {
                "owner": coalesce("hot_owner", first("doc_id").over(key_window)),
                "is_first": is_first_in_document,
            }
        )
        .withColumn(
            "documents",
            coalesce("hot_documents", count_if("is_first").over(unbounded_window)),
        )
        .where((col("documents") >= min_documents) & ~equal_null("doc_id", "owner"))
    )
    return _aggregate_bitmaps(
        dropped_df.select(struct("doc_id", "content").alias("document"), "position")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_lines, n_dropped, text)``; documents without a bitmap keep their text."""
    joined_df = lookup_join(
        documents.select(document_key(), coalesce_to_empty()),
        bitmaps,
        ["document"],
        "left",
    )
    lines = split("text", "\n")
    masked_lines = zip_with(
        lines,
        flatten(transform("keep_bitmap", _unpack_keep_flags)),
        lambda line, keep_flag: when(coalesce(keep_flag, lit(True)), line),
    )
    text = when(col("keep_bitmap").isNull(), col("text")).otherwise(
        array_join(masked_lines, "\n")
    )
    return joined_df.select(
        "document.doc_id",
        size(lines).cast("long").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        text.alias("text"),
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines_df = documents.select(document_key(), coalesce_to_empty()).select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    digest = sha2(translate(stripped, ascii_uppercase, ascii_lowercase), 256)
    return lines_df.where(length(stripped) >= min_length).select(
        unhex(substring(digest, 1, 2 * HASH_BYTES)).alias("key"),
        "document.*",
        "position",
    )


def _find_hot_keys(lines_df: DataFrame, owner_agg: Column) -> DataFrame:
    """Return the exact owner id and document count for a bounded number of the most frequent keys.

    The keys are detected by sampling, which affects only partitioning, not which lines are dropped.
    """
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(
        lines_df.sparkSession
    )
    sampling_rate = max_hot_keys * SAMPLES_PER_HOT_KEY / max(1, lines_df.count())
    frequent_keys_df = (
        lines_df.where(uniform_hash(0, "doc_id", "content", "position") < sampling_rate)
        .groupBy("key")
        .count()
        .where(col("count") >= SAMPLES_PER_HOT_KEY)
        .orderBy(desc("count"), "key")
        .limit(max_hot_keys)
    )
    return (
        lines_df.join(broadcast(frequent_keys_df), "key", "left_semi")
        .groupBy("key")
        .agg(
            owner_agg.alias("hot_owner"),
            count_distinct(struct("doc_id")).alias("hot_documents"),
        )
    )


def _aggregate_bitmaps(dropped_df: DataFrame) -> DataFrame:
    def encode_entry(word: Column, index: Column) -> Column:
        previous_word_index = coalesce(get("words", index - 1)["word"], lit(-1))
        return struct(
            (word["word"] - previous_word_index - 1).cast("int").alias("full_words"),
            bitwise_not(word["gone"]).alias("bits"),
        )

    return (
        dropped_df.groupBy("document", expr(f"position div {WORD_BITS} AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {WORD_BITS})) AS gone"))
        .groupBy("document")
        .agg(
            F.sum(bit_count("gone")).alias("n_dropped"),
            sort_array(collect_list(struct("word", "gone"))).alias("words"),
        )
        .select(
            "document",
            "n_dropped",
            transform("words", encode_entry).alias("keep_bitmap"),
        )
    )


def _unpack_keep_flags(entry: Column) -> Column:
    """Expand a bitmap entry into an array with one boolean keep flag per line."""
    bit_positions = sequence(lit(0), lit(WORD_BITS - 1))
    return concat(
        array_repeat(lit(True), entry["full_words"] * WORD_BITS),
        transform(bit_positions, lambda position: getbit(entry["bits"], position) == 1),
    )
