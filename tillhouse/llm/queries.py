"""Queries that run each corpus operator on a directory of tables with production settings.

The tables are ``documents (doc_id, text, lang, source)``, ``pages (page_id, url, html)`` and
``embeddings (vec_id, embedding, label)``. Every query returns one row per input row.
Where an operator outputs text, the query returns a digest of it.
"""

import os
from datetime import datetime, timezone
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
)

from tillhouse.llm import html_extraction, web_archives
from tillhouse.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tillhouse.llm.embedding_dedup import find_similar_vectors
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.lm_scoring import score_texts
from tillhouse.llm.mixing import Mix, list_sources, mix_sources
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.runtime.scratch import create_scratch_folder, materialize_to_parquet
from tillhouse.sources.files import table_path

CAPTURED_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives, read them back and return each record's metadata.

    A revisit record reports the payload size, payload digest and page id of the original response.
    """
    folder = create_scratch_folder(spark, "archives")
    pages = _read_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, folder, CAPTURED_AT, revisit_bytes=1000
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    metadata = materialize_to_parquet(
        records.withColumns(payload_columns).drop("url", "payload")
    )
    return web_archives.resolve_revisits(metadata, "page_id", *payload_columns).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return build_training_mix(_read_table(spark, data_dir, "documents")).usage()


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(
        _read_table(spark, data_dir, "documents"), learn_from=~_is_held_out(folds=7)
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    vocabulary = load_training_vocabulary()
    encoded = encode_texts(
        _read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors within each label, linking pairs with cosine similarity >= 0.93."""
    return find_similar_vectors(
        _read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    documents = _read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~_is_held_out(folds=4)))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), "lang_pred", "score"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on a sample of well marked-up pages."""
    pages = _read_table(spark, data_dir, "pages")
    labelled = html_extraction.label_by_markup(
        html_extraction.sample_pages(pages.select("html"))
    )
    model = html_extraction.train_extractor(materialize_to_parquet(labelled))
    texts = html_extraction.extract_main_text(pages, model)
    return texts.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, keeping the largest id."""
    matches = find_exact_duplicates(
        _read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    )
    return matches.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in one document."""
    documents = _read_table(spark, data_dir, "documents")
    deduplicated = drop_repeated_lines(
        documents, min_length=40, min_documents=5, keep=DEDUP_KEEP_POLICY
    )
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def near_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    matches = find_near_duplicates(
        _read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return matches.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the size of the corpus, with at most two epochs per source."""
    weights = dict(zip(list_sources(documents), cycle(SOURCE_WEIGHTS)))
    return mix_sources(documents, weights, share=1.5, max_epochs=2)


def load_training_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _is_held_out(folds: int) -> Column:
    """Check whether a document's id hashes to fold index 2; null ids are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % folds, lit(2))
