"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of column names.

Every stage handles texts of any length without truncation, nulls in any column and duplicate ids.
Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import encode_texts
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language_id import drop_unidentified, train_language_model
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.runtime.session import build_session
from tillhouse.sources.files import table_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    Null, empty and letterless texts are dropped, as are all rows if no document has a label. A
    row's own label does not determine whether it is kept, and duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null and empty texts are treated as equal. On a tie, exactly one row is kept.
    """
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null texts and texts without words form one cluster. On a tie, exactly one row is kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, truncate and upsample documents to meet each source's target word count.

    A document sampled twice appears twice with the same id. Null texts and texts without words are
    dropped, a null source counts as its own source, and duplicate rows are separate documents.
    """
    mixed_df = queries.build_training_mix(docs).texts()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, ids, n_tokens)``.

    A null text produces no token ids.
    """
    encoded_df = encode_texts(docs, queries.load_training_vocabulary())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in ``output`` and return the results by stage name.

    Checkpoints are written atomically, and existing ones are not recomputed. Rerunning therefore
    resumes a failed run, and different input documents require a different ``output``.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    results = {}
    output_dir = Folder(spark, output)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with output_dir.staging() as staging:
                stage(spark, docs, sf_dir).write.parquet((staging / name).path)
                (staging / name).move_to(output_dir / name)
        docs = results[name] = spark.read.parquet((output_dir / name).path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' results; finished ones are kept"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("tillhouse corpus")
    for name, df in run_with_checkpoints(spark, args.tables, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
