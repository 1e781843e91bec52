from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df_with_extra_columns,
    edge_case_documents,
    generate_text,
    split_words,
    write_table,
)
from tillhouse.llm import queries
from tillhouse.runtime.scratch import materialize_to_parquet

CLEAN_DOC_IDS = range(100, 160)
ORIGINAL = 200
COPY = 201
NEAR_COPY = 202
NO_LANGUAGE = 203


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input DataFrame and each stage's output, keyed by name in pipeline order."""
    languages = ["en", "de", "fr"]
    long_text = generate_text(0, 4000)
    labels = {n: languages[n % 3] for n in CLEAN_DOC_IDS}
    rows = [
        (n, generate_text(n, 300, lang), lang, f"source {n % 4}")
        for n, lang in labels.items()
    ]
    filter_cases = {
        ORIGINAL: long_text,
        COPY: long_text,
        NEAR_COPY: f"{long_text} more",
        NO_LANGUAGE: "404 - 1, 2, 3",
    }
    rows += [(doc_id, text, "en", "source 0") for doc_id, text in filter_cases.items()]
    df = create_df_with_extra_columns(
        spark, [*rows, *edge_case_documents()]
    ).selectExpr("*", "length(text) AS n_chars")
    results = {"input": df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize_to_parquet(stage(spark, df, "unused"))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_each_filter_drops_its_target_and_keeps_clean_documents(stages):
    def get_remaining_ids(stage_name):
        return {
            doc_id for (doc_id,) in sorted_rows(stages[stage_name], "doc_id")
        } & set(range(100, 300))

    assert get_remaining_ids("language_id") == {
        *CLEAN_DOC_IDS,
        ORIGINAL,
        COPY,
        NEAR_COPY,
    }
    assert get_remaining_ids("exact_dedup") == {*CLEAN_DOC_IDS, COPY, NEAR_COPY}
    assert get_remaining_ids("near_dedup") == {*CLEAN_DOC_IDS, COPY}


def test_mix_upsamples_word_count_by_50_percent(stages):
    def count_words_by_source(stage_name):
        word_counts = Counter()
        for source, text in sorted_rows(stages[stage_name], "source", "text"):
            word_counts[source] += len(split_words(text))
        return word_counts

    input_counts = count_words_by_source("near_dedup")
    mixed_counts = count_words_by_source("mix_sources")
    assert mixed_counts.total() == pytest.approx(
        1.5 * input_counts.total(), abs=len(input_counts)
    )
    assert mixed_counts["source 0"] == 2 * input_counts["source 0"]
    assert mixed_counts["source 1"] < 1.5 * input_counts["source 1"]
    assert stages["mix_sources"].where("n_chars != length(text)").isEmpty()


def test_token_ids_decode_to_mixed_texts(stages):
    vocabulary = queries.load_training_vocabulary()
    decoded = Counter(
        (
            doc_id,
            vocabulary.decode(np.array(token_ids), np.array([0, len(token_ids)]))[
                0
            ].as_py(),
        )
        for doc_id, token_ids, _ in sorted_rows(stages["byte_bpe"])
    )
    assert decoded == Counter(
        sorted_rows(stages["mix_sources"], "doc_id", "binary(text)")
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(name, condition):
        def apply_filter(session, df, input_dir):
            started_stages.append(name)
            return df.where(condition)

        return name, apply_filter

    spark.range(4).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "output"
    first_stage = make_filter_stage("first", "doc_id > 0")
    failing_stage = make_filter_stage(
        "second", "if(doc_id = 3, raise_error('lost'), true)"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert [path.name for path in output_dir.iterdir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id > 9")],
    )
    corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 0 rows\n"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    )
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
