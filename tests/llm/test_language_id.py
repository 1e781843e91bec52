import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import data_dir, sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_df_with_extra_columns,
    edge_case_documents,
    generate_text,
)
from tillhouse.llm import language_id, queries
from tillhouse.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tillhouse.llm.svm import gram_features, train_svm


def make_labelled_rows(seeds):
    return [
        (seed, generate_text(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df_with_extra_columns(
            spark, [*make_labelled_rows(range(40)), *edge_case_documents()]
        )
    )


def test_features_have_unit_norm_and_ignore_case_non_letters_and_adjacent_rows():
    batch_features = gram_features(pa.array(["x", "Ab, 12 ÉC!", ""]))
    expected = gram_features(pa.array(["ab éc"]))
    actual = batch_features.take(np.array([1]))
    assert all(np.array_equal(left, right) for left, right in zip(expected, actual))
    assert np.add.reduceat(
        batch_features.values**2, batch_features.offsets[:-1]
    ) == pytest.approx(1)


def test_svm_converges_to_loss_minimum():
    features = gram_features(
        pa.array([generate_text(n, 3, "en" if n % 2 else "de") for n in range(60)])
    )
    labels, cost = np.resize([-1, 1], 60), 2.0
    weights = train_svm(features, labels, cost, epochs=300, tolerance=1e-7)
    dual_coefs = (
        2 * cost * labels * np.maximum(0, 1 - labels * features.margins(weights))
    )
    terms = np.repeat(dual_coefs, np.diff(features.offsets)) * features.values
    stationary_weights = np.append(
        np.bincount(features.columns, terms, len(weights) - 1), dual_coefs.sum()
    )
    np.testing.assert_allclose(weights, stationary_weights, atol=1e-4)


def test_trains_one_vs_one_classifiers_only_within_language_families(model):
    assert model.families == (("de", "en"), ("es", "fr"), ("ru",))
    one_vs_one_pairs = [
        classes for classes in model.machines if len(classes[0] + classes[1]) == 2
    ]
    assert (
        one_vs_one_pairs == [(("de",), ("en",)), (("es",), ("fr",))]
        and len(model.machines) == 5
    )


def test_predicts_language_of_unseen_documents_from_full_text(model):
    _, texts, languages = zip(*make_labelled_rows(range(100, 130)))
    mostly_spanish = f"{generate_text(0, 2000, 'de')} {generate_text(0, 20_000, 'es')}"
    predicted, scores = model.predict(pa.array([*texts, mostly_spanish]))
    assert (
        predicted.tolist() == [*languages, "es"]
        and 0.8 < scores.min() <= scores.max() <= 1
    )


def test_edge_cases_preserve_columns_and_text_without_letters_is_undetermined(
    spark, model
):
    documents_df = create_df_with_extra_columns(
        spark, [*edge_case_documents(), (30, "12 + 3 = 🙂"), (31, "漢字")]
    )
    identified_df = identify_languages(documents_df, model)
    assert identified_df.columns == [*documents_df.columns, "lang_pred"]
    assert sorted_rows(identified_df.drop("score", "lang_pred")) == sorted_rows(
        documents_df.drop("score")
    )
    undetermined_df = identified_df.where("lang_pred = 'und'")
    assert sorted_rows(undetermined_df, "doc_id", "score") == [
        (n, 0) for n in (21, 22, 23, 30)
    ]

    dropped_rows = set(sorted_rows(documents_df)) - set(
        sorted_rows(drop_unidentified(documents_df, model))
    )
    assert (
        {21, 22, 23, 30, 31}
        <= {row[0] for row in dropped_rows}
        <= {21, 22, 23, 25, 30, 31, None}
    )


def test_sample_is_bounded_and_keeps_rare_language(spark):
    rows = [(n, generate_text(n, 9), "en") for n in range(300)] + [
        (300, generate_text(0, 9, "fr"), "fr")
    ]
    sample_df = language_id._sample_per_language(
        create_df_with_extra_columns(spark, rows), max_examples=20, seed=0
    )
    assert sorted_rows(sample_df.groupBy("lang").count()) == [("en", 10), ("fr", 1)]


def test_heavily_duplicated_language_is_not_undersampled(spark):
    rows = [
        (n, generate_text(n, 9, lang), lang) for lang in ("en", "fr") for n in range(30)
    ]
    duplicates_df = spark.range(100_000).selectExpr(
        "'encore une fois' AS text", "'fr' AS lang"
    )
    documents_df = (
        create_df_with_extra_columns(spark, rows)
        .select("text", "lang")
        .union(duplicates_df)
    )
    sample_df = language_id._sample_per_language(documents_df, max_examples=20, seed=0)
    assert sorted_rows(sample_df.groupBy("lang").count()) == [("en", 10), ("fr", 10)]
    assert train_language_model(documents_df, max_examples=20).families == (
        ("en",),
        ("fr",),
    )


def test_quota_of_one_samples_every_language(spark):
    rows = [(n, f"text {n}", f"language {n % 40}") for n in range(2000)]
    sample_df = language_id._sample_per_language(
        create_df_with_extra_columns(spark, rows), max_examples=40, seed=0
    )
    assert sorted_rows(sample_df.groupBy("lang").count(), "count") == [(1,)] * 40


@pytest.mark.parametrize("label, answer", [(None, ("und", 0)), ("xx", ("xx", 1))])
def test_handles_zero_or_one_training_language(spark, label, answer):
    documents_df = create_df_with_extra_columns(spark, [(1, "some words", label)])
    identified_df = identify_languages(documents_df, train_language_model(documents_df))
    assert sorted_rows(identified_df, "lang_pred", "score") == [answer]


def test_held_out_accuracy_meets_threshold(spark):
    input_dir = data_dir("sf0.01")
    predictions = queries.predict_languages(spark, input_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pq.read_table(f"{input_dir}/documents.parquet").to_pandas()
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
