"""Identify a text's language hierarchically: first the family, then the language within it.

The family is predicted by one-vs-rest linear support vector machines (SVMs). Within a family, a
one-vs-one SVM is trained on each pair of languages, so that it learns the features that distinguish
closely related languages. The language with the most pairwise votes is the prediction.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    map_from_arrays,
    struct,
    when,
)

from tillhouse.llm.batches import rebatch_by_size, map_groups
from tillhouse.llm.documents import uniform_hash, coalesce_to_empty
from tillhouse.llm.shipping import distribute_library
from tillhouse.llm.svm import SparseFeatures, gram_features, train_svm
from tillhouse.operators.sets import top_n_per_key
from tillhouse.runtime.scratch import materialize_to_parquet

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. An unlisted language is its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

MAX_CLASSIFIERS = 512
"""Caps the broadcast model at 64 MB. Label sets that need more classifiers are rejected."""

EXCERPT_WORDS = (2, 8)
"""Word counts of the excerpts that augment each example, to improve accuracy on short texts."""

SCORE_SCALE = 3.0
"""Log odds per unit of SVM margin."""

EXTRA_SAMPLES = 32
"""Texts sampled beyond twice a language's quota, so small quotas fill despite sampling variance."""

BATCH_BYTES = 1 << 17

_CLASSIFIER_SCHEMA = pa.schema(
    {"machine": pa.int64(), "weights": pa.list_(pa.float32())}
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``machines`` maps (positive, negative) language groups to SVM weights."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score (family confidence * lowest pairwise confidence)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(texts.is_valid())
        if not self.families or not len(valid_rows):
            return languages, scores
        features = gram_features(texts.take(valid_rows))
        family_indices, scores[valid_rows] = self._choose_families(features)
        for index in np.unique(family_indices):
            family = self.families[index]
            rows = np.flatnonzero(family_indices == index)
            language_indices, confidence = self._hold_duels(family, features.take(rows))
            languages[valid_rows[rows]] = np.array(family, object)[language_indices]
            scores[valid_rows[rows]] *= confidence
        return languages, scores

    def _choose_families(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        margins = np.zeros((len(self.families), len(features.offsets) - 1))
        for index, split in enumerate(_one_vs_rest_splits(self.families)):
            margins[index] = features.margins(self.machines[split])
        odds = np.exp(SCORE_SCALE / 2 * (margins - margins.max(axis=0)))
        return margins.argmax(axis=0), 1 / odds.sum(axis=0)

    def _hold_duels(
        self, family: LanguageGroup, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        pairwise_probs = np.ones((len(family), len(family), len(features.offsets) - 1))
        for i, j in combinations(range(len(family)), 2):
            margins = features.margins(self.machines[(family[i],), (family[j],)])
            pairwise_probs[i, j] = (1 + np.tanh(SCORE_SCALE * margins / 2)) / 2
            pairwise_probs[j, i] = 1 - pairwise_probs[i, j]
        votes = (pairwise_probs > 0.5).sum(axis=1)
        min_probs = pairwise_probs.min(axis=1)
        language_indices = (votes + min_probs / 2).argmax(axis=0)
        return (
            language_indices,
            min_probs[language_indices, np.arange(len(language_indices))],
        )


def train_language_model(
    documents: DataFrame,
    max_examples: int = 4000,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    cost: float = 2.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample of ``(text, lang)`` rows, fitting each classifier in its own task.

    The sample contains at most ``max_examples`` untruncated texts, with an equal quota for each
    language. Rows with no label or no letters are dropped, and duplicate rows count once.
    If no rows remain, the model always predicts ``und``.
    """
    examples_df = materialize_to_parquet(
        _sample_per_language(documents, max_examples, seed)
    )
    languages_by_family = defaultdict(list)
    for (language,) in sorted(examples_df.select("lang").distinct().collect()):
        languages_by_family[family_by_language.get(language, (language,))].append(
            language
        )
    families = tuple(map(tuple, languages_by_family.values()))
    one_vs_one_splits = [
        ((first,), (second,))
        for family in families
        for first, second in combinations(family, 2)
    ]
    splits = [*_one_vs_rest_splits(families), *one_vs_one_splits]
    if len(splits) > MAX_CLASSIFIERS:
        raise ValueError(f"these languages need more than {MAX_CLASSIFIERS} machines")
    if not splits:
        return LanguageModel(families, {})

    def train_classifier(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("text", "ascending"), ("sign", "ascending")]
        )
        texts, signs = _augment_with_excerpts(sorted_examples)
        features = SparseFeatures.stack(map(gram_features, _iter_text_batches(texts)))
        weights = train_svm(features, signs, cost).astype(np.float32)
        return pa.table([examples["machine"][:1], [weights]], schema=_CLASSIFIER_SCHEMA)

    label_assignments = pa.Table.from_pylist(
        [
            {"lang": language, "machine": classifier_id, "sign": sign}
            for classifier_id, split in enumerate(splits)
            for group, sign in zip(split, (1, -1))
            for language in group
        ]
    )
    training_df = examples_df.join(
        broadcast(documents.sparkSession.createDataFrame(label_assignments)), "lang"
    )
    partitioned_df = training_df.repartition(len(splits), "machine")
    weights = (
        map_groups(partitioned_df, ["machine"], train_classifier, _CLASSIFIER_SCHEMA)
        .toArrow()
        .sort_by("machine")
    )
    return LanguageModel(families, dict(zip(splits, weights["weights"].to_numpy())))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on each row's full ``text``.

    Existing columns with these names are overwritten and all others are preserved. Text that is
    null or has no letters gets ``und`` with a score of 0. Ties go to the language that sorts first.
    Rows are classified independently, so duplicates get the same result and empty input returns
    no rows.
    """
    predictions_df = _with_prediction(documents, model)
    row_struct = col("whole").withField("lang_pred", col("guess.lang_pred"))
    return predictions_df.select(
        row_struct.withField("score", col("guess.score")).alias("w")
    ).select("w.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    is_confident = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return _with_prediction(documents, model).where(is_confident).select("whole.*")


def _with_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    distribute_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = map(broadcast_model.value.predict, _iter_text_batches(texts))
        columns = [np.concatenate(chunks) for chunks in zip(*predictions)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return documents.select(
        struct("*").alias("whole"),
        predict_language(_text_with_letters()).alias("guess"),
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    for batch in rebatch_by_size(
        [pa.record_batch({"text": texts})], "text", BATCH_BYTES
    ):
        yield batch["text"]


def _text_with_letters() -> Column:
    """Return the text as valid UTF-8, or null if it contains no letters."""
    return when(
        coalesce_to_empty().rlike(r"\p{L}"), make_valid_utf8(coalesce_to_empty())
    ).alias("text")


def _one_vs_rest_splits(
    families: tuple[LanguageGroup, ...],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    if len(families) < 2:
        return []
    languages = [language for family in families for language in family]
    return [
        (family, tuple(language for language in languages if language not in family))
        for family in families
    ]


def _sample_per_language(
    documents: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    labelled_df = documents.select(
        col("lang").cast("string"), _text_with_letters()
    ).dropna()
    hashed_df = labelled_df.withColumn("ticket", uniform_hash(seed, "text"))
    # Duplicates share a hash and yield one example, so the sampling rate must use distinct counts.
    distinct_counts = dict(
        hashed_df.groupBy("lang")
        .agg(count_distinct("ticket"))
        .take(MAX_CLASSIFIERS + 1)
    )
    if len(distinct_counts) > min(MAX_CLASSIFIERS, max_examples):
        raise ValueError("there are too many different labels to learn them all")
    quota = max_examples // max(1, len(distinct_counts))
    # Pre-filter by hash to avoid sorting and shuffling a full quota of texts in every partition.
    sampling_rates = map_from_arrays(
        lit(list(distinct_counts)).cast("array<string>"),
        lit(
            [(2 * quota + EXTRA_SAMPLES) / count for count in distinct_counts.values()]
        ).cast("array<double>"),
    )
    candidates_df = hashed_df.where(
        col("ticket") < sampling_rates[col("lang")]
    ).distinct()
    return top_n_per_key(candidates_df, ["lang"], ["ticket"], quota, "place").select(
        "lang", "text"
    )


def _augment_with_excerpts(examples: pa.Table) -> tuple[pa.Array, np.ndarray]:
    rng, texts = np.random.default_rng(0), []
    for text in examples["text"].to_pylist():
        words = text.split()
        texts.append(text)
        for size in EXCERPT_WORDS:
            start = rng.integers(max(1, len(words) - size + 1))
            texts.append(" ".join(words[start : start + size]))
    return pa.array(texts), np.repeat(
        examples["sign"].to_numpy(), 1 + len(EXCERPT_WORDS)
    )
