import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows, create_df
from tests.llm.corpora import reference_components, ascii_lower, split_words
from tillhouse.llm import components as linking
from tillhouse.llm.arrays import split_lowercase_words
from tillhouse.llm.batches import ROW_BYTES, rebatch_by_size


def test_rebatching_is_size_bounded_and_independent_of_input_batch_size():
    table = pa.table({"text": [None, "", "x" * 5000, *("y" * n for n in range(200))]})
    results = [
        list(rebatch_by_size(table.to_batches(size), "text", 1000))
        for size in (1, 7, 500)
    ]
    assert (
        results[0] == results[1] == results[2]
        and pa.Table.from_batches(results[0]) == table
    )
    for batch in results[0]:
        assert (
            sum(len(text or "") + ROW_BYTES for text in batch["text"].to_pylist()[:-1])
            < 1000
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85 "), min_size=1))
def test_lowercasing_and_word_splitting_are_ascii_only(texts):
    words, offsets = split_lowercase_words(pa.array(["left out", *texts])[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [split_words(ascii_lower(text)) for text in texts]


def test_component_labels_match_reference_union_find():
    a, b = np.random.default_rng(0).integers(500, size=(2, 400))
    expected = reference_components(500, zip(a, b))
    assert linking.label_components(500, a, b).tolist() == [
        expected.index(n) for n in expected
    ]


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_AT_ONCE", 10)
    nodes_df = create_df(
        spark, "node bigint, value bigint", [(n, -n) for n in range(42)]
    )
    edges_df = create_df(
        spark, "a bigint, b bigint", [(n, n + 1) for n in range(40)]
    ).repartition(4)
    result_df = linking.with_component_minimum(nodes_df, edges_df, "node", "value")
    assert sorted_rows(result_df) == [*((n, -40) for n in range(41)), (41, -41)]
