"""Compare operators that avoid all-pairs joins with brute-force reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.comparison import sorted_rows, create_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.keywords import match_keywords
from tillhouse.operators.similarity import find_earlier_near_matches

BULK_SIZE = 4


@pytest.fixture(scope="module")
def groups():
    """Return a mix of singletons, small groups and many overlapping bulk groups."""
    rng = random.Random(3)
    sizes = [1] * 5 + [2, 3, 4] * 12 + [5, 7, 9] * 3 + [18, 20]
    return [sorted(rng.sample(range(22), size)) for size in sizes] + [
        [50],
        [60, 61],
        [0, 62],
    ]


def create_membership_df(spark, groups):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return create_df(spark, "group int, item int", rows)


def frequent_subsets(groups, size, min_support):
    counts = Counter(subset for group in groups for subset in combinations(group, size))
    return {subset: count for subset, count in counts.items() if count >= min_support}


def create_skewed_groups(spark):
    """Create two groups of five billion item pairs each, plus a third that shares one pair."""
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id div 2 AS item"
    )
    return large_groups_df.union(spark.sql("VALUES (7L, 10L), (7L, 20L)"))


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain_nodes = random.Random(4).sample(range(300), 300)
    hub_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        (2001, 2002),
        (2002, 2000),
        (2000, 2001),
        (7000, 7000),
    ]
    roots_df = connected_components(create_df(spark, "a int, b int", edges * 2))
    assert dict(sorted_rows(roots_df)) == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1400), 1500], 1000),
        **dict.fromkeys([2001, 2002], 2000),
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_near_matches_handle_repeated_characters_and_skew(spread_spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaб🎁", k=rng.randint(1, 6))) for _ in range(200)] + [
        "aaб"
    ] * 100
    rng.shuffle(texts)
    rows = [(rng.randrange(2), row_id, text) for row_id, text in enumerate(texts)]
    expected = []
    for scope, row_id, text in rows:
        candidates = [
            (n, edit_distance(text, t)) for s, n, t in rows[:row_id] if s == scope
        ]
        near_matches = [match for match in candidates if match[1] <= 1]
        if near_matches:
            expected.append((scope, row_id, *near_matches[0], len(near_matches)))
    df = create_df(spread_spark, "s int, id int, t string", rows)
    assert sorted_rows(find_earlier_near_matches(df, ["s"], "id", "t")) == sorted(
        expected
    )


def test_keywords_of_any_length_match_as_substrings_without_duplicates(spark):
    texts = [
        "",
        "a",
        "Banana",
        "STEAM iron",
        "Квас 🎁",
        "Pâté",
        "a.*b",
        "x" * 3000 + "tea",
    ]
    keywords = [
        "",
        "A",
        "an",
        "ana",
        "TEA",
        "m i",
        "КВАС",
        "🎁",
        "pate",
        ".*",
        "bananas",
        "on",
    ]
    matches_df = match_keywords(
        create_df(spark, "name string", zip(texts)),
        "name",
        create_df(spark, "keyword string", zip(keywords)),
    )
    assert sorted_rows(matches_df) == sorted(
        (text, keyword)
        for text in texts
        for keyword in keywords
        if keyword.lower() in text.lower()
    )
