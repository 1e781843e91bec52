import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import (
    assert_matches,
    connect_duckdb,
    data_dir,
    sorted_rows,
    run_sql,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    PAGE_SCHEMA,
    edge_case_documents,
    generate_text,
    write_table,
)
from tillhouse.llm import queries, sql
from tillhouse.runtime.concurrency import map_concurrently

REFERENCE_SQL = {
    queries.archive_pages: sql.ARCHIVE_PAGES,
    queries.dedup_documents: sql.DEDUP_DOCUMENTS,
    queries.dedup_lines: sql.DEDUP_LINES,
    queries.dedup_embeddings: sql.DEDUP_EMBEDDINGS,
}
QUERIES_WITHOUT_SQL = (
    queries.mix_documents,
    queries.score_documents,
    queries.tokenize_documents,
    queries.predict_languages,
    queries.extract_pages,
    queries.near_dedup_documents,
)


@pytest.fixture(scope="module", params=["delivered", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "delivered":
        return data_dir("sf0.01")
    path = tmp_path_factory.mktemp("odd corpus")
    vectors = [(n, [1.0, n / 5, (n % 3) / 2], n % 2) for n in range(40)]
    write_table(
        path,
        "embeddings",
        EMBEDDING_SCHEMA,
        [*vectors, (40, None, 0), (41, [0.0] * 3, 0)],
    )
    pages = [(n, None, [None, "é" * 499 + "e", "é" * 500][n % 3]) for n in range(12)]
    write_table(path, "pages", PAGE_SCHEMA, pages)
    notice = generate_text(0, 20).upper()
    docs_with_shared_lines = [
        (30 + n, f"{generate_text(n, 3)}\n {notice}\n{generate_text(n % 2, 20)}")
        for n in range(9)
    ]
    return write_table(
        path,
        "documents",
        DOCUMENT_SCHEMA,
        [*edge_case_documents(), *docs_with_shared_lines],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches(query(spark, folder), run_sql(folder, REFERENCE_SQL[query]))


def test_base_scores_match_reference_sql_and_model_outperforms_baseline(spark, folder):
    scores = queries.score_documents(spark, folder).toArrow()
    with connect_duckdb(folder) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        assert_matches(
            scores.drop_columns("score"), pa.table(connection.sql(sql.UNIGRAM_SCORES))
        )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_extracts_exact_articles_from_dataset_pages(spark):
    def build_expected_row(page_id, url, **page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page_id, url, text, len(text)

    folder = data_dir("sf0.1")
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    expected = sorted(build_expected_row(**row) for row in pages)
    assert sorted_rows(queries.extract_pages(spark, folder)) == expected


def test_fingerprints_are_16_hex_digits(spark, tmp_path):
    folder = write_table(
        tmp_path, "documents", DOCUMENT_SCHEMA, [(1, None), (2, " "), (3, "A  b")]
    )
    assert sorted_rows(queries.near_dedup_documents(spark, folder)) == [
        (1, "0" * 16, 1, True),
        (2, "0" * 16, 1, False),
        (3, *spark.sql("SELECT lower(hex(xxhash64('a b')))").first(), 3, True),
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in dict(
        documents=DOCUMENT_SCHEMA, pages=PAGE_SCHEMA, embeddings=EMBEDDING_SCHEMA
    ).items():
        folder = write_table(tmp_path, name, schema, [])
    results = map_concurrently(
        spark,
        lambda query: query(spark, folder).collect(),
        [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL],
    )
    assert not any(results.values())
