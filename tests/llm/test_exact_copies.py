"""Tests for exact deduplication using polynomial fingerprints."""

import re

import pytest

from barmill.llm import queries
from barmill.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from barmill.llm.rows import row_key
from barmill.llm.statements import EXACT_COPY_GROUPS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    read_documents,
    make_edge_case_documents,
    random_text,
)
from tests.llm.statements import run_statement


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_reference_sql(spark, folder, medium_dir, empty):
    rows = [] if empty else read_documents(medium_dir) + make_edge_case_documents()
    write_data_dir(folder, documents=make_document_table(rows))
    result = queries.exact_duplicate_groups(spark, folder).toArrow()
    assert_same_rows(result, run_statement(EXACT_COPY_GROUPS_SQL, folder, "documents"))


def test_fingerprint_is_independent_of_chunk_size(spark):
    texts_df = documents(spark, make_edge_case_documents()).select(row_key(), "text")
    assert to_multiset(compute_fingerprints(texts_df, 97)) == to_multiset(
        compute_fingerprints(texts_df, 1 << 20)
    )


def test_resolves_fingerprint_collisions(spark, as_if_huge):
    shared_text = random_text(20, 0)
    rows = [(doc_id, f"{doc_id % 3}{shared_text}{doc_id % 5}") for doc_id in range(60)]
    result_df = find_exact_duplicates(
        documents(spark, rows), chunk_bytes=50, primes=[2]
    )
    expected = [(doc_id, doc_id % 15, 4, doc_id < 15) for doc_id in range(60)]
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(expected)


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is None, row[0]),
        reverse=True,
    )
    expected_by_text = {
        re.sub(r"[ \t-\r]+", " ", text or ""): (doc_id, text) for doc_id, text in rows
    }
    assert to_multiset(drop_exact_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, list(expected_by_text.values()))
    )


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    source_orders = enumerate(["abc", "cba", "bac"])
    rows = [
        (doc_id, f"text {doc_id}", source, {"seen": 1})
        for doc_id, order in source_orders
        for source in order
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, notes map<string, int>"
    )
    assert to_multiset(
        drop_exact_duplicates(docs_df).select("doc_id", "source")
    ) == to_multiset([(0, "a"), (1, "a"), (2, "a")])
