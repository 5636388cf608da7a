"""Test the built-in corpus queries against their reference SQL and on empty tables."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import write_corpus
from traceloom.llm import queries, queries_sql

QUERIES_WITH_SQL = [
    (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
]
QUERIES_WITHOUT_SQL = [
    queries.pseudonymized_documents,
    queries.document_token_counts,
    queries.source_mix,
    queries.toxicity_scores,
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[q.__name__ for q, _ in QUERIES_WITH_SQL],
)
@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_results_match_reference_sql(
    spark, data_root, odd_corpus, data_set, query, statement
):
    data_dir = odd_corpus if data_set == "odd" else data_root / data_set
    expected_columns, expected_rows = run_sql(data_dir, statement)
    result_df = query(spark, str(data_dir))
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.mark.parametrize(
    "query", [*(query for query, _ in QUERIES_WITH_SQL), *QUERIES_WITHOUT_SQL]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, str(write_corpus(tmp_path, []))).collect() == []


@pytest.mark.parametrize(
    "query", [queries.pseudonymized_documents, queries.benchmark_contamination]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, odd_corpus, capsys, query
):
    query(spark, str(odd_corpus)).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in "Python Arrow Pandas Cartesian NestedLoop".split()
    )
