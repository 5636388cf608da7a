from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, make_text_df
from traceloom.llm.exact_dedup import mark_exact_duplicates


def reference_dedup(rows):
    def normalize(text):
        return (text or "").encode().lower()

    group_sizes = Counter(normalize(text) for _, text in rows)
    kept_index_by_text = {}
    for index in sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0)
    ):
        kept_index_by_text[normalize(rows[index][1])] = index
    for index, (doc_id, text) in enumerate(rows):
        kept_index = kept_index_by_text[normalize(text)]
        yield doc_id, rows[kept_index][0], group_sizes[
            normalize(text)
        ], kept_index == index


@pytest.mark.parametrize("max_part_bytes", [1, 3_000, 2**24])
def test_duplicate_groups_are_independent_of_partition_size(spark, max_part_bytes):
    rng = Random(1)
    # Texts that end or differ just before, at and just after a radix digit boundary.
    prefixes = [
        "é" * (n_bytes // 2) + "a" * (n_bytes % 2)
        for n_bytes in (127, 128, 129, 384, 1152, 1153)
    ]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", "a", "A", "b", "\x00", "É", "é")
    ]
    rows = list(enumerate(rng.choices(texts + EDGE_CASE_TEXTS, k=200) + ["hot"] * 100))
    rows += [
        rows[-1],
        rows[3],
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (5, "other"),
    ]
    marked_df = mark_exact_duplicates(
        make_text_df(spark, rows), max_part_bytes=max_part_bytes
    )
    assert_same_rows(marked_df.drop("text").collect(), reference_dedup(rows))


def test_partitions_can_span_arrow_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 3)
    try:
        rows = list(enumerate("aaaaaaabbcdddd"))
        marked_rows = (
            mark_exact_duplicates(make_text_df(spark, rows)).drop("text").collect()
        )
    finally:
        spark.conf.unset(conf_key)
    assert_same_rows(marked_rows, reference_dedup(rows))


def test_supports_case_sensitive_matching(spark):
    marked_df = mark_exact_duplicates(
        make_docs_df(spark, ["a", "A", "a"]), ignore_ascii_case=False
    )
    assert collect_sorted_rows(marked_df, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_preserves_extra_columns_unless_overwritten_by_output_columns(spark):
    extra_columns = {
        name: F.lit(name) for name in ("row", "digit", "parent", "a.b", "KEPT")
    }
    marked_df = mark_exact_duplicates(
        make_docs_df(spark, ["a"]).withColumns(extra_columns)
    )
    assert marked_df.collect() == [
        (0, "a", "row", "digit", "parent", "a.b", 0, 1, True)
    ]
