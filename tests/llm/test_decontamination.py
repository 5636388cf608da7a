import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs_df,
    make_text_df,
)
from tests.measuring import get_executed_plan, stored_plans
from traceloom.llm.decontamination import ContaminationRule, mark_contamination


def make_benchmark_df(spark, rows):
    return make_text_df(spark, rows).toDF("item_id", "text")


def expected_hit_words(text, items, rule):
    doc_words, hit_positions = text.split(), set()
    for item_words in map(str.split, items):
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(doc_words) - window_size + 1):
                n_matches = sum(
                    item_words[item_start + n :][:shingle_size]
                    == doc_words[doc_start + n :][:shingle_size]
                    for n in offsets
                )
                if 100 * n_matches >= rule.containment_percent * len(offsets):
                    hit_positions.update(range(doc_start, doc_start + window_size))
    return sorted(hit_positions)


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(6, 1), ContaminationRule(6, 4), ContaminationRule(8, 2, 60)],
    ids=str,
)
def test_hit_spans_match_brute_force_on_small_vocabulary(spark, rule):
    rng = Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    items = [" ".join(rng.choices("abc", k=count)) for count in (3, 5, 8, 14)]
    marked_df = mark_contamination(
        make_docs_df(spark, texts), make_benchmark_df(spark, enumerate(items)), rule
    )
    hit_positions = [
        [n for span in spans for n in range(*span)]
        for spans in collect_ordered_by_id(marked_df, "hit_spans")
    ]
    assert hit_positions == [expected_hit_words(text, items, rule) for text in texts]


def test_five_percent_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    texts = ["x " * count + "Quiz!" for count in (19, 20, 100_000)]
    benchmark_df = make_benchmark_df(
        spark, enumerate(["quiz", "x y", "x x y", "x x x x y"])
    )
    marked_df = mark_contamination(make_docs_df(spark, texts), benchmark_df)
    assert collect_sorted_rows(marked_df, "n_words", "n_hit", "contaminated") == [
        (20, 1, True),
        (21, 1, False),
        (100_001, 1, False),
    ]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(1, "p q"), (1, "p q"), (1, "r"), (None, "s"), (None, None)]
    docs_df = make_text_df(spark, rows).withColumns(
        dict.fromkeys(["key", "words", "n_hit"], F.lit("x"))
    )
    benchmark_df = make_benchmark_df(
        spark, [(5, "p q"), (5, "p q"), (4, "Q"), (None, "s"), (6, None)]
    )
    assert collect_sorted_rows(
        mark_contamination(docs_df, benchmark_df), "doc_id", "key", "n_hit", "item_ids"
    ) == [
        (None, "x", 0, ()),
        (None, "x", 1, ()),
        (1, "x", 0, ()),
        (1, "x", 2, (4, 5)),
        (1, "x", 2, (4, 5)),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contamination(
        make_docs_df(spark, ["a b c"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(marked_df, "n_words", "contaminated") == [(3, False)]


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(256)), "\u2028", "\u212a", "😀"]
    texts = [*EDGE_CASE_TEXTS, *(f"{char}P{char}{char}q{char}" for char in chars)]
    expected_words = [
        re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "") for text in texts
    ]
    marked_df = mark_contamination(
        make_docs_df(spark, texts), make_benchmark_df(spark, [(1, "(p, Q)")])
    )
    assert collect_ordered_by_id(marked_df, "n_words") == [
        len(doc_words) for doc_words in expected_words
    ]
    assert collect_ordered_by_id(marked_df, "contaminated") == [
        doc_words == ["P", "q"] for doc_words in expected_words
    ]


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Synthetic texts with deliberately invalid UTF-8.
    rows = enumerate([b"p\xff q", b"\xe2 p q", b"p \xc3 q \xf0\x9f"])
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary")
    marked_df = mark_contamination(docs_df, make_benchmark_df(spark, [(1, "p q")]))
    assert collect_sorted_rows(marked_df, "n_words", "n_hit") == [
        (2, 0),
        (3, 2),
        (4, 0),
    ]


def test_plans_avoid_regex_ranges_and_hash_each_shingle_once(spark):
    with stored_plans() as plans:
        marked_df = mark_contamination(
            make_docs_df(spark, ["a b c d"]), make_benchmark_df(spark, [(1, "b c d")])
        )
    assert [plan.count("xxhash64(words") for plan in plans if "posexplode" in plan] == [
        1,
        1,
    ]
    assert not any(r"\x00-" in plan for plan in [*plans, get_executed_plan(marked_df)])
