"""All URLs in these tests are synthetic."""

from collections import Counter
from itertools import product
from math import exp, log
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_ordered_by_id, make_docs_df, make_text_df
from traceloom.llm.segmentation import segment_names, viterbi, compute_word_frequencies
from traceloom.llm.url_filter import UrlRule, classify_urls, train_url_model

LABELLED_URLS = {
    "https://luckycasino.test/bonus": ("lucky casino test bonus", True),
    "https://poker-bonus.test/casino/poker": ("poker bonus test casino poker", True),
    "https://sexcasino.test/sex": ("sex casino test sex", True),
    "https://citylibrary.test/news": ("city library test news", False),
    "https://gardennews.test/lucky": ("garden news test lucky", False),
}
CORPUS = ["The city library of Essex has garden news.", "The news of the city", None]


def make_pages_df(spark, rows):
    return make_text_df(spark, rows).toDF("page_id", "url")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(url, is_blocked) for url, (_, is_blocked) in LABELLED_URLS.items()] * 2 + [
        ("a://b", None)
    ]
    labelled_df = spark.createDataFrame(rows, "url string, is_blocked boolean")
    return train_url_model(
        labelled_df, compute_word_frequencies(make_docs_df(spark, CORPUS))
    )


def test_viterbi_matches_brute_force_segmentation():
    rng = Random(7)
    for _ in range(200):
        name = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        tokens = ("".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(6))
        lexicon = {token: -rng.uniform(1, 14) for token in tokens}

        def score(words):
            return sum(
                lexicon.get(word, log(1e-6 * 0.1 ** len(word))) for word in words
            )

        spans = product(range(len(name) + 1), repeat=2)
        known_spans = [
            (start, end, lexicon[name[start:end]])
            for start, end in spans
            if name[start:end] in lexicon
        ]
        actual = viterbi(name, known_spans)
        separator_combos = product(["", " "], repeat=len(name))
        best_score = max(
            score("".join(map("".join, zip(name, seps))).split())
            for seps in separator_combos
        )
        assert "".join(actual) == name and score(actual) == pytest.approx(best_score)


def test_segments_names_using_corpus_vocabulary(spark):
    names_df = make_docs_df(
        spark, ["thecitynews", "essexzzz", "qqqofzzz", "", None]
    ).toDF("number", "name")
    segmented_rows = segment_names(
        names_df, compute_word_frequencies(make_docs_df(spark, CORPUS))
    ).collect()
    assert {" ".join(row.words) for row in segmented_rows} == {
        "the city news",
        "essex zzz",
        "qqqofzzz",
    }


def test_scores_unseen_hosts_with_naive_bayes(spark, model):
    urls = [
        "http://PokerCasino7.test/%62onus?q=news",
        "http://essexnews.test/citygarden",
    ]
    classified_rows = (
        classify_urls(make_pages_df(spark, enumerate(urls)), model)
        .orderBy("page_id")
        .collect()
    )
    assert [(" ".join(row.words), row.verdict) for row in classified_rows] == [
        ("poker casino test bonus", "block"),
        ("essex news test city garden", "allow"),
    ]
    word_counts = {True: Counter(), False: Counter()}
    for text, is_blocked in LABELLED_URLS.values():
        word_counts[is_blocked].update(text.split())
    vocab = word_counts[True] + word_counts[False]

    def log_likelihood(words, class_counts):
        return sum(
            log((class_counts[w] + 1) / (class_counts.total() + len(vocab)))
            for w in words
            if w in vocab
        )

    for row in classified_rows:
        odds = 4 / 3 * exp(log_likelihood(row.words, word_counts[True]))
        odds /= exp(log_likelihood(row.words, word_counts[False]))
        assert row.block_probability == pytest.approx(odds / (1 + odds))


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "site.test", "/en/"),
        UrlRule("allow", "www.site.test", "/en/"),
    ]
    expected = {
        "https://casinobonus.test/": ("test/", "allow"),
        "https://A.SITE.test/en/x#y": ("site.test/en/", "block"),
        "https://www.site.test/en/": ("www.site.test/en/", "allow"),
        "https://website.test/en/": ("test/", "allow"),
        "https://site.test/EN/": ("test/", "allow"),
        "https://site.test?next=x://site.test/en/": (None, "allow"),
        "https://site.test:80/en/": (None, "allow"),
    }
    result_df = classify_urls(make_pages_df(spark, enumerate(expected)), model, rules)
    assert list(
        zip(
            collect_ordered_by_id(result_df, "rule"),
            collect_ordered_by_id(result_df, "verdict"),
        )
    ) == list(expected.values())


def test_handles_malformed_rows_and_column_name_collisions(spark, model):
    long_text = "é" * 20_000
    rows = [
        (1, None),
        (1, None),
        (None, "no scheme"),
        (2, "://"),
        (2, f"x://É{long_text}/a\nb"),
    ]
    pages_df = make_pages_df(spark, rows).withColumns(
        {name: F.lit(0) for name in ("host", "name", "key")}
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, model), "page_id", "host", "path", "rule", "verdict"
    ) == [
        *((page_id, "", "", None, "allow") for page_id in (None, 1, 1, 2)),
        (2, f"É{long_text}", "/a\nb", None, "allow"),
    ]


def test_handles_empty_tables(spark):
    labelled_df = spark.createDataFrame([], "url string, is_blocked boolean")
    model = train_url_model(
        labelled_df, compute_word_frequencies(make_docs_df(spark, []))
    )
    assert collect_ordered_by_id(
        classify_urls(make_pages_df(spark, [(0, "a://b")]), model), "block_probability"
    ) == [0.5]
    assert classify_urls(make_pages_df(spark, []), model).collect() == []
