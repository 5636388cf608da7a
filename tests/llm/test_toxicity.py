from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs_df,
    insulting,
    prose,
    write_corpus,
)
from traceloom.llm.queries import read_table, toxicity_scores
from traceloom.llm.toxicity import score_toxicity, train_toxicity


def generate_toxicity_texts(seed, count):
    """Generate `count` texts, of which every fifth is toxic."""
    rng = Random(seed)
    return [
        (prose if n % 5 else insulting)(rng, rng.randint(20, 200)) for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only a third of the toxic texts labelled as positive.

    Both the positive and unlabelled sets exceed their sample limits and are downsampled.
    """
    docs_df = make_docs_df(spark, generate_toxicity_texts(0, 1_500) + EDGE_CASE_TEXTS)
    positives_df = docs_df.filter("doc_id % 15 = 0 AND doc_id < 1500")
    return train_toxicity(
        docs_df.union(docs_df),
        positives_df,
        0.2,
        max_positives=90,
        max_unlabelled=1_200,
    )


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(spark, model):
    predictions = collect_ordered_by_id(
        score_toxicity(make_docs_df(spark, generate_toxicity_texts(1, 500)), model),
        "predicted",
    )
    assert np.mean(np.array(predictions) == (np.arange(500) % 5 == 0)) >= 0.98


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    text_with_toxic_suffix = (
        prose(Random(0), 30_000) + f" “{'… '.join(TOXIC_WORDS).upper()}”" * 200
    )
    docs_df = make_docs_df(
        spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix]
    ).withColumn("score", F.lit("stale"))
    scores = collect_ordered_by_id(score_toxicity(docs_df, model), "score")
    assert 0 < scores[0] == min(scores) and max(scores[:-1]) < 0.3 < scores[-1] <= 1


def test_scores_equal_prior_without_positive_examples(spark):
    docs_df = make_docs_df(spark, ["a", None])
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, docs_df.limit(0), 0.1))
    assert collect_ordered_by_id(scored_df, "score") == pytest.approx([0.1, 0.1])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "web")
        for doc_id, text in enumerate(generate_toxicity_texts(2, 300))
    ]
    toxic_ids = set(range(0, 300, 5))
    flipped_toxic_ids = toxic_ids ^ {
        doc_id for doc_id in range(300) if crc32(str(doc_id).encode()) % 4 == 2
    }
    original_scores, flipped_scores = (
        collect_sorted_rows(
            toxicity_scores(spark, str(write_corpus(tmp_path / name, rows, ids)))
        )
        for name, ids in (("true", toxic_ids), ("flipped", flipped_toxic_ids))
    )
    assert original_scores == flipped_scores


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
