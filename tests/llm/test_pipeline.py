from collections import Counter
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    replace_random_words,
    make_text_df,
    insulting,
    prose,
    write_corpus,
)
from traceloom.llm.queries import read_table
from traceloom.scaling.scratch import materialize


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    rng = Random(8)
    texts = {
        n: (prose if n % 5 else insulting)(rng, rng.randint(80, 160))
        for n in range(300)
    }
    benchmark_item = prose(rng, 30)
    texts |= {
        301: texts[1].replace("a", "A"),
        302: replace_random_words(rng, texts[2], 1),
        303: f"{prose(rng, 200)} {benchmark_item}",
        304: f"{prose(rng, 30_000)} {benchmark_item}",
        306: None,
        307: "",
        None: prose(rng, 50),
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    toxic_ids = range(0, 300, 5)
    data_dir = str(
        write_corpus(tmp_path, [*rows, rows[3]], toxic_ids, [benchmark_item])
    )
    colliding_columns = (
        "score predicted kept key row others size contaminated copies".split()
    )
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        {name: F.lit(7) for name in colliding_columns}
    )

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, [1, 3, 306], [302], [303]]
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert count_doc_ids(docs_df) - count_doc_ids(filtered_df) == Counter(
            expected_dropped_ids
        )
        assert (
            filtered_df.columns == docs_df.columns
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        docs_df = filtered_df

    def count_words_by_source(df):
        n_words = F.expr("sum(regexp_count(text, '[^ ]+'))")
        return dict(df.groupBy("source").agg(n_words).collect())

    mix_df = materialize(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    source_sizes = count_words_by_source(docs_df)
    sampled_sizes = count_words_by_source(mix_df)
    assert (
        mix_df.columns == [*docs_df.columns, "epoch"]
        and max(count_doc_ids(mix_df).values()) <= 3
    )
    assert sampled_sizes != source_sizes and all(
        sampled_sizes[source] <= 3 * size for source, size in source_sizes.items()
    )


def test_near_dedup_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (4, "a  b"),
        (4, "a  b"),
        (4, "c"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = corpus_pipeline.drop_near_copies(
        spark, make_text_df(spark, rows), "unused"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "d"),
        (4, "a  b"),
        (4, "c"),
        (5, None),
        (6, ""),
    ]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, str(write_corpus(tmp_path, []))).collect() == []
