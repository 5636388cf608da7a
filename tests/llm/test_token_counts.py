from base64 import b64decode
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, words
from traceloom.llm.token_counts import ByteVocabulary, PieceVocabulary, count_tokens

FRAGMENTS = [
    " ",
    "  ",
    "\u2581",
    "\n",
    "\r",
    "a",
    "e",
    "th",
    "ing",
    "=",
    "-",
    "1",
    "<s>",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return PieceVocabulary.load(vocabulary_path)


@pytest.fixture(scope="module")
def library_counts(vocabulary_path):
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path)
    return lambda texts: [len(tokenizer.encode(text or "")) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_sentencepiece_on_arbitrary_text(
    vocabulary, library_counts, texts
):
    assert vocabulary.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_sentencepiece_on_repeated_characters_and_long_words(
    vocabulary, library_counts
):
    texts = [
        fragment * count
        for fragment in (" ", "=", "ha")
        for count in (*range(40), 255, 256, 30_000)
    ]
    texts += ["".join(words(Random(0), 20_000)), "没有空格的句子，12345。\n" * 500]
    assert vocabulary.count(pa.array(texts)).tolist() == library_counts(texts)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_level_bpe_counts_match_tiktoken(vocabulary_path, name):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = Path(vocabulary_path).with_name(name)
    rng = Random(1)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        "".join(rng.choices(FRAGMENTS + words(rng, 9), k=n)) for n in range(200)
    ] + ["=" * 999]
    counts = ByteVocabulary.load(str(path), pattern).count(pa.array(texts))
    assert counts.tolist() == [len(encoding.encode_ordinary(text)) for text in texts]


def test_invalid_utf8_bytes_count_as_replacement_character(
    spark, vocabulary, library_counts
):
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"), vocabulary)
    assert [counts_df.select("n_tokens").first()[0]] == library_counts(["a\ufffdb"])


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, data_root, vocabulary, library_counts
):
    sample_texts = pq.read_table(data_root / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    docs_df = make_docs_df(spark, texts).withColumn("n_tokens", F.lit("stale"))
    counts_df = count_tokens(docs_df.union(docs_df), vocabulary, limit=1)
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [
        (doc_id, len((text or "").encode()), n_tokens, n_tokens > 1)
        for doc_id, (text, n_tokens) in enumerate(zip(texts, library_counts(texts)))
        for _ in range(2)
    ]
