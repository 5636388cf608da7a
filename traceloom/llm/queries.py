"""Predefined corpus jobs over a data directory with `documents`, `labels` and `benchmark` tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.llm.columns import count_words, lower_ascii, text_or_empty
from traceloom.llm.decontamination import mark_contamination
from traceloom.llm.exact_dedup import mark_exact_duplicates
from traceloom.llm.jaccard_join import find_near_duplicate_groups
from traceloom.llm.mixing import plan_mix
from traceloom.llm.pseudonyms import pseudonymize
from traceloom.llm.token_counts import PieceVocabulary, count_tokens
from traceloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from traceloom.plans.dataset import table_path
from traceloom.scaling.ordering import RowNumber, annotate_all
from traceloom.scaling.scratch import materialize

logger = logging.getLogger(__name__)

# Spark redacts the value of any config key that contains "secret".
PSEUDONYM_KEY_SETTING = "spark.traceloom.pseudonymSecret"
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key set in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        logger.warning(
            "%s is unset: anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
        )
        key = "public trial key"
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized.withColumn("n_replaced", F.size("pii").cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = PieceVocabulary.load(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    contamination = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources ordered by name, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = sources.withColumn("is_null", F.isnull("source"))
    ranked = annotate_all(sources, ["is_null", "source"], rank=RowNumber())
    return ranked.selectExpr("source", "(rank - 1) % 3 + 1 AS weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with `round_robin_weights`, measuring document size in words."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", count_words("text").alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, round_robin_weights(doc_sizes))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a 75% split of the documents, selected by the CRC32 of `doc_id`.

    The training labels supply the positive examples, and their toxic fraction estimates the prior.
    """
    docs = read_table(spark, data_dir, "documents").filter(~_is_held_out())
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = (
        labels.select("doc_id", F.expr("int(toxic) = 1 AS is_toxic"))
        .dropna()
        .distinct()
    )
    n_toxic, n_labelled = labels.agg(F.count_if("is_toxic"), F.count("*")).first()
    # Smooth the prior towards a 10% toxic rate; this only matters with very few labels.
    return train_toxicity(
        docs, labels.filter("is_toxic"), (n_toxic + 0.1) / (n_labelled + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(lower_ascii(text_or_empty("text")), 256).alias("text_sha256")
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
