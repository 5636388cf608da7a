"""Build a training mix from raw documents: filter, deduplicate, decontaminate, weight the sources.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.llm.columns import count_words, pack_row, text_or_empty, unpack_row
from traceloom.llm.decontamination import mark_contamination
from traceloom.llm.exact_dedup import mark_exact_duplicates
from traceloom.llm.jaccard_join import find_near_duplicate_groups
from traceloom.llm.mixing import plan_mix, explode_copies
from traceloom.llm.queries import read_table, round_robin_weights, toxicity_model
from traceloom.llm.toxicity import score_toxicity
from traceloom.scaling.scratch import (
    new_scratch_path,
    materialize,
    scratch_scope,
    write_table,
)
from traceloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity model. Empty texts score lowest."""
    scored_df = score_toxicity(_pack_extra_columns(docs), toxicity_model(spark, sf_dir))
    return _unpack_extra_columns(scored_df.filter("predicted = 0"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return _unpack_extra_columns(
        mark_exact_duplicates(_pack_extra_columns(docs)).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group; null ids sort last.

    Texts without words never match other documents. Ties on id are broken by a hash of the text,
    and rows with the same id and hash are deduplicated.
    """
    text_hash = F.xxhash64(text_or_empty("text")).alias("text_hash")
    key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", text_hash)
    keyed_df = _pack_extra_columns(docs).withColumn("key", key)
    groups_df = find_near_duplicate_groups(keyed_df, id_col="key")
    key_counts_df = groups_df.groupBy(
        "key", F.expr("key = component_id AS stays")
    ).count()
    duplicate_keys_df = materialize(key_counts_df.filter("NOT stays OR count > 1"))
    deduped_df = keyed_df.join(
        duplicate_keys_df.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return _unpack_extra_columns(
        keyed_df.join(duplicate_keys_df, "key", "left_anti").unionByName(deduped_df),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% overlap with the dataset's benchmark table."""
    marked_df = mark_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(marked_df.filter("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering copies in `epoch`. Drops texts without words."""
    sized_df = docs.select(
        pack_row(), "doc_id", "source", count_words("text").alias("size")
    )
    return unpack_row(
        explode_copies(plan_mix(sized_df, round_robin_weights(docs))), ["epoch"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared scratch directory and read back for the
    next stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="the new Parquet table for the mix")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.target)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in `others` so operators cannot overwrite it."""
    extra_columns = F.struct("*").withField("text", F.lit("")).alias("others")
    return docs.select("doc_id", "text", extra_columns)


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack `packed_df` to exactly the columns of `docs`."""
    columns = (
        packed_df.text if name == "text" else packed_df.others[name]
        for name in docs.columns
    )
    return packed_df.select(*columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
