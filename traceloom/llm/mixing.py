"""Mix sources to target weights by sampling whole documents with subset-sum fitting.

Each source is first repeated for as many full epochs as its target allows. For the remaining
budget, documents are stratified by exact length, a knapsack solver picks the sample size of each
stratum, and a seeded hash selects the documents. The solver only needs the counts: a source of n
tokens has fewer than sqrt(2n) distinct lengths, regardless of its document count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traceloom.llm.columns import pack_row, unpack_row
from traceloom.llm.knapsack import fit_budget
from traceloom.scaling.limits import get_shuffle_partitions
from traceloom.scaling.scratch import materialize

_STRATUM_KEY = ["source", "size"]
_CELL_KEY = [*_STRATUM_KEY, "lot"]
_SAMPLING_HASH_BITS = 62


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size_col: str = "size",
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
    knapsack_tokens: int = 2**17,
) -> DataFrame:
    """Add per-source `source_size` and `target`, and per-row `copies` and `taken` (in tokens).

    `size_col` holds each document's token count, and `weights` has `source_col` and `weight`. The
    `budget` (default: the corpus size) is split across sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources. The
    last `knapsack_tokens` of each target are fitted by dynamic programming.

    Null is treated as a regular source. Sources without a positive weight and documents with a
    null or zero size are never sampled. Duplicate rows count as separate documents. Sampling
    depends only on `seed` and the ids; rows with the same id, source and size are interchangeable.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col(source_col).cast("string").alias("name")).alias("source")
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col), 64 - _SAMPLING_HASH_BITS
    )
    rows = docs.select(
        pack_row(),
        source,
        F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        sampling_hash.alias("ticket"),
        # Bucket by hash range to avoid skew: a very common length is ranked across many tasks.
        F.shiftright(
            sampling_hash,
            _SAMPLING_HASH_BITS - get_shuffle_partitions(docs).bit_length(),
        ).alias("lot"),
    )
    bucket_counts = materialize(
        rows.groupBy(_CELL_KEY).agg(F.count("*").alias("n_docs"))
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(source)
        .agg(F.expr("double(sum(weight)) weight"))
    )
    targets = _compute_source_targets(bucket_counts, weights, budget, max_epochs)
    quotas = _allocate_quotas(
        bucket_counts,
        _fit_source_budgets(bucket_counts, targets, knapsack_tokens, seed),
    )

    rank = F.row_number().over(Window.partitionBy(_CELL_KEY).orderBy("ticket"))
    is_sampled = (rank <= F.col("quota")).cast("long")
    mix_plan = (
        rows.join(quotas, _CELL_KEY)
        .withColumn(
            "copies",
            F.when(F.col("size") > 0, F.col("epochs") + is_sampled).otherwise(0),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return unpack_row(mix_plan, ["source_size", "target", "copies", "taken"])


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan `copies` times, adding a 1-based `epoch` column."""
    return mix_plan.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1L, copies))")
    )


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute token targets by water-filling: uncapped sources share the remaining budget."""
    source_sizes = bucket_counts.groupBy("source").agg(
        F.expr("sum(size * n_docs) AS source_size")
    )
    sources = materialize(
        source_sizes.join(weights, "source", "left").fillna(0.0, "weight")
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    token_cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > token_cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, token_cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_estimate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            target = F.least(weight * tokens_per_weight, token_cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = next_estimate


def _fit_source_budgets(
    bucket_counts: DataFrame, targets: DataFrame, knapsack_tokens: int, seed: int
) -> DataFrame:
    """Compute the full `epochs` and the extra documents to sample (`n_drawn`) per stratum."""
    strata = (
        bucket_counts.groupBy(_STRATUM_KEY)
        .agg(F.sum("n_docs").alias("n_docs"))
        .join(targets, "source")
    )
    schema = (
        strata.drop("n_docs").selectExpr("*", "0L AS epochs", "0L AS n_drawn").schema
    )

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["n_docs"].to_numpy()
        target = round(group["target"][0].as_py())
        source_size = group["source_size"][0].as_py()
        epochs, remaining = divmod(target, max(source_size, 1))
        sample_counts = np.zeros_like(counts)
        is_nonempty = sizes > 0
        rng = np.random.default_rng([seed % 2**64, source_size])
        sample_counts[is_nonempty] = fit_budget(
            sizes[is_nonempty], counts[is_nonempty], remaining, knapsack_tokens, rng
        )
        fitted = group.append_column("epochs", [np.full_like(sample_counts, epochs)])
        return fitted.append_column("n_drawn", [sample_counts]).drop_columns("n_docs")

    return strata.groupBy("source").applyInArrow(fit_source, schema)


def _allocate_quotas(bucket_counts: DataFrame, strata: DataFrame) -> DataFrame:
    """Set each bucket's `quota` to the stratum's sample size minus the rows in earlier buckets."""
    cumulative_docs = F.sum("n_docs").over(
        Window.partitionBy(_STRATUM_KEY).orderBy("lot")
    )
    quota = F.col("n_drawn") - (cumulative_docs - F.col("n_docs"))
    quotas = bucket_counts.join(materialize(strata), _STRATUM_KEY).withColumn(
        "quota", quota
    )
    return quotas.select(*_CELL_KEY, "source_size", "target", "epochs", "quota")
