"""Score toxicity with a positive-unlabelled (PU) classifier, which needs no negative examples.

Moderation labels some documents as toxic and leaves the rest unlabelled. The classifier is trained
on both groups (see `pu_learning`). Its features are words and their stems, weighted by relative
term frequency. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.llm import ragged
from traceloom.llm.batches import compute_text_columns
from traceloom.llm.columns import seeded_sample, text_or_empty
from traceloom.llm.descent import sigmoid
from traceloom.llm.pu_learning import SparseRows, fit_logistic
from traceloom.scaling.groups import repartition_across_cores
from traceloom.scaling.scratch import materialize_with_metric

_IS_WORD_BYTE = ragged.byte_lookup_table(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))
)
# Non-ASCII whitespace, punctuation, symbols and emoji.
_UNICODE_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FE0F}\x{1F000}-\x{1FAFF}]"
)
# Lengths in bytes of the word prefixes used as terms; None means the whole word.
_STEM_BYTES = (5, 7, None)
# A term's feature value saturates at one occurrence per this many words.
_SATURATION_WORD_COUNT = 100
# A term is selected if the lower confidence bound on its toxic rate, at this z-score, exceeds the
# prior by more than `_MIN_LIFT * (1 - prior)`.
_CONFIDENCE_Z_SCORE = 2.5
_MIN_LIFT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the sorted term hashes in `terms`."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_features(texts, self.terms).times(self.weights) + self.bias
        )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_positives: int = 8_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to `docs`, given the confirmed `toxic_ids` and the overall toxic rate `prior`.

    Training uses seeded samples of at most `max_positives` confirmed documents and `max_unlabelled`
    documents drawn from the whole corpus, without truncating them, and keeps the `max_terms` most
    informative terms. Null ids are dropped and duplicate ids count once. If there are no positive
    examples, the model scores every text as `prior`.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie strictly between 0 and 1, not {prior}")
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).dropna()
    ids = texts.select("id")
    positive_ids = toxic_ids.select(F.col(id_col).alias("id")).join(
        ids, "id", "left_semi"
    )
    positives = seeded_sample(positive_ids, max_positives, seed).selectExpr(
        "id", "true is_positive"
    )
    unlabelled = seeded_sample(ids, max_unlabelled, seed).selectExpr(
        "id", "false is_positive"
    )
    sample, sample_sizes = materialize_with_metric(
        repartition_across_cores(
            texts.join(F.broadcast(positives.unionByName(unlabelled)), "id"), ["id"]
        )
        .groupBy("id")
        .agg(
            F.min("text").alias("text"),
            F.bool_or("is_positive").alias("is_positive"),
            F.bool_or(~F.col("is_positive")).alias("is_unlabelled"),
        ),
        F.struct(F.count_if("is_positive"), F.count_if("is_unlabelled")),
    )
    if not all(sample_sizes):
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty(0), np.log(prior / (1 - prior))
        )
    terms, toxic_rates = _select_informative_terms(
        sample, prior, prior * sample_sizes[1] / sample_sizes[0], max_terms
    )
    return ToxicityModel(
        terms,
        *fit_logistic(*_build_training_data(sample, terms), prior, toxic_rates**2),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0) without a shuffle.

    Null and empty texts get the model's minimum score.
    """
    score = compute_text_columns(
        text_col, lambda texts: [model.scores(texts)], "score double"
    )["score"]
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes, one row per word, and the number of words in each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "
    )
    words = ragged.Words.of(normalized, _IS_WORD_BYTE)
    stems = [
        words.hashes(n_bytes) + np.uint64(i) for i, n_bytes in enumerate(_STEM_BYTES)
    ]
    return np.stack(stems, axis=1), words.per_text


def _extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
    terms, n_words = _hash_terms(texts)
    terms = terms.ravel().view(np.int64)
    counts = n_words * len(_STEM_BYTES)
    return [ragged.to_list_array(*ragged.sorted_distinct(terms, counts))]


def _build_features(texts: pa.Array, known_terms: np.ndarray) -> SparseRows:
    terms, n_words = _hash_terms(texts)
    positions, columns = ragged.find_hashes(known_terms, terms.ravel())
    rows = np.searchsorted(
        np.cumsum(n_words), positions // len(_STEM_BYTES), side="right"
    )
    flat_indices, counts = np.unique(
        rows * len(known_terms) + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(known_terms), 1))
    values = np.sqrt(np.minimum(counts * _SATURATION_WORD_COUNT / n_words[rows], 1))
    return SparseRows(rows, columns, values, (len(texts), len(known_terms)))


def _select_informative_terms(
    sample: DataFrame, prior: float, positive_weight: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms with a toxic rate significantly above the prior, and their rates.

    Each positive example represents `positive_weight` toxic documents in the unlabelled sample.
    This estimates the toxic rate among documents containing a term. Terms are selected by the
    lower bound of that rate's Wilson score interval, which is also the rate returned.
    """
    terms = compute_text_columns("text", _extract_distinct_terms, "terms array<long>")[
        "terms"
    ]
    doc_terms = sample.select(
        "is_positive", "is_unlabelled", F.explode_outer(terms).alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        F.count_if("is_positive").alias("n_positive"),
        F.count_if("is_unlabelled").alias("n_unlabelled"),
    )
    n_toxic = F.col("n_positive") * positive_weight
    n_total = F.greatest("n_unlabelled", n_toxic)
    rate = n_toxic / n_total
    z2_over_n = _CONFIDENCE_Z_SCORE**2 * max(positive_weight, 1) / n_total
    lower_bound = (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    informative = counts.dropna().filter(lower_bound > prior + _MIN_LIFT * (1 - prior))
    ranked = informative.select("term", lower_bound.alias("share")).orderBy(
        F.desc("share"), "term"
    )
    terms, toxic_rates = (
        column.to_numpy() for column in ranked.limit(max_terms).toArrow().columns
    )
    order = np.argsort(terms.view(np.uint64))
    return terms.view(np.uint64)[order], toxic_rates[order]


def _build_training_data(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the sample's feature matrix for `terms`, and its positive and unlabelled row masks."""

    def encode(texts: pa.Array) -> list[pa.Array]:
        features = _build_features(texts, terms)
        counts = np.bincount(features.rows, minlength=len(texts))
        return [
            ragged.to_list_array(features.columns, counts),
            ragged.to_list_array(features.values, counts),
        ]

    encoded = compute_text_columns(
        "text", encode, "columns array<long>, values array<double>"
    )
    table = sample.withColumns(encoded).drop("text").toArrow().sort_by("id")
    rows = ragged.segment_ids(pc.list_value_length(table["columns"]).to_numpy())
    columns, values = (pc.list_flatten(table[name]).to_numpy() for name in encoded)
    features = SparseRows(rows, columns, values, (len(table), len(terms)))
    return features, table["is_positive"].to_numpy(), table["is_unlabelled"].to_numpy()
