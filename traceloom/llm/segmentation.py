"""Segment concatenated names into their most likely words under a unigram model.

The lexicon stays in a DataFrame, so it can be any size. The substrings of each distinct name are
joined against it, and the Viterbi search only receives the words that occur in that name.
"""

from collections.abc import Iterator
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm.columns import text_or_empty
from traceloom.scaling.groups import flat_map_rows
from traceloom.scaling.scratch import materialize_with_metric

MAX_WORD_LENGTH = 24
# An out-of-vocabulary (OOV) word of n letters has probability 1e-6 x 0.1^n.
_UNKNOWN_WORD = log(1e-6)
_UNKNOWN_LETTER = log(0.1)


def extract_letter_sequences(text: Column) -> Column:
    """Extract the runs of letters in a text, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def compute_word_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each lowercased `word` in the corpus with its relative frequency in `share`."""
    words = docs.select(
        F.explode_outer(extract_letter_sequences(text_or_empty(text_col))).alias("word")
    )
    counts = words.dropna().groupBy(F.lower("word").alias("word")).count()
    counts, n_words = materialize_with_metric(counts, F.sum("count"))
    return counts.select("word", (F.col("count") / (n_words or 1)).alias("share"))


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words` using a `lexicon` with `word` and `share` columns.

    The words always concatenate to the name. A span that the lexicon covers poorly is kept as one
    word, as is any word longer than `MAX_WORD_LENGTH` letters. Null and empty names are dropped.
    """
    names = names.select("name").filter("name <> ''").distinct()
    # Store the name on only one substring row to avoid copying a long name for every substring.
    substrings = (
        names.selectExpr(
            "name", "unhex(md5(name)) AS key", "split(name, '') AS letters"
        )
        .selectExpr("*", "explode(sequence(0, size(letters) - 1)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(letters) - start, {MAX_WORD_LENGTH}))) AS n",
        )
        .selectExpr(
            "key",
            "if(start = 0 AND n = 1, name, null) AS name",
            "start",
            "start + n AS end",
            "array_join(slice(letters, start + 1, n), '') AS word",
        )
    )
    candidates = substrings.join(lexicon.filter("share > 0"), "word", "left")
    lattices = (
        candidates.filter("share IS NOT NULL OR name IS NOT NULL")
        .groupBy("key")
        .agg(
            F.max("name").alias("name"),
            F.expr(
                "collect_list(struct(start, end, ln(share) score)) FILTER (WHERE share > 0) known"
            ),
        )
    )
    return flat_map_rows(
        lattices, ["name"], ["name", "known"], _segment_name, "words array<string>"
    )


def _segment_name(name: str, known: list[dict]) -> Iterator[tuple[list[str]]]:
    yield (
        viterbi(name, [(word["start"], word["end"], word["score"]) for word in known]),
    )


def viterbi(name: str, known: list[tuple[int, int, float]]) -> list[str]:
    """Return the most likely segmentation of `name`, given `known` (start, end, log-prob) words."""
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for start, end, score in known:
        edges_by_end[end].append((start, score))
    # best[i] holds the best score for name[:i] and a backpointer to the start of its last word.
    best, best_oov = [(0.0, 0)], (-inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_oov, (best[-1][0] + _UNKNOWN_WORD, end - 1))
        best_oov = score + _UNKNOWN_LETTER, start
        best.append(
            max(
                [
                    best_oov,
                    *(
                        (best[pos][0] + log_prob, pos)
                        for pos, log_prob in edges_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
