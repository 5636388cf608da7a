"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each benchmark item is split into sliding windows of words, each represented as a set of shingles
and their offsets. A document span that contains k of a window's n shingles must contain at least
one of any n - k + 1 of them. Only the n - k + 1 shingles that are rarest in the corpus are joined,
which keeps common phrases from generating candidates. Each match determines the window's alignment;
candidates that fall outside the document are dropped, and the rest are verified word by word.

The full set of corpus shingles is never shuffled. A fixed-size Bloom filter prunes it first, and
only the few remaining shingles are joined, along with their context. Benchmark size is unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm.columns import lower_ascii, pack_row, text_or_empty, unpack_row
from traceloom.scaling.scratch import materialize

# Words are delimited by non-alphanumeric ASCII characters. These are listed individually: Java regex
# uses a lookup table for single characters but tests ranges in turn, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Maximum number of 64-bit Bloom filter blocks, which bounds the broadcast size. Must be a power of 2.
_BLOOM_FILTER_BLOCKS = 2**21
_OUTPUT_COLUMNS = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches an equally long document span that has at least `containment_percent` of its shingles
    (n-grams of `shingle_words` words) at the same offsets; 100 requires an exact match regardless of
    shingle size. A document is contaminated if matches cover at least one word and at least
    `hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.containment_percent <= 100:
            raise ValueError("containment_percent must be from 1 to 100")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` to each document.

    `benchmark` must have `item_id` and `text` columns. `hit_spans` holds the maximal runs of matched
    words (zero-based, end-exclusive), and `item_ids` the sorted IDs of items with a matching window.
    Null texts have no words. Duplicate items count once, and items with a null ID produce hits but
    are not listed. Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    text = text_or_empty(text_col)
    doc_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")
    ).alias("key")
    corpus = docs.select(doc_key, _tokenize(text).alias("words"))
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    # Collects at most `shingle_words` values: only items shorter than that have narrower shingles.
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    shingles = _build_corpus_shingles(corpus, widths or [rule.shingle_words])

    prefixes = materialize(_select_prefix_shingles(windows, shingles))
    hits = materialize(
        _summarize_occurrences(_find_occurrences(shingles, prefixes, rule), rule)
    )

    n_words = F.size(_split_words(text)).cast("long").alias("n_words")
    docs_with_hits = docs.select(pack_row(), doc_key, n_words).join(hits, "key", "left")
    defaults = {
        "n_hit": 0,
        "hit_spans": F.array(),
        "item_ids": F.array(),
        "contaminated": False,
    }
    filled_cols = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    return unpack_row(docs_with_hits.withColumns(filled_cols), _OUTPUT_COLUMNS)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _tokenize(text: Column) -> Column:
    return _split_words(lower_ascii(text))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each distinct `window` with its item IDs, shingle `width` and required match count."""
    window_size = rule.window_words
    items = benchmark.select("item_id", _tokenize(text_or_empty("text")).alias("words"))
    return (
        items.filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS first",
        )
        .groupBy(F.slice("words", "first", window_size).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .selectExpr("*", f"least(size(window), {rule.shingle_words}) AS width")
        .selectExpr("*", "size(window) - width + 1 AS n_shingles")
        .selectExpr(
            "*",
            f"int((n_shingles * {rule.containment_percent} + 99) div 100) AS n_needed",
        )
    )


def _build_corpus_shingles(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Return the hashed `shingle` starting at each word `position`, for each of the `widths`.

    Each row retains its document's `words` array, which has no cost until the rows are shuffled.
    """
    # A non-outer explode would make Spark tokenize each text again to filter out empty arrays.
    exploded = corpus.selectExpr("*", "posexplode_outer(words) AS (position, word)")
    shingle_words = [
        F.get("words", F.col("position") + offset) for offset in range(max(widths))
    ]
    hashes = [F.xxhash64(*shingle_words[:width]) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return exploded.select("key", "words", "position", shingle.alias("shingle"))


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep the rows of `probe_df` whose `shingle` is in `build_df`, plus a few false positives."""
    # Avoid `pmod`: Spark treats it as nullable and would hash each shingle again for the null check.
    block = F.col("shingle").bitwiseAND(_BLOOM_FILTER_BLOCKS - 1).alias("block")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = build_df.groupBy(block).agg(F.bit_or(bitmask).alias("bits"))
    joined = probe_df.select("*", block).join(F.broadcast(bloom_filter), "block")
    return joined.filter(F.col("bits").bitwiseAND(bitmask) == bitmask).drop(
        "block", "bits"
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's prefix shingles, ranked by ascending corpus frequency."""
    shingles = windows.selectExpr("*", "explode(sequence(0, n_shingles - 1)) AS offset")
    max_width = windows.agg(F.max("width")).first()[0] or 1
    words = [F.get("window", F.col("offset") + i) for i in range(max_width)]
    shingles = shingles.withColumn("shingle", F.xxhash64(*words))
    counts = (
        _apply_bloom_filter(corpus_shingles.select("shingle"), shingles)
        .groupBy("shingle")
        .count()
    )
    ranked_shingles_sql = (
        "sort_array(collect_list(struct(count, shingle, offset))) AS by_rarity"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .groupBy(*windows.columns)
        .agg(F.expr(ranked_shingles_sql))
        .selectExpr(
            *windows.columns, "inline(slice(by_rarity, 1, n_shingles - n_needed + 1))"
        )
        .filter("count IS NOT NULL")
        .drop("count")
    )


def _find_occurrences(
    shingles: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each verified occurrence of a window with its `start` and `end` positions."""
    context_radius = rule.window_words - 1
    probes = _apply_bloom_filter(shingles, prefixes).selectExpr(
        "key",
        "shingle",
        "position",
        "size(words) AS n_words",
        f"slice(words, greatest(position - {context_radius}, 0) + 1, {2 * context_radius + 1}) AS nearby",
    )
    candidates = (
        probes.join(prefixes, "shingle")
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(window) AS end"
        )
        .filter("size(window) <= n_words AND start >= 0 AND end <= n_words")
    )
    window_start_sql = f"greatest(least(position, {context_radius}) - offset, 0)"
    n_matched_sql = f"""size(filter(sequence(1, n_shingles),
                              n -> slice(nearby, {window_start_sql} + n, width) = slice(window, n, width)))"""
    return candidates.filter(f"{n_matched_sql} >= n_needed")


def _summarize_occurrences(
    occurrences: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Aggregate occurrences per document. The number of hits is bounded by its word count."""
    doc_matches = occurrences.groupBy("key", "n_words").agg(
        F.expr("collect_set(struct(start, end)) AS spans"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
    )
    hit_positions_sql = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    return doc_matches.selectExpr(
        "*", f"sort_array(array_distinct({hit_positions_sql})) AS hit"
    ).selectExpr(
        "key",
        "bigint(size(hit)) AS n_hit",
        """zip_with(filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1),
                    filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1),
                    (first, last) -> struct(first AS start, last + 1 AS end)) AS hit_spans""",
        "item_ids",
        f"100L * size(hit) >= {rule.hit_percent}L * n_words AS contaminated",
    )
