"""Allow or block URLs using rules and a naive Bayes classifier over host and path words.

Tokens such as `luckycasinobonus` are first segmented into words (see `segmentation`), so unseen
hosts can be classified from known words. The model consists of two DataFrames and is never
collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm.columns import lower_ascii, text_or_empty
from traceloom.llm.segmentation import (
    extract_letter_sequences,
    segment_names,
    compute_word_frequencies,
)
from traceloom.scaling.groups import join_skewed_lookup
from traceloom.scaling.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching `host` and its subdomains, with `path` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")

    def fits(self) -> Column:
        host = F.concat(F.lit("."), "host")
        return host.endswith(f".{self.host}") & F.col("path").startswith(self.path)

    def as_struct(self) -> Column:
        name = F.lit(self.host + self.path).alias("name")
        return F.struct(name, F.lit(self.verdict).alias("verdict"))


@dataclass(frozen=True)
class UrlModel:
    """A segmentation `lexicon`, with the per-word and prior log odds of a URL being blocked."""

    lexicon: DataFrame
    word_odds: DataFrame
    prior_log_odds: float


def train_url_model(
    labelled: DataFrame,
    corpus_words: DataFrame,
    path_weight: float = 0.2,
    smoothing: float = 1.0,
) -> UrlModel:
    """Fit multinomial naive Bayes to all `labelled` rows, which have `url` and `is_blocked`.

    `corpus_words` is the output of `compute_word_frequencies` for a corpus. Words from the labelled
    paths are mixed into the lexicon with weight `path_weight`, so they are covered even if missing
    from the corpus. Unlabelled rows are dropped and duplicates count once. With no training rows,
    every URL has a block probability of 0.5.
    """
    urls = labelled.filter("is_blocked IS NOT NULL")
    urls = materialize(
        urls.select("is_blocked", *_parse_host_and_path("url")).distinct()
    )
    path_words = compute_word_frequencies(urls.select(_decode_path().alias("text")))
    lexicon = path_words.withColumn("share", F.col("share") * path_weight).unionByName(
        corpus_words.select("word", (F.col("share") * (1 - path_weight)).alias("share"))
    )
    lexicon = materialize(lexicon.groupBy("word").agg(F.sum("share").alias("share")))

    tokens = urls.select("is_blocked", F.explode(_tokenize_url()).alias("name"))
    words = tokens.join(segment_names(tokens, lexicon), "name").withColumn(
        "word", F.explode("words")
    )
    is_blocked = F.col("is_blocked")
    class_count_aggs = F.count_if(is_blocked).alias("n_blocked"), F.count_if(
        ~is_blocked
    ).alias("n_allowed")
    counts = materialize(words.groupBy("word").agg(*class_count_aggs))
    blocked = F.col("n_blocked") + smoothing
    allowed = F.col("n_allowed") + smoothing
    normalizer = counts.agg(F.sum(allowed) / F.sum(blocked)).first()[0] or 1.0
    word_odds = counts.select(
        "word", F.ln(blocked / allowed * normalizer).alias("log_odds")
    )
    n_blocked, n_allowed = urls.agg(*class_count_aggs).first()
    return UrlModel(lexicon, word_odds, log((n_blocked + 1) / (n_allowed + 1)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `id_col`, `host`, `path`, `rule`, `verdict`, `block_probability` and `words` per row.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    URL is blocked when its probability is at least `threshold`; words not seen in training are
    ignored. A null URL, or one without `://`, has an empty host and path. Other input columns are
    dropped.
    """
    urls = pages.select(F.col(id_col).alias("id"), *_parse_host_and_path(url_col))
    urls = urls.withColumn("key", F.unhex(F.md5(F.concat("host", "path"))))
    tokens = urls.select(
        "key", F.posexplode_outer(_tokenize_url()).alias("place", "name")
    )
    scored = tokens.join(
        materialize(_score_names(tokens, model)), "name", "left"
    ).groupBy("key")
    scored = scored.agg(
        F.expr("sort_array(collect_set(struct(place, words, log_odds))) AS names")
    )

    scored_tokens = F.filter("names", lambda token: token["words"].isNotNull())
    log_odds = F.aggregate(
        scored_tokens["log_odds"], F.lit(model.prior_log_odds), lambda acc, x: acc + x
    )
    probability = (1 + F.tanh(log_odds / 2)) / 2
    rule = _match_longest_rule(rules)
    model_verdict = F.when(probability >= threshold, "block").otherwise("allow")
    return join_skewed_lookup(urls, scored, ["key"]).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
        probability.alias("block_probability"),
        F.flatten(scored_tokens["words"]).alias("words"),
    )


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _decode_path() -> Column:
    return F.coalesce(F.try_url_decode("path"), "path")


def _tokenize_url() -> Column:
    return extract_letter_sequences(F.lower(F.concat_ws(" ", "host", _decode_path())))


def _score_names(tokens: DataFrame, model: UrlModel) -> DataFrame:
    """Return each distinct `name` with its segmented `words` and the sum of their `log_odds`."""
    words = segment_names(tokens, model.lexicon).selectExpr(
        "unhex(md5(name)) AS key", "posexplode(words) AS (place, word)"
    )
    ordered_words_sql = "sort_array(collect_list(struct(place, word, zeroifnull(log_odds) log_odds))) words"
    return (
        words.join(model.word_odds, "word", "left")
        .groupBy("key")
        .agg(F.expr(ordered_words_sql))
        .selectExpr(
            "array_join(words.word, '') AS name",
            "words.word AS words",
            "aggregate(words.log_odds, 0D, (total, term) -> total + term) AS log_odds",
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    matches = [
        F.when(rule.fits(), rule.as_struct())
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
