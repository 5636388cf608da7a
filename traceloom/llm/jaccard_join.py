"""An exact Jaccard self-join on word shingles, by prefix filtering under several global orders.

Under any one order of all shingles, two similar sets share a shingle among the first few of each.
So a pair is a candidate only if it shares a prefix shingle under every one of several orders. Each
order puts rare shingles first and shuffles those of like frequency in its own way, so that pairs
which merely share a passage seldom pass them all. Candidates are verified by their exact overlap.

Copies are collapsed first, and the work is done on classes of shingles (see `shingle_classes`).
"""

from dataclasses import astuple, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm.shingle_classes import (
    SET_KEY,
    shingle_set_columns,
    compute_shared_classes,
)
from traceloom.scaling.graphs import connected_components
from traceloom.scaling.groups import join_skewed_lookup
from traceloom.scaling.limits import TILE_MEMBERS
from traceloom.scaling.scratch import materialize, materialize_with_metric

_BUCKET = ["order_no", "class"]
# The smaller set of a similar pair has the first common class so early that it would suit a
# partner of its own size. So two entries that are not early need never meet.
_IS_EARLY = "size <= max_size"
# Anchors are tried until at most this many comparisons per prefix entry are left.
_COMPARISONS_PER_ENTRY = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts link if their sets of `shingle_words` words overlap by `percent` of their union.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased. The other
    two fields do not affect the result: more orders leave fewer pairs to verify, and more waves
    need less disk but read the texts more often.
    """

    shingle_words: int = 5
    percent: int = 75
    n_orders: int = 3
    n_waves: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.percent > 100 or self.n_orders > 31:
            raise ValueError(f"out of range: {self}")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: `id_col`, `n_shingles`, and the least id reachable by links as `component_id`.

    The cost is linear in the size of a group of near copies, because pairs that are already
    connected are not compared. A text without words, or null, has no shingles and links with
    nothing. Rows are grouped by their own text even if ids repeat. A null id names a component only
    if all its ids are null. Other input columns are not returned.
    """
    rows, sets, entries = _build_prefix_index(docs, similarity, id_col, text_col)
    labels = _find_components(sets, entries, similarity)
    labelled = sets.select(*SET_KEY, "node").join(labels, "node")
    # A set without links is a group of its own.
    group = F.expr(
        "struct(label, if(label IS NULL, struct(size, digest), null) AS alone)"
    )
    distinct = rows.groupBy(SET_KEY).agg(F.min("id").alias("least_id"))
    distinct = distinct.join(labelled, SET_KEY, "left").withColumn("group", group)
    distinct = materialize(distinct.select(*SET_KEY, "least_id", "group"))
    groups = distinct.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return rows.join(join_skewed_lookup(distinct, groups, ["group"]), SET_KEY).select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.expr("if(size = 0, id, component_id) AS component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Every link between different shingle sets, and the set to which each row belongs.

    A set is named by its least id. Links have `left_id`, `right_id` (not less) and `jaccard`.
    Members have `id_col`, `set_id` and `n_links`, the number of other rows that they link with. The
    links of a group of near copies are quadratic in number; `near_duplicate_groups` avoids them.
    Odd rows are treated as they are there.
    """
    rows, sets, entries = _build_prefix_index(docs, similarity, id_col, text_col)
    entries = entries.withColumn("label", F.col("node"))
    pairs = _pairs_across_labels(
        entries, _find_mixed_label_buckets(entries), similarity
    )
    distinct = rows.filter("size > 0").groupBy(SET_KEY)
    distinct = materialize(
        distinct.agg(F.min("id").alias("set_id"), F.count("*").alias("n_rows"))
    )
    named = sets.join(distinct, SET_KEY).select("node", F.struct(*distinct.columns))
    links = _verified(pairs, sets, similarity)
    links = links.join(named.toDF("a", "one"), "a").join(named.toDF("b", "other"), "b")
    links = materialize(links)

    ends = links.selectExpr(
        "stack(2, one, other.n_rows, other, one.n_rows) AS (set, n_partners)"
    )
    degrees = ends.groupBy("set.size", "set.digest").agg(
        F.expr("sum(n_partners) AS n_partners")
    )
    members = rows.join(
        materialize(distinct.join(degrees, SET_KEY, "left")), SET_KEY, "left"
    )
    return (
        links.selectExpr(
            "least(one.set_id, other.set_id) AS left_id",
            "greatest(one.set_id, other.set_id) AS right_id",
            "jaccard",
        ),
        members.select(
            F.col("id").alias(id_col),
            F.expr("if(size = 0, id, set_id) AS set_id"),
            F.expr("zeroifnull(n_rows - 1) + zeroifnull(n_partners) AS n_links"),
        ),
    )


def _build_prefix_index(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's set; the sets that share enough to have a partner; and their prefix entries."""
    described = shingle_set_columns(text_col, similarity.shingle_words)
    columns = [column.alias(name) for name, column in described.items()]
    rows = materialize(docs.select(F.col(id_col).alias("id"), *columns))
    sets = materialize(
        compute_shared_classes(
            docs, rows, text_col, similarity.shingle_words, similarity.n_waves
        )
        .groupBy(SET_KEY)
        .agg(
            F.expr("collect_list(struct(class, n_sets, weight)) AS classes"),
            F.expr("sum(weight) AS n_shared"),
        )
        .filter(f"100 * n_shared >= {similarity.percent}L * size")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return (
        rows.drop("frequent"),
        sets,
        materialize(_build_prefix_entries(sets, similarity)),
    )


def _build_prefix_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """One row per set, order and class in the set's prefix under that order.

    If a class is the first that two sets share, they overlap at most in what is left from there on,
    which bounds the size of the partner by `max_size`.
    """
    percent = similarity.percent
    # Each order scales a class's frequency by its own factor between 1 and 16.
    rank = "log2(c.n_sets) + 2 * (xxhash64(c.class, order_no) / pow(2, 63) + 1)"
    ranked = f"sort_array(transform(classes, c -> struct({rank} AS rank, c.class, c.weight)))"
    typicality = "aggregate(classes, 0D, (sum, c) -> sum + c.weight * log2(c.n_sets))"
    before = "sum(weight) OVER (PARTITION BY node, order_no ORDER BY place) - weight"
    return (
        sets.selectExpr("*", f"float({typicality} / size) AS typicality")
        .repartition("node")
        .selectExpr("*", f"explode(sequence(0, {similarity.n_orders - 1})) AS order_no")
        .selectExpr("*", f"posexplode({ranked}) AS (place, entry)")
        .select(
            "node", "size", "n_shared", "typicality", "order_no", "place", "entry.*"
        )
        .selectExpr("*", f"n_shared - ({before}) AS n_left")
        .filter(f"100 * n_left >= {percent}L * size")
        .selectExpr(
            *_BUCKET,
            "node",
            "typicality",
            "size",
            f"n_left * {100 + percent} div {percent} - size AS max_size",
        )
    )


def _find_components(
    sets: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The `label` of the component of each `node` that has a link.

    First every set is compared with one anchor, which joins most of a group of near copies; this is
    repeated with other anchors while it pays. Then all pairs that are still apart are compared.
    """
    n_entries = entries.count()
    labelled = entries.withColumn("label", F.col("node"))
    links = None
    n_open = None
    for attempt in count():
        merit = F.xxhash64("node", F.lit(attempt)) if attempt else F.col("typicality")
        found = _verified(
            _pairs_with_anchors(labelled, merit, similarity), sets, similarity
        )
        links = materialize(
            found.select("a", "b") if links is None else _union_links(links, found)
        )
        labels = _label_components(links) if attempt else _label_by_anchor(links)
        labelled = entries.join(labels, "node", "left")
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "node"))
        )
        n_before = n_open
        buckets, n_open = materialize_with_metric(
            _find_mixed_label_buckets(labelled), F.zeroifnull(F.sum("n_comparisons"))
        )
        if n_open <= _COMPARISONS_PER_ENTRY * n_entries or (
            attempt and n_open > 0.9 * n_before
        ):
            break
    if n_open:
        rest = _pairs_across_labels(labelled, buckets, similarity)
        links = _union_links(links, _verified(rest, sets, similarity))
    return _label_components(links)


def _union_links(links: DataFrame, more: DataFrame) -> DataFrame:
    return links.unionByName(more.select("a", "b"))


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("component", "label")


def _label_by_anchor(links: DataFrame) -> DataFrame:
    """Sets with one anchor are connected through it, so an anchor labels itself and its sets."""
    ends = links.selectExpr("stack(2, a, b, b, b) AS (node, label)")
    return ends.groupBy("node").agg(F.expr("max_by(label, label = node) AS label"))


def _pairs_with_anchors(
    entries: DataFrame, merit: Column, similarity: SimilarityConfig
) -> DataFrame:
    """For each set `a`, the candidate `b` of greatest merit among those that lead its buckets."""
    anchor = F.max(F.struct(merit.alias("merit"), "node", "label", "size", "max_size"))
    anchors = entries.groupBy(_BUCKET).agg(anchor.alias("other"))
    meetings = join_skewed_lookup(entries, anchors, _BUCKET).filter(
        "label <> other.label"
    )
    pairs = _filter_pairs_in_all_orders(
        meetings, similarity, F.max("other.merit").alias("merit")
    )
    return pairs.groupBy("a").agg(F.expr("max_by(b, struct(merit, b)) AS b"))


def _find_mixed_label_buckets(entries: DataFrame) -> DataFrame:
    """The buckets in which labels may still meet, and a bound on their `n_comparisons`."""
    by_label = entries.groupBy(*_BUCKET, "label").agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({_IS_EARLY}) AS n_early"),
        F.expr(f"min(size) FILTER (WHERE {_IS_EARLY}) AS min_size"),
    )
    buckets = by_label.groupBy(_BUCKET).agg(
        F.expr("max_by(label, struct(n, label)) AS main_label"),
        F.expr("sum(n_early) AS n_early"),
        F.expr("sum(n - n_early) AS n_late"),
        F.expr("min(min_size) AS min_size"),
        F.expr(
            "least(sum(n) - max(n), 2 * sum(n_early)) * double(sum(n)) AS n_comparisons"
        ),
    )
    return buckets.filter("n_comparisons > 0")


def _pairs_across_labels(
    entries: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """All candidates whose labels differ.

    A bucket is dealt over tiles, its early entries apart from its late ones. Only entries outside
    its main label visit tiles, and a late entry visits only those of early ones.
    """
    members = TILE_MEMBERS.of(entries)
    early_tiles = f"ceil(n_early / {members})"
    late_tiles = f"ceil(n_late / {members})"
    entries = join_skewed_lookup(entries, buckets, _BUCKET).filter(
        "max_size >= min_size"
    )
    hosts = entries.selectExpr(
        *_BUCKET,
        f"""if({_IS_EARLY}, pmod(xxhash64(node), {early_tiles}),
               -1 - pmod(xxhash64(node), {late_tiles})) AS tile""",
        "struct(node, label, size, max_size, label = main_label AS is_main) AS other",
    )
    visited = f"explode(sequence(if({_IS_EARLY}, -{late_tiles}, 0), {early_tiles} - 1)) AS tile"
    visitors = entries.filter("label <> main_label")
    visitors = visitors.selectExpr(
        *_BUCKET, visited, "node", "label", "size", "max_size"
    )
    meetings = visitors.join(hosts.hint("merge"), [*_BUCKET, "tile"])
    meetings = meetings.filter(
        "label <> other.label AND (other.is_main OR node < other.node)"
    )
    return _filter_pairs_in_all_orders(meetings, similarity, is_directed=False)


def _filter_pairs_in_all_orders(
    meetings: DataFrame,
    similarity: SimilarityConfig,
    *measures: Column,
    is_directed: bool = True,
) -> DataFrame:
    """The pairs `a`, `b` that meet, with sizes that fit, in a bucket of every order."""
    ends = ["node", "other.node"]
    a, b = map(F.col, ends) if is_directed else (F.least(*ends), F.greatest(*ends))
    return (
        meetings.filter("other.size <= max_size AND size <= other.max_size")
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, order_no))) AS n_orders"), *measures)
        .filter(F.col("n_orders") == similarity.n_orders)
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs that are similar enough, with their exact `jaccard`."""
    sides = sets.select("node", F.struct("size", "classes"))
    both = pairs.join(sides.toDF("a", "one"), "a").join(sides.toDF("b", "other"), "b")
    merged = "sort_array(concat(one.classes, other.classes)) AS merged"
    common = "filter(merged, (c, n) -> c.class = get(merged, n + 1).class)"
    return (
        both.selectExpr("a", "b", "bigint(one.size) + other.size AS n_both", merged)
        # As a generator, the overlap is computed once instead of again in the filter.
        .selectExpr(
            "*",
            f"explode(array(aggregate({common}, 0L, (n, c) -> n + c.weight))) overlap",
        )
        .filter(f"100 * overlap >= {similarity.percent} * (n_both - overlap)")
        .selectExpr("a", "b", "overlap / (n_both - overlap) AS jaccard")
    )
