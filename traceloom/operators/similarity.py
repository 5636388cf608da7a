"""Find similar logs by the Jaccard similarity of their sets of directly-follows pairs.

The similarity join is exact and avoids an all-pairs comparison. Logs with identical sets are first
deduplicated into one profile. With each profile's pairs sorted by ascending frequency, two similar
profiles must share a pair in their prefixes (prefix filtering; Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Only those profiles become candidates, and each
candidate pair is verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY, build_step_table
from traceloom.scaling.graphs import connected_components
from traceloom.scaling.groups import (
    join_tiles,
    join_skewed_lookup,
    repartition_across_cores,
)
from traceloom.scaling.limits import TILE_MEMBERS
from traceloom.scaling.scratch import materialize, materialize_with_metric


def similar_logs(logs: EventLogs, percent: int = 70) -> DataFrame:
    """Return all log pairs `log_a` < `log_b` whose `similarity` is at least `percent` per cent."""
    log_profiles, profiles = _build_profiles(logs)
    prefix_index, _ = _build_prefix_index(profiles, percent)
    candidates = _generate_candidate_pairs(
        prefix_index.withColumn("cluster", F.col("profile")), percent
    )
    exact_matches = profiles.filter("n_logs > 1").selectExpr("profile", "profile", "1D")
    matches = _verified(candidates, profiles, percent).union(exact_matches)
    with_first_log = matches.join(
        log_profiles.selectExpr("profile AS a", "log_id AS first"), "a"
    )
    log_pairs = repartition_across_cores(with_first_log, ["first"]).join(
        log_profiles.selectExpr("profile AS b", "log_id AS second"), "b"
    )
    return log_pairs.filter("a <> b OR first < second").selectExpr(
        "least(first, second) AS log_a",
        "greatest(first, second) AS log_b",
        "similarity",
    )


def process_families(logs: EventLogs, percent: int = 50) -> DataFrame:
    """Group logs into families, the connected components of the similarity graph.

    Returns each log's `family_id` (the family's minimum log ID) and `family_size`. Components do
    not require every edge, so when a pair is skewed, each profile is first compared with just one
    hub profile per pair. Profiles connected in that pass are not compared again.
    """
    log_profiles, profiles = _build_profiles(logs)
    prefix_index, is_skewed = _build_prefix_index(profiles, percent)
    prefix_index = prefix_index.withColumn("cluster", F.col("profile"))
    if is_skewed:
        hubs = prefix_index.groupBy("pair").agg(F.min("profile").alias("b"))
        hub_candidates = (
            join_skewed_lookup(prefix_index, hubs, ["pair"])
            .selectExpr("profile AS a", "b")
            .distinct()
        )
        clusters = connected_components(_verified(hub_candidates, profiles, percent))
        prefix_index = materialize(_add_component_id(prefix_index, clusters, "cluster"))
    edges = _verified(
        _generate_candidate_pairs(prefix_index, percent), profiles, percent
    ).select("a", "b")
    components = connected_components(
        edges.union(prefix_index.select("profile", "cluster"))
    )
    # A log without directly-follows pairs has no profile and forms a singleton family.
    log_profiles = _add_component_id(log_profiles, components, "family")
    log_profiles = materialize(
        log_profiles.selectExpr("log_id", "coalesce(family, log_id) AS family_id")
    )
    family_sizes = log_profiles.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return join_skewed_lookup(log_profiles, family_sizes, ["family_id"]).select(
        "log_id", "family_id", "family_size"
    )


def _build_profiles(logs: EventLogs) -> tuple[DataFrame, DataFrame]:
    """Return the log-to-`profile` mapping and each profile's `pairs`, keyed by minimum log ID."""
    pair_hash = f"if(src = '{BOUNDARY}', null, xxhash64(src, length(src), dst))"
    pair_sets = (
        build_step_table(logs)
        .groupBy("log_id")
        .agg(F.expr(f"sort_array(collect_list({pair_hash})) pairs"))
    )
    pair_sets = materialize(pair_sets)
    profiles = pair_sets.filter("size(pairs) > 0").groupBy("pairs")
    profiles = materialize(
        profiles.agg(F.expr("min(log_id) profile"), F.expr("count(*) n_logs"))
    )
    return (
        pair_sets.join(profiles, "pairs", "left").select("log_id", "profile"),
        profiles,
    )


def _build_prefix_index(profiles: DataFrame, percent: int) -> tuple[DataFrame, bool]:
    """Return one row per profile and shared `pair` in its prefix, and whether any pair is skewed.

    `n_left` counts the profile's pairs from this one on, an upper bound on any overlap that starts
    at this pair.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"a similarity of {percent} per cent is out of range")
    pairs = profiles.selectExpr("profile", "explode(pairs) AS pair")
    pair_counts = pairs.groupBy("pair").agg(F.count("*").alias("n_users"))
    sorted_pairs = join_skewed_lookup(pairs, pair_counts, ["pair"]).groupBy("profile")
    sorted_pairs = sorted_pairs.agg(
        F.expr("sort_array(collect_list((n_users, pair))) AS by_rarity")
    )
    entries = sorted_pairs.selectExpr(
        "profile",
        "bigint(size(by_rarity)) AS size",
        "posexplode(by_rarity) AS (index, entry)",
    ).selectExpr("profile", "size", "size - index AS n_left", "entry.*")
    prefixes = entries.filter(f"n_users > 1 AND n_left * 100 >= size * {percent}")
    return materialize_with_metric(
        prefixes, F.max("n_users") > TILE_MEMBERS.of(profiles)
    )


def _generate_candidate_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Return cross-cluster profile pairs that share a prefix `pair` and could meet the threshold.

    Each pair's index entries are hashed into tiles per cluster, and each tile is joined with the
    tiles of other clusters, which spreads a skewed pair across tasks. The pair's largest cluster is
    neither replicated nor compared with itself.
    """
    pair_stats = prefix_index.groupBy("pair", "cluster").count().groupBy("pair")
    pair_stats = pair_stats.agg(
        F.expr("count(*) AS n_clusters"),
        F.expr("max((count, cluster)).cluster AS largest"),
        F.expr(f"ceil(sum(count) / {TILE_MEMBERS.of(prefix_index)}) AS n_tiles"),
    )
    multi_cluster_entries = join_skewed_lookup(
        prefix_index, pair_stats.filter("n_clusters > 1"), ["pair"]
    )
    tiles = multi_cluster_entries.groupBy(
        "pair",
        "n_tiles",
        "largest",
        "cluster",
        F.expr("pmod(xxhash64(profile), n_tiles) AS tile"),
    )
    tiles = materialize(
        tiles.agg(F.expr("collect_list((profile, size, n_left)) AS members"))
    )
    replicated_tiles = tiles.filter("cluster <> largest").selectExpr(
        "pair",
        "cluster AS other_cluster",
        "members AS other_members",
        "explode(sequence(0, n_tiles - 1)) AS tile",
    )
    dedup_condition = "cluster = largest OR cluster < other_cluster"
    tile_pairs = join_tiles(tiles, replicated_tiles, ["pair", "tile"]).filter(
        dedup_condition
    )
    candidates = tile_pairs.selectExpr(
        "explode(members) AS x", "other_members"
    ).selectExpr("x", "explode(other_members) AS y")
    positional_filter = (
        f"least(x.n_left, y.n_left) * {100 + percent} >= (x.size + y.size) * {percent}"
    )
    ordered_pair = [
        "least(x.profile, y.profile) AS a",
        "greatest(x.profile, y.profile) AS b",
    ]
    return candidates.filter(positional_filter).selectExpr(ordered_pair).distinct()


def _verified(candidates: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs `a`, `b` that meet the threshold, with their `similarity`."""
    for side in "ab":
        candidates = candidates.join(
            profiles.selectExpr(f"profile {side}", f"pairs pairs_{side}"), side
        )
    overlaps = candidates.selectExpr(
        "a",
        "b",
        "bigint(size(array_intersect(pairs_a, pairs_b))) AS n_shared",
        "size(pairs_a) + size(pairs_b) - n_shared AS n_either",
    )
    matches = overlaps.filter(f"n_shared * 100 >= n_either * {percent}")
    return matches.selectExpr("a", "b", "n_shared / n_either AS similarity")


def _add_component_id(
    df: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each profile's component ID as `output_col`; an isolated profile uses its own ID."""
    joined = df.join(components.withColumnRenamed("node", "profile"), "profile", "left")
    return joined.withColumn(output_col, F.coalesce("component", "profile")).drop(
        "component"
    )
