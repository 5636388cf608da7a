"""The classic Alpha algorithm (van der Aalst, Weijters and Maruster, 2004) for many logs at once.

A candidate place is a pair of non-empty activity sets, `inputs` and `outputs`, in which every input
has a causal relation to every output, and no activity directly follows itself or another member of
its set. The places of the net are the maximal candidates.

Spark aggregates the events into step tables and partitions these into work units. A log with few
directly-follows pairs is a single unit. A larger log is partitioned by each place's smallest input,
and each unit receives only the pairs in the neighbourhood of its assigned activities.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.documents import place_name
from traceloom.operators.logs import Classifier, EventLogs
from traceloom.operators.relations import (
    BOUNDARY,
    get_causal_pairs,
    get_follows_pairs,
    build_step_table,
)
from traceloom.scaling.groups import (
    flat_map_rows,
    explode_range,
    split_by_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import SEARCH_PAIRS
from traceloom.scaling.scratch import materialize, materialize_with_metric

_PLACE_SCHEMA = "inputs array<string>, outputs array<string>"


class TooManyCandidatesError(ValueError):
    """Raised when a place has too many activities to enumerate its candidates."""


def discover_nets(logs: EventLogs, classifier: Classifier | None = None) -> DataFrame:
    """Discover one Petri net per log, using `classifier` (default: activity name) to label events.

    Each row has `n_events`, the sorted arrays `transitions`, `starts` and `ends`, and `places`:
    structs of `name`, `inputs` and `outputs`, sorted by name. The Start and End places are implicit.
    """
    return nets_from_steps(
        materialize(build_step_table(logs.classified(classifier))), logs.keys
    )


def discover_places(logs: EventLogs) -> DataFrame:
    """Return one row per log and place, with `inputs`, `outputs` and `name`."""
    return places_from_steps(materialize(build_step_table(logs)), logs.keys)


def nets_from_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the result of `discover_nets` from a materialized step table."""
    net_aggregates = [
        F.expr("sum(n_steps) AS n_events"),
        F.expr("sort_array(collect_set(dst)) AS transitions"),
        F.expr(
            f"sort_array(collect_list(if(src = '{BOUNDARY}', dst, null))) AS starts"
        ),
        F.expr("sort_array(collect_set(if(n_ends > 0, dst, null))) AS ends"),
    ]
    return places_from_steps(steps, keys, per_log=net_aggregates)


def places_from_steps(
    steps: DataFrame, keys: Sequence[str], per_log: Sequence[Column] = ()
) -> DataFrame:
    """Compute the result of `discover_places` from a materialized step table.

    If `per_log` aggregates over the steps are given, return one row per log instead, with those
    aggregates and a sorted `places` array.
    """
    max_pairs = SEARCH_PAIRS.of(steps)
    small_logs, large_logs = split_by_size(
        get_follows_pairs(steps, keys), keys, max_pairs
    )
    if per_log and large_logs is None:
        return _find_places_per_log(steps, keys, per_log)
    pairs = small_logs.withColumn("is_own", F.lit(True))
    unit_keys = list(keys)
    if large_logs is not None:
        pairs = pairs.unionByName(
            _split_into_work_units(large_logs, keys, max_pairs),
            allowMissingColumns=True,
        )
        unit_keys.append("unit")
    units = (
        repartition_across_cores(pairs, unit_keys)
        .groupBy(unit_keys)
        .agg(F.expr("collect_list((src, dst, is_own)) pairs"))
    )
    units = units.select(*keys, "pairs.src", "pairs.dst", "pairs.is_own")
    places = flat_map_rows(
        units, keys, ["src", "dst", "is_own"], _find_places_in_unit, _PLACE_SCHEMA
    )
    places = places.withColumn("name", place_name())
    if not per_log:
        return places
    places = places.selectExpr(*keys, "struct(name, inputs, outputs) place")
    combined = steps.unionByName(places, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *per_log, F.expr("sort_array(collect_list(place)) AS places")
    )


def find_linkable_pairs(follows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pairs a place can connect: causal pairs where neither activity has a self-loop."""
    self_loops = follows.filter("src = dst")
    return (
        get_causal_pairs(follows, keys)
        .join(self_loops.select(*keys, "src"), [*keys, "src"], "left_anti")
        .join(self_loops.select(*keys, "dst"), [*keys, "dst"], "left_anti")
    )


def enumerate_candidate_places(
    places: DataFrame, keys: Sequence[str], max_width: int = 32
) -> DataFrame:
    """Expand `places` into all non-empty input/output subset pairs, flagged with `is_maximal`.

    A place with n activities has nearly 2^n candidates. If any place has more than `max_width`
    activities, raise `TooManyCandidatesError` rather than truncate the result.
    """
    places, width = materialize_with_metric(
        places, F.expr("max(size(inputs) + size(outputs))")
    )
    if width is not None and width > min(max_width, 62):
        raise TooManyCandidatesError(
            f"a place joins {width} activities and so has about 2^{width} candidates; "
            f"they are listed for places of up to {min(max_width, 62)} activities"
        )
    with_counts = places.selectExpr(
        "*",
        "shiftleft(1L, size(outputs)) - 1 AS n_output_sets",
        "(shiftleft(1L, size(inputs)) - 1) * n_output_sets AS n_parts",
    )
    subset_template = "filter({0}, (activity, i) -> getbit({1} + 1, i) = 1) AS {0}"
    candidates = explode_range(with_counts, "n_parts", "part").selectExpr(
        *keys,
        subset_template.format("inputs", "(part - 1) div n_output_sets"),
        subset_template.format("outputs", "(part - 1) % n_output_sets"),
        "part = n_parts AS is_whole",
    )
    return candidates.groupBy(*keys, "inputs", "outputs").agg(
        F.expr("bool_or(is_whole) AS is_maximal")
    )


def _find_places_per_log(
    steps: DataFrame, keys: Sequence[str], per_log: Sequence[Column]
) -> DataFrame:
    """Compute the aggregates and `places` in a single pass when each log is one work unit."""

    def find_places(src: list[str], dst: list[str]) -> Iterator[tuple]:
        yield (list(_find_places_in_unit(src, dst, [True] * len(src))),)

    def add_place_name(place: Column) -> Column:
        inputs = place["inputs"]
        outputs = place["outputs"]
        name = place_name(inputs, outputs)
        return F.struct(
            name.alias("name"), inputs.alias("inputs"), outputs.alias("outputs")
        )

    pairs = F.expr(f"collect_list(if(src <> '{BOUNDARY}', (src, dst), null)) AS pairs")
    units = repartition_across_cores(steps, keys).groupBy(*keys).agg(*per_log, pairs)
    passthrough_cols = units.drop("pairs").columns
    units = units.select(*passthrough_cols, "pairs.src", "pairs.dst")
    logs = flat_map_rows(
        units,
        passthrough_cols,
        ["src", "dst"],
        find_places,
        f"found array<struct<{_PLACE_SCHEMA}>>",
    )
    return logs.select(
        *passthrough_cols,
        F.sort_array(F.transform("found", add_place_name)).alias("places"),
    )


def _split_into_work_units(
    follows: DataFrame, keys: Sequence[str], max_pairs: int
) -> DataFrame:
    """Hash-partition the activities of large logs into work units, each with the pairs it needs.

    A place with input `a` has its outputs among the successors of `a`, and its other inputs among
    their predecessors. Only pairs within that neighbourhood can affect the place.
    """
    owner_unit = F.expr(f"pmod(xxhash64(src), ceil(group_size / {max_pairs}))")
    follows = materialize(follows.withColumn("owner", owner_unit))
    links = materialize(find_linkable_pairs(follows, keys))
    outputs = links.selectExpr(*keys, "owner AS unit", "dst").distinct()
    inputs = outputs.join(links, [*keys, "dst"]).select(*keys, "unit", "src")
    members = materialize(
        inputs.unionByName(outputs.withColumnRenamed("dst", "src")).distinct()
    )
    unit_pairs = follows.join(members, [*keys, "src"]).join(
        members.withColumnRenamed("src", "dst"), [*keys, "unit", "dst"], "left_semi"
    )
    return unit_pairs.selectExpr(*keys, "src", "dst", "unit", "owner = unit AS is_own")


def _find_places_in_unit(
    src: list[str], dst: list[str], is_own: list[bool]
) -> Iterator[tuple]:
    """Yield the places whose smallest input is assigned to this work unit.

    Activity i is vertex 2i as an input and 2i + 1 as an output. Two vertices are adjacent if they
    can share a place, so the places are the maximal cliques with both input and output vertices.
    Vertex sets are bitmasks. Each place is found once, seeded by its smallest input and output.
    """
    activities = sorted({*src, *dst} - {a for a, b in zip(src, dst) if a == b})
    vertex_ids = {name: 2 * index for index, name in enumerate(activities)}
    valid_pairs = (
        pair
        for pair in zip(src, dst, is_own)
        if pair[0] in vertex_ids and pair[1] in vertex_ids
    )
    follows = {(vertex_ids[a], vertex_ids[b]): owned for a, b, owned in valid_pairs}
    input_mask = sum(1 << v for v in vertex_ids.values())
    output_mask = input_mask << 1
    adjacency = [
        (output_mask if v % 2 else input_mask) ^ (1 << v)
        for v in range(2 * len(activities))
    ]
    seeds = []
    for (a, b), owned in follows.items():
        for u, w in (a, b), (b, a), (a + 1, b + 1), (b + 1, a + 1):
            adjacency[u] &= ~(1 << w)
        if (b, a) not in follows:
            adjacency[a] |= 1 << (b + 1)
            adjacency[b + 1] |= 1 << a
            if owned:
                seeds.append((a, b + 1))
    for a, b in seeds:
        lower_mask = (input_mask & ((1 << a) - 1)) | (output_mask & ((1 << b) - 1))
        common = adjacency[a] & adjacency[b]
        for clique in _find_maximal_cliques(
            adjacency, 1 << a | 1 << b, common & ~lower_mask, common & lower_mask
        ):
            members = list(_iter_set_bits(clique))
            yield tuple(
                [activities[v // 2] for v in members if v % 2 == side]
                for side in (0, 1)
            )


def _find_maximal_cliques(
    adjacency: list[int], seed: int, candidates: int, excluded: int
) -> Iterator[int]:
    """Yield the maximal cliques that extend `seed` with `candidates` (Bron-Kerbosch with pivoting).

    A clique that an `excluded` vertex could extend is not maximal, or is found from another seed.
    """
    stack = [(seed, candidates, excluded)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if any(
            adjacency[v] & candidates == candidates for v in _iter_set_bits(excluded)
        ):
            continue
        # A candidate adjacent to all the others is in every maximal clique. Adding these up front
        # resolves a choice between many activities in a single pass.
        for v in [
            v
            for v in _iter_set_bits(candidates)
            if adjacency[v] & candidates == candidates ^ (1 << v)
        ]:
            clique, candidates, excluded = (
                clique | 1 << v,
                candidates & adjacency[v],
                excluded & adjacency[v],
            )
        if not candidates:
            yield clique
            continue
        pivot = max(
            _iter_set_bits(candidates | excluded),
            key=lambda v: (adjacency[v] & candidates).bit_count(),
        )
        for v in _iter_set_bits(candidates & ~adjacency[pivot]):
            stack.append(
                (clique | 1 << v, candidates & adjacency[v], excluded & adjacency[v])
            )
            candidates ^= 1 << v
            excluded |= 1 << v


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
