import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from traceloom.plans import feeds, profiling
from traceloom.scaling import scratch
from traceloom.scaling.cycles import strongly_connected_components
from traceloom.scaling.graphs import connected_components, shortest_paths
from traceloom.scaling.groups import flat_map_rows, explode_range, join_skewed_lookup
from traceloom.scaling.limits import GRAPH_EDGES
from traceloom.session import session_settings


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("limit", [1_000, 9], ids=["in tasks", "partly by joins"])
def test_shortest_paths_match_floyd_warshall(spark, set_limit, limit):
    rng, nodes = random.Random(1), "abcdef"
    edges = [
        (g, *rng.choices(nodes, k=2), rng.randrange(4))
        for g in range(16)
        for _ in range(g)
    ]
    distances = {edge[:3]: edge[3] for edge in sorted(edges, reverse=True)}
    for g, via, a, b in product(range(16), nodes, nodes, nodes):
        if (g, a, via) in distances and (g, via, b) in distances:
            distances[g, a, b] = min(
                distances.get((g, a, b), 99),
                distances[g, a, via] + distances[g, via, b],
            )
    set_limit(GRAPH_EDGES, limit)
    edges_df = spark.createDataFrame(
        edges, "g long, src string, dst string, weight long"
    )
    assert collect_sorted_rows(shortest_paths(edges_df, ["g"])) == sorted(
        (*key, n) for key, n in distances.items()
    )


def test_shortest_paths_with_source_nodes_split_across_tasks(spark):
    ring_df = spark.range(600).selectExpr(
        "1 AS g", "string(id) src", "string((id + 1) % 600) dst"
    )
    path_counts_df = shortest_paths(ring_df, ["g"]).groupBy("distance").count()
    assert collect_sorted_rows(path_counts_df) == [
        (distance, 600) for distance in range(1, 601)
    ]


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(20)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(n, 0) for n in [*range(20), 50]] + [(70, 70), (71, 70)]
    assert collect_sorted_rows(components_df) == expected + [
        (n, 100) for n in range(100, 164)
    ]


@pytest.mark.parametrize("limit", [1_000, 6], ids=["in tasks", "partly by joins"])
def test_strongly_connected_components_match_mutual_reachability(
    spark, set_limit, limit
):
    rng, nodes = random.Random(3), "abcdefghi"
    edges = {(g, *rng.choices(nodes, k=2)) for g in range(40) for _ in range(g // 2)}
    reachable = set(edges)
    for g, via, a, b in product(range(40), nodes, nodes, nodes):
        if {(g, a, via), (g, via, b)} <= reachable:
            reachable.add((g, a, b))
    mutual_pairs = sorted(
        (g, a, b) for g, a, b in reachable if a != b and (g, b, a) in reachable
    )
    expected = {(g, a): min(a, b) for g, a, b in reversed(mutual_pairs)}
    set_limit(GRAPH_EDGES, limit)
    components_df = strongly_connected_components(
        spark.createDataFrame(edges, "g long, src string, dst string"), ["g"]
    )
    assert collect_sorted_rows(components_df) == sorted(
        (*node, component) for node, component in expected.items()
    )


def test_detects_cycle_in_long_ring_but_not_long_chain(spark):
    chain_df = spark.range(50_000).selectExpr(
        "'chain' AS g", "string(id) src", "string(id + 1) dst"
    )
    ring_df = chain_df.selectExpr("'ring' AS g", "src", "string(dst % 50000) AS dst")
    component_sizes_df = (
        strongly_connected_components(chain_df.union(ring_df), ["g"])
        .groupBy("g", "component")
        .count()
    )
    assert collect_sorted_rows(component_sizes_df) == [("ring", "0", 50_000)]


def test_explode_range_has_no_gaps_for_large_counts(spark):
    counts_df = spark.createDataFrame([(1,), (1024,), (2500,)], "n long")
    expected = [(n, i) for n in (1, 1024, 2500) for i in range(1, n + 1)]
    assert collect_sorted_rows(explode_range(counts_df, "n", "i")) == expected


def test_flat_map_expands_one_row_into_multiple_batches(spark):
    sizes_df = spark.createDataFrame([(0,), (10_000,), (2,)], "n long")
    expanded_df = flat_map_rows(
        sizes_df, ["n"], ["n"], lambda n: ((i,) for i in range(n)), "i long"
    )
    assert collect_sorted_rows(expanded_df.groupBy("n").agg(F.count_distinct("i"))) == [
        (2, 2),
        (10_000, 10_000),
    ]


def test_lookup_join_splits_skewed_partition(spark, capsys):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id) key", "id"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_skewed_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_explain_output(joined_df, capsys)


def test_events_are_pruned_at_scan_and_shuffled_once(spark, odd_folder, capsys):
    plan = get_explain_output(
        profiling.directly_follows(spark, str(odd_folder)), capsys
    )
    assert (
        "ReadSchema: struct<seq:bigint,log_id:string,case_id:string,activity:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(log_id)" in plan
    assert plan.partition("Window")[2].count("Exchange") == 1
    assert plan.count("Exchange") == 2


def test_sampling_applies_partial_limit_before_shuffle(spark, odd_folder, capsys):
    assert "20, Partial" in get_explain_output(
        profiling.sample_cases(spark, str(odd_folder)), capsys
    )


def test_day_runs_plan_has_no_python_udfs_or_single_partition_shuffle(
    spark, odd_folder, capsys
):
    plan = get_explain_output(feeds.day_runs(spark, str(odd_folder)), capsys)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(scratch.new_scratch_path(spark, "table"))
        scratch.write_table(spark.range(3), str(scoped_path))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.parent.exists()
    assert outer_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
