"""Check every catalog query against its reference SQL or brute-force implementation."""

import pytest

from tests.expectations import verify_query
from tests.odd_tables import write_empty_tables
from traceloom.plans.catalog import get_all_queries
from traceloom.scaling import limits

FORCE_SLICING_CONF = {limits.SMALL_BYTES: 1, limits.GROUP_ROWS: 8}


@pytest.mark.parametrize("name", get_all_queries())
def test_query_matches_reference_on_edge_case_tables(spark, odd_folder, name):
    n_rows = verify_query(spark, name, odd_folder)
    assert n_rows > 0 or name == "drift_points"


@pytest.mark.parametrize(
    "name",
    [
        "daily_discovery",
        "variant_files_discovery",
        "user_journey_discovery",
        "heuristic_dependency_graph",
        "process_tree_discovery",
        "import_pnml_models",
        "alignment_costs",
        "similar_logs",
        "sample_cases",
        "next_activity_prediction",
        "remaining_time_prediction",
        "case_outcome_prediction",
        "trace_clustering",
        "drift_points",
    ],
)
def test_query_matches_reference_on_sample_data(spark, data_root, name):
    assert verify_query(spark, name, data_root / "sf0.01") > 0


@pytest.mark.parametrize(
    "name",
    [
        "daily_discovery",
        "tumbling_discovery_stream",
        "live_log_analysis_stream",
        "incremental_discovery",
        "process_tree_discovery",
        "export_xes_logs",
        "trace_clustering",
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert verify_query(spark, name, write_empty_tables(tmp_path)) == 0


@pytest.mark.parametrize(
    ("name", "lowered"),
    [
        ("discover_nets", {**FORCE_SLICING_CONF, limits.SEARCH_PAIRS: 6}),
        ("process_tree_discovery", FORCE_SLICING_CONF),
        ("day_runs", FORCE_SLICING_CONF),
        ("token_replay", FORCE_SLICING_CONF),
        ("model_precision", FORCE_SLICING_CONF),
        ("per_log_analysis", FORCE_SLICING_CONF),
        ("footprint_matrix", {limits.TILE_MEMBERS: 2}),
        ("eventually_follows", {limits.TILE_MEMBERS: 3}),
        ("similar_logs", {limits.TILE_MEMBERS: 2}),
        ("process_families", {limits.TILE_MEMBERS: 2}),
        ("workflow_net_check", {limits.GRAPH_EDGES: 6}),
        ("expected_remaining_steps", {limits.CHAIN_STATES: 6}),
        ("net_soundness", {limits.EXPLORED_MARKINGS: 3}),
    ],
    ids=lambda value: value if isinstance(value, str) else "lowered",
)
def test_large_group_plans_match_reference(spark, odd_folder, set_limit, name, lowered):
    for limit, value in lowered.items():
        set_limit(limit, value)
    verify_query(spark, name, odd_folder)
