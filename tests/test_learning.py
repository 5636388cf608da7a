import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from tests.building import (
    ARCHIVE_COLUMNS,
    make_event_logs,
    assign_offsets,
    record_columns,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from traceloom.functions.times import DAY_MS
from traceloom.jobs import learning
from traceloom.operators import (
    clustering,
    drift,
    markov,
    per_log,
    similarity,
    sketches,
    traces,
)
from traceloom.operators.alpha import discover_nets
from traceloom.operators.logs import EventLogs
from traceloom.scaling.limits import TILE_MEMBERS
from traceloom.scaling.scratch import materialize
from traceloom.sources.inputs import read_logs


def write_archive(path, cases) -> str:
    """Write `(log, day, trace)` cases to an event archive, spacing events one minute apart."""
    events = [
        (log, f"case-{case_no}", activity, *[day * DAY_MS + 60_000 * pos] * 2)
        for case_no, (log, day, trace) in enumerate(cases)
        for pos, activity in enumerate(trace)
    ]
    return write_rows(
        path, [(seq, *event) for seq, event in enumerate(events)], ARCHIVE_COLUMNS
    )


def test_drift_detection_finds_change_dates_and_ignores_noise(spark, tmp_path):
    rng = random.Random(5)
    days = [day for day in range(60) for _ in range(4)]
    variants = ["abd", "acd", "adb", "ab"]
    weights = [10, 10, 1, 1]
    cases = [
        (f"noisy-{n}", d, *rng.choices(variants, weights))
        for n in range(10)
        for d in days
    ]
    cases += [("changing", day, "axd" if 20 <= day < 41 else "abd") for day in days]
    logs = read_logs(spark, write_archive(tmp_path / "archive.parquet", cases))
    drift_df = materialize(drift.drift_points(logs))
    drift_dates = collect_sorted_rows(drift_df, "log_id", "day")
    assert drift_dates == [("changing", "1970-01-21"), ("changing", "1970-02-11")]
    nets_df = discover_nets(drift.split_by_stable_period(logs, drift_df)).filter(
        "log_id = 'changing'"
    )
    period_transitions = [
        (n, "".join(names))
        for n, names in collect_sorted_rows(nets_df, "period_no", "transitions")
    ]
    assert period_transitions == [(1, "abd"), (2, "adx"), (3, "abd")]


def test_saved_model_scores_new_cases_without_test_set_leakage(spark, tmp_path):
    cases = [("log", 0, "acx")] * 30 + [("log", 0, "bcy")] * 25
    cases += [("log", 9, "bcy")] * 10 + [("log", 9, "acz")] * 40
    source_path = write_archive(tmp_path / "past.parquet", cases)
    model_dir = str(tmp_path / "learnt")
    learning.train_predictor(
        spark, "next-activity", source_path, model_dir, "1970-01-05"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{model_dir}/quality")) == [
        (100, "accuracy", 0.6, 0.5)
    ]

    running_cases = [
        ("log", 10, "ac"),
        ("log", 10, "bc"),
        ("new", 10, "a"),
        ("log", 10, "?"),
    ]
    source_path = write_archive(tmp_path / "running.parquet", running_cases)
    scored_df = learning.score_cases(
        spark, "next-activity", source_path, model_dir, str(tmp_path / "scores")
    )
    assert [
        prediction
        for _, prediction in collect_sorted_rows(scored_df, "case_id", "predicted")
    ] == [*"xycc"]


def test_discovers_one_net_per_cluster(spark, tmp_path):
    cases = enumerate(["abc", "xy"] * 5)
    messages = [
        (0, f"c{n}", f"0,{activity}") for n, trace in cases for activity in trace
    ]
    source_path = write_rows(
        tmp_path / "feed.parquet", assign_offsets(messages), record_columns()
    )
    learning.cluster_and_mine(spark, source_path, str(tmp_path))
    nets_df = spark.read.parquet(str(tmp_path / "nets"))
    assert collect_sorted_rows(nets_df, "transitions") == [
        (("a", "b", "c"),),
        (("x", "y"),),
    ]


def test_expected_steps_are_exact_for_loop_with_low_exit_probability(spark):
    steps_df = markov.expected_remaining_steps(
        make_event_logs(spark, {"log": ["ab" * 5_000 + "c"]})
    )
    assert_same_rows(
        steps_df.select("expected_steps").collect(), [(10_000,), (9_999,), (0,)]
    )


def test_similar_logs_and_families_match_brute_force_with_hot_pairs(spark, set_limit):
    rng = random.Random(6)
    common_pairs = [a + b for a in "abcde" for b in "abcde"]
    pairs_by_log = {
        f"{n:03}": set(rng.sample(common_pairs, rng.randrange(1, 9)))
        for n in range(120)
    }
    # Near-duplicate logs share several rare pairs, so they are matched more than once.
    rare_pairs = [a + b for a in "vwxyz" for b in "vwxyz"]
    pairs_by_log |= {f"near-{n:02}": set(rng.sample(rare_pairs, 21)) for n in range(15)}
    log_pairs = combinations(pairs_by_log.items(), 2)
    jaccard_scores = [(a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in log_pairs]
    expected_matches = [(a, b, score) for a, b, score in jaccard_scores if score >= 0.5]
    family_by_log = {log: {log} for log in pairs_by_log}
    for a, b, _ in expected_matches:
        family_by_log.update(
            dict.fromkeys(merged := family_by_log[a] | family_by_log[b], merged)
        )
    set_limit(TILE_MEMBERS, 4)
    logs = make_event_logs(spark, pairs_by_log)
    assert_same_rows(
        similarity.similar_logs(logs, percent=50).collect(), expected_matches
    )
    expected_families = [
        (log, min(members), len(members)) for log, members in family_by_log.items()
    ]
    assert collect_sorted_rows(similarity.process_families(logs)) == expected_families


def test_sampling_depends_on_seed_not_row_order(spark):
    logs = make_event_logs(spark, {"log": ["ab"] * 100})
    shuffled_logs = logs.with_events(logs.events.repartition(7))
    baseline, same_seed, other_seed = (
        collect_sorted_rows(traces.sample_traces(source, 5, seed))
        for source, seed in ((logs, 1), (shuffled_logs, 1), (logs, 2))
    )
    assert baseline == same_seed != other_seed


def test_daily_sketches_merge_for_any_period(spark, tmp_path):
    cases = [("log", n % 3, str(n % 5_000)) for n in range(30_000)]
    logs = read_logs(spark, write_archive(tmp_path / "archive.parquet", cases))
    sketches_df = materialize(sketches.build_daily_sketches(logs))
    assert all(len(row.cases) < 10_000 for row in sketches_df.collect())
    estimates = sketches.estimate_log_sizes(
        sketches_df.filter("day >= '1970-01-02'")
    ).first()
    assert (estimates.approx_cases, estimates.approx_variants) == pytest.approx(
        (20_000, 5_000), rel=0.04
    )


def test_custom_analysis_receives_complete_ordered_logs_of_any_size(spark):
    def summarize_log(batches):
        seqs = [batch["seq"].to_numpy() for batch in batches]
        deltas = np.diff(np.concatenate(seqs))
        return {
            "n": [len(deltas) + 1],
            "in_order": [deltas.min() > 0],
            "in_pieces": [len(seqs) > 1],
        }

    events_df = spark.range(1_000_002).selectExpr(
        "if(id < 2, 'small', 'hot') log_id", "-id AS seq"
    )
    analysis = per_log.LogAnalysis(
        "n long, in_order boolean, in_pieces boolean", summarize_log
    )
    result_df = analysis(EventLogs(events_df.selectExpr("*", "'c' AS case_id")))
    assert collect_sorted_rows(result_df) == [
        ("hot", 1_000_000, True, True),
        ("small", 2, True, False),
    ]


def test_clustering_separates_activities_with_colliding_hashes(spark):
    hashing_tf = HashingTF(numFeatures=4_096)
    names_by_hash = {}
    for name in map(str, range(300)):
        names_by_hash.setdefault(hashing_tf.indexOf(name), []).append(name)
    colliding_names = max(names_by_hash.values(), key=len)[:2]
    events_df = make_event_logs(
        spark, {"log": [[name] for name in colliding_names] * 3}
    ).events
    clusters_df = (
        clustering.cluster_cases(events_df, 2)
        .select("cluster_id", "distance")
        .distinct()
    )
    assert collect_sorted_rows(clusters_df) == [(0, 0), (1, 0)]
