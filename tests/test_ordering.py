import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.measuring import with_row_counter
from traceloom.scaling import ordering
from traceloom.scaling.limits import GROUP_ROWS, SMALL_BYTES
from traceloom.scaling.ordering import OrderedGroups
from traceloom.scaling.percentiles import summarize_groups
from traceloom.scaling.scratch import materialize, materialize_with_metric


@pytest.fixture(autouse=True)
def slice_small_groups(set_limit):
    set_limit(SMALL_BYTES, 1)
    set_limit(GROUP_ROWS, 5)


def table(spark, rows):
    schema = "key string, major long, minor long, n long, text string"
    return materialize(spark.createDataFrame(rows, schema))


def generate_skewed_rows():
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot"] * 8 + [None, "a", "b"]),
            rng.choice([None, -1, 0, 0, 0, 7]),
            minor,
            rng.randrange(-9, 9),
            rng.choice([None, None, "x", "y"]),
        )
        for minor in range(400)
    ]


def test_sliced_windows_match_unsliced_windows(spark):
    df = table(spark, generate_skewed_rows())
    window_functions = {
        "position": ordering.RowNumber(),
        "previous": ordering.Lag("text"),
        "following": ordering.Lead("text"),
        "running_sum": ordering.RunningSum("n"),
        "running_xor": ordering.RunningXor("n"),
        "running_max": ordering.RunningMax(F.expr("if(text = 'x', minor, null)")),
        "group_sum": ordering.GroupSum("n"),
        "group_min": ordering.GroupMin("minor"),
        "group_max": ordering.GroupMax("minor"),
    }
    sliced = OrderedGroups.of(df, ["key"], ["major", "minor"])
    unsliced = OrderedGroups(df, ["key"], ["major", "minor"])
    assert sliced.is_sliced
    assert collect_sorted_rows(
        sliced.annotate(**window_functions).result()
    ) == collect_sorted_rows(unsliced.annotate(**window_functions).result())


@pytest.mark.parametrize(
    "rows",
    [generate_skewed_rows(), [("hot", 1, 1, 1, "x")] * 400],
    ids=["hot key", "copies of a row"],
)
def test_hot_key_is_split_into_bounded_slices(spark, rows):
    sliced = OrderedGroups.of(table(spark, rows), ["key"], ["major", "minor"])
    slice_sizes_df = sliced.rows.groupBy("key", "_slice").count()
    assert max(collect_sorted_rows(slice_sizes_df, "count")) <= (len(rows) // 6,)
    ranked_df = sliced.annotate(pos=ordering.RowNumber()).result().filter("key = 'hot'")
    assert collect_sorted_rows(ranked_df, "pos") == [
        (n + 1,) for n in range(ranked_df.count())
    ]


def test_source_is_scanned_twice_regardless_of_window_passes(spark):
    df, rows_read = with_row_counter(table(spark, generate_skewed_rows()))
    sliced = OrderedGroups.of(df, ["key"], ["major", "minor"]).annotate(
        pos=ordering.RowNumber()
    )
    assert sliced.annotate(total=ordering.RunningSum("pos")).result().collect()
    assert sliced.is_sliced and rows_read.value == 2 * 400


def test_balanced_groups_are_not_sliced(spark):
    df = table(spark, [(str(n % 20), 0, n, 0, "") for n in range(400)])
    assert not OrderedGroups.of(df, ["key"], ["minor"]).is_sliced


def test_annotate_all_assigns_global_row_numbers(spark):
    ranked_df = ordering.annotate_all(
        spark.range(100), ["id"], pos=ordering.RowNumber()
    )
    assert collect_sorted_rows(ranked_df) == [(n, n + 1) for n in range(100)]


def test_percentiles_use_exact_ranks(spark):
    values = [*range(1, 198), 500, 500, 900]
    df = table(spark, [("hot", 0, 0, n, "") for n in values] + [("one", 0, 0, -4, "")])
    summary_df = summarize_groups(df, ["key"], "n", {"p50": 50, "p99": 99})
    assert collect_sorted_rows(summary_df) == [
        ("hot", 200, sum(values) / 200, 900, 100, 500),
        ("one", 1, -4, -4, -4, -4),
    ]


@pytest.mark.parametrize("n_largest", [1, 15, 300, 20_000])
def test_observed_metric_is_upper_bound_on_group_size(spark, n_largest):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        f"if(id < {n_largest}, null, id) AS key"
    )
    _, upper_bound = materialize_with_metric(
        df, ordering.group_size_upper_bound(["key"])
    )
    assert n_largest <= upper_bound <= n_largest + 100
