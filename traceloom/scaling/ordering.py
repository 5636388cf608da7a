"""Window functions that stay parallel when group sizes are skewed.

A standard window sends each group to one task. This module first samples the input to detect hot
groups. If there are none, it uses a standard window. Otherwise it range-partitions hot groups into
slices by their order columns, runs the window per slice, and corrects each slice with a carry value
computed from one-row summaries of the other slices. Both plans give the same result. The sample
also determines the partition count, so the rows sorted per task stay bounded as the input grows.

Order columns sort ascending with nulls first. Rows that tie on all of them must be
interchangeable.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from traceloom.scaling.limits import (
    GROUP_ROWS,
    get_min_partitions,
    is_small,
    get_shuffle_partitions,
    estimate_partitions,
)
from traceloom.scaling.scratch import materialize

_SAMPLES_PER_SLICE = 100
_SLICES_PER_TASK = 4
_SKETCHED_GROUPS = 3_000


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function that can also be computed per slice and then merged."""

    value: Column | str | None = None

    @abstractmethod
    def local(self, window: WindowSpec) -> Column:
        """Compute the measure within a single window partition."""

    @abstractmethod
    def summary(self, order: Column) -> Column:
        """Aggregate one slice into the value that the other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry value from the slice summaries of its group."""

    @abstractmethod
    def stitched(self, carry: Column, window: WindowSpec) -> Column:
        """Compute the group-wide measure from the rows of one slice and its carry value."""


class RowNumber(WindowMeasure):
    """The row's 1-based position in its group."""

    def local(self, window):
        return F.row_number().over(window).cast("long")

    def summary(self, order):
        return F.count("*")

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_running_frame(slice_window)) - summary

    def stitched(self, carry, window):
        return self.local(window) + F.zeroifnull(carry)


class Lag(WindowMeasure):
    """The value in the previous row; null for the first row."""

    def local(self, window):
        return F.lag(self.value).over(window)

    def summary(self, order):
        return F.max_by(self.value, order)

    def carry(self, summary, slice_window):
        return F.lag(summary).over(slice_window)

    def stitched(self, carry, window):
        return F.when(F.lag(F.lit(True)).over(window), self.local(window)).otherwise(
            carry
        )


class Lead(WindowMeasure):
    """The value in the next row; null for the last row."""

    def local(self, window):
        return F.lead(self.value).over(window)

    def summary(self, order):
        return F.min_by(self.value, order)

    def carry(self, summary, slice_window):
        return F.lead(summary).over(slice_window)

    def stitched(self, carry, window):
        return F.when(F.lead(F.lit(True)).over(window), self.local(window)).otherwise(
            carry
        )


class _RunningAggregate(WindowMeasure):
    """An associative aggregate over the rows up to and including the current row."""

    aggregate: Callable[[Column | str], Column]

    def local(self, window):
        return self.aggregate(self.value).over(_running_frame(window))

    def summary(self, order):
        return self.aggregate(self.value)

    def carry(self, summary, slice_window):
        return self.aggregate(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class RunningSum(_RunningAggregate):
    """The running sum. Values must not be null."""

    aggregate = staticmethod(F.sum)

    def stitched(self, carry, window):
        return self.local(window) + F.zeroifnull(carry)


class RunningXor(_RunningAggregate):
    """The running bitwise XOR. Values must not be null."""

    aggregate = staticmethod(F.bit_xor)

    def stitched(self, carry, window):
        return self.local(window).bitwiseXOR(F.zeroifnull(carry))


class RunningMax(_RunningAggregate):
    """The running maximum, ignoring nulls."""

    aggregate = staticmethod(F.max)

    def stitched(self, carry, window):
        return F.greatest(self.local(window), carry)


class _GroupAggregate(WindowMeasure):
    """An associative aggregate over the whole group, repeated on each of its rows."""

    aggregate: Callable[[Column | str], Column]

    def local(self, window):
        return self.aggregate(self.value).over(_unbounded_frame(window))

    def summary(self, order):
        return self.aggregate(self.value)

    def carry(self, summary, slice_window):
        return self.aggregate(summary).over(_unbounded_frame(slice_window))

    def stitched(self, carry, window):
        return F.coalesce(carry, self.local(window))


class GroupSum(_GroupAggregate):
    """The sum over the group."""

    aggregate = staticmethod(F.sum)


class GroupMin(_GroupAggregate):
    """The minimum value in the group."""

    aggregate = staticmethod(F.min)


class GroupMax(_GroupAggregate):
    """The maximum value in the group."""

    aggregate = staticmethod(F.max)


@dataclass(frozen=True)
class GroupSizes:
    """Statistics for grouped rows: the total row count and an upper bound on group size."""

    n_rows: int
    largest: int


def group_size_upper_bound(keys: Sequence[str]) -> Column:
    """Return an upper bound on group size, as an aggregate that can be observed during a write."""
    top_groups = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(1), F.lit(_SKETCHED_GROUPS)
    )
    # The sketch overestimates by less than 3 / _SKETCHED_GROUPS of the row count. It may return no
    # group if all group sizes are within twice that error.
    return F.greatest(
        F.get(top_groups, 0)["count"], F.ceil(F.count("*") * 6 / _SKETCHED_GROUPS)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows whose hot groups are sliced, for one or more window passes."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False
    n_tasks: int | None = None
    dealt_by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: GroupSizes | None = None,
    ) -> Self:
        """Eagerly sample `rows` and slice any hot groups. The input is read at most twice.

        It is not read at all if `sizes` shows that no group is hot.
        """
        if is_small(rows):
            return cls(rows, keys, order)
        if sizes and sizes.largest <= GROUP_ROWS.of(rows):
            return cls(
                rows, keys, order, n_tasks=estimate_partitions(rows, sizes.n_rows)
            )
        # Add a random tiebreaker so that duplicate rows can be split across slices.
        salted = rows.withColumn("_copy", F.xxhash64(F.monotonically_increasing_id()))
        sliced_order = [*order, "_copy"]
        split_points, n_tasks = _choose_split_points(salted, keys, sliced_order)
        if split_points is None:
            return cls(rows, keys, order, n_tasks=n_tasks)
        sliced = materialize(
            _assign_slices(salted, keys, sliced_order, split_points, n_tasks)
        )
        return cls(sliced, keys, sliced_order, is_sliced=True, n_tasks=n_tasks)

    def annotate(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""
        if self.is_sliced:
            rows = self._annotate_slices(measures)
        else:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            rows = self._dealt_out(self.rows, self.keys)
            rows = rows.withColumns(
                {name: m.local(window) for name, m in measures.items()}
            )
        return replace(self, rows=rows)

    def subgroups(
        self, transform: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> Self:
        """Filter, join or explode the rows and regroup them by `keys`, preserving the slices.

        `transform` must keep all columns, and `keys` must include the original grouping keys.
        """
        return replace(self, rows=transform(self.rows), keys=keys)

    def kept_together(self, n_sorted: int) -> Self:
        """Colocate each group or slice in one partition, so later passes share a single shuffle.

        A task then holds the sort buffers of all passes at once. `n_sorted` is the total number of
        rows sorted across all passes and tasks.
        """
        partition_keys = (
            [*self.keys, "_is_hot", "_slice"] if self.is_sliced else self.keys
        )
        n_tasks = estimate_partitions(self.rows, n_sorted) or get_min_partitions(
            self.rows
        )
        return replace(self, dealt_by=partition_keys, n_tasks=n_tasks)

    def result(self) -> DataFrame:
        """Return the rows without the helper columns."""
        return (
            self.rows.drop("_slice", "_is_hot", "_copy")
            if self.is_sliced
            else self.rows
        )

    def _dealt_out(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition into `n_tasks` partitions, if set, in place of the window's own shuffle."""
        return (
            rows.repartition(self.n_tasks, *(self.dealt_by or keys))
            if self.n_tasks
            else rows
        )

    def _annotate_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        # Including `_is_hot` in the window keys lets a later pass summarize only the hot rows.
        slice_keys = [*self.keys, "_is_hot", "_slice"]
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        order = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carries = (
            self.rows.filter("_is_hot")
            .groupBy(*slice_keys)
            .agg(*(m.summary(order).alias(name) for name, m in carry_measures.items()))
            .withColumns(
                {
                    name: m.carry(F.col(name), slice_window)
                    for name, m in carry_measures.items()
                }
            )
        )
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        columns = {
            n: m.stitched(F.col(f"_carry_{n}"), row_window) for n, m in measures.items()
        }
        joined = self.rows.join(materialize(carries), slice_keys, "left")
        joined = self._dealt_out(joined, slice_keys)
        return joined.withColumns(columns).select(*self.rows.columns, *measures)


def annotate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and ordered by `order`."""
    return OrderedGroups.of(rows, keys, order).annotate(**measures).result()


def annotate_all(
    rows: DataFrame, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Like `annotate`, but treat all rows as one group."""
    single_group = materialize(rows.withColumn("_all", F.lit(True)))
    return annotate(single_group, ["_all"], order, **measures).drop("_all")


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _max_split_points(rows: DataFrame, n_tasks: int | None) -> int:
    """Return twice the number of split points expected if every row were in a hot group."""
    return 2 * _SLICES_PER_TASK * max(get_shuffle_partitions(rows), n_tasks or 1)


def _choose_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int | None]:
    """Return each hot group's sorted split points (None if no group is hot) and a partition count.

    A group is hot if it exceeds one task's share of the rows. A single sample provides the group
    sizes, the split points and the partition count needed for the whole input.
    """
    min_hot_rows = GROUP_ROWS.of(rows)
    fraction = min(1.0, _SAMPLES_PER_SLICE * _SLICES_PER_TASK / min_hot_rows)
    sample = materialize(
        rows.select(*keys, F.struct(*order).alias("_cut")).sample(fraction, seed=0)
    )
    n_sampled, max_group_size = (
        sample.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
    )
    n_tasks = estimate_partitions(rows, (n_sampled or 0) / fraction)
    hot_threshold = max(
        min_hot_rows * fraction,
        (n_sampled or 0) / max(get_shuffle_partitions(rows), n_tasks or 1),
    )
    if n_sampled is None or max_group_size <= hot_threshold:
        return None, n_tasks
    samples_per_slice = int(hot_threshold // _SLICES_PER_TASK) + 1
    stride = min(samples_per_slice, _SAMPLES_PER_SLICE)
    split_points = materialize(
        sample.sample(stride / samples_per_slice, seed=1)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(F.col("_rank") % stride == 0)
        # Any split points give the same result; capping their number makes the broadcast safe.
        .limit(_max_split_points(rows, n_tasks))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    return split_points, n_tasks


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split_points: DataFrame,
    n_tasks: int | None,
) -> DataFrame:
    """Assign each row a slice index by binary search over its group's split points."""
    sliced = rows.join(F.broadcast(split_points), list(keys), "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(_max_split_points(rows, n_tasks).bit_length())):
        candidate_slice = F.col("_slice") + 2**bit
        is_at_or_after_split = F.try_element_at("_cuts", candidate_slice) <= F.struct(
            *order
        )
        sliced = sliced.withColumn(
            "_slice",
            F.when(is_at_or_after_split, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced.select(
        *rows.columns, "_slice", F.col("_cuts").isNotNull().alias("_is_hot")
    )
