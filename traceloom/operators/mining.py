"""Process discovery from variant counts instead of full event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.alpha import discover_nets, nets_from_steps
from traceloom.operators.logs import EventLogs
from traceloom.operators.nets import join_net_attributes
from traceloom.operators.traces import select_frequent_variants
from traceloom.operators.variant_files import parse_variants, steps_from_variants
from traceloom.scaling.scratch import materialize


def discover_from_frequent_variants(logs: EventLogs, percent: int = 80) -> DataFrame:
    """Discover each archived log's net from the top variants covering `percent` of its traces.

    Filtering out rare variants prevents noise from removing places. Each net has `n_kept_cases`
    instead of `n_events`, because only one representative trace per variant is mined.
    """
    frequent_variants = materialize(select_frequent_variants(logs, percent))
    representative_logs = logs.with_events(
        logs.events.join(frequent_variants, logs.trace_keys, "left_semi")
    )
    case_counts = frequent_variants.groupBy(*logs.keys).agg(
        F.sum("n_cases").alias("n_kept_cases")
    )
    return join_net_attributes(
        discover_nets(representative_logs).drop("n_events"), case_counts, logs.keys
    )


def discover_from_variant_files(files: DataFrame) -> DataFrame:
    """Discover one net, with `n_cases`, for each `file_name` that has at least one variant line."""
    variants = materialize(parse_variants(files))
    keys = ["file_name"]
    case_counts = variants.groupBy(keys).agg(F.sum("n_cases").alias("n_cases"))
    return join_net_attributes(
        nets_from_steps(materialize(steps_from_variants(variants)), keys),
        case_counts,
        keys,
    )
