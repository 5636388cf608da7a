"""DuckDB SQL for the expected final results of the streaming queries, excluding documents."""

from traceloom.plans.dataset_sql import (
    ALPHA,
    ARCHIVE,
    ARRIVAL_MS,
    CASE_EVENTS,
    HOPPING_STARTS,
    IS_LOG_KEYED,
    LOG_EVENTS,
    MINED_EVENTS,
    NET_LISTS,
)
from traceloom.plans.discovery_sql import HOPPING_DISCOVERY, TUMBLING_DISCOVERY

# Sessionize the case-keyed feed per partition. `named` tags each event with its run's first offset.
_LIVE_RUNS = f"""{CASE_EVENTS},
marked AS (
    SELECT *, day <> lag(day) OVER feed OR arrival_ms - lag(arrival_ms) OVER feed > 10000 AS cut
    FROM case_events WINDOW feed AS (PARTITION BY msg_partition ORDER BY arrival)),
runs AS (
    SELECT *, count(*) FILTER (cut) OVER (PARTITION BY msg_partition ORDER BY arrival) AS run
    FROM marked),
named AS (
    SELECT *, first(msg_offset) OVER (PARTITION BY msg_partition, run ORDER BY arrival) first_offset
    FROM runs)"""

LIVE_LOG_ANALYSIS_STREAM = f"""
WITH {_LIVE_RUNS},
traces AS (
    SELECT msg_partition, first_offset, day, case_id, min(arrival) AS opening,
           list(coalesce(nullif(lower(regexp_extract(activity, '^[A-Za-z]+')), ''), activity)
                ORDER BY arrival) AS variant
    FROM named GROUP BY ALL),
variants AS (
    SELECT msg_partition, first_offset, day, variant, count(*) AS n, min(opening) AS opening
    FROM traces GROUP BY ALL)
SELECT msg_partition, first_offset, day, sum(n * len(variant))::BIGINT AS n_events,
       sum(n)::BIGINT AS n_cases, count(*) AS n_variants,
       first(variant ORDER BY n DESC, opening) AS top_variant
FROM variants GROUP BY ALL"""

DAILY_DISCOVERY_STREAM = f"""
WITH RECURSIVE {_LIVE_RUNS},
{MINED_EVENTS} (
    SELECT struct_pack(msg_partition, first_offset, day), case_id, arrival, activity FROM named),
{ALPHA}
SELECT log.*, n_events, {NET_LISTS} FROM nets"""

TUMBLING_DISCOVERY_STREAM = TUMBLING_DISCOVERY

HOPPING_DISCOVERY_STREAM = HOPPING_DISCOVERY

CLOSED_DAILY_LOGS_STREAM = f"""
WITH {CASE_EVENTS}
SELECT day, case_id, count(*) AS n_events, list(activity ORDER BY arrival) AS activities
FROM case_events WHERE NOT is_late GROUP BY ALL"""

RELAY_STREAM = "SELECT msg_key, msg_value FROM log_records"

INGEST_LOG_RECORDS = f"""
WITH {LOG_EVENTS}
SELECT msg_partition, msg_offset, log_id IS NOT NULL AS is_valid,
       log_id, case_id, event_ms, activity
FROM log_records LEFT JOIN log_events USING (msg_partition, msg_offset)"""

DEDUPLICATE_RECORDS_STREAM = f"""
WITH {LOG_EVENTS}
SELECT msg_partition, msg_offset, log_id, case_id, event_ms, activity
FROM log_events e
WHERE NOT EXISTS (
    SELECT 1 FROM log_events o
    WHERE o.log_id = e.log_id AND o.case_id = e.case_id AND o.event_ms = e.event_ms
      AND o.activity = e.activity AND o.arrival < e.arrival
      AND e.arrival_ms - o.arrival_ms <= 3600000)"""

_RECENCY_RANK = f"""row_number() OVER (
    PARTITION BY msg_key ORDER BY {ARRIVAL_MS} DESC, msg_partition DESC, msg_offset DESC)"""

LATEST_MODELS_STREAM = f"""
SELECT msg_key, msg_partition, msg_offset, msg_value,
       count(*) OVER (PARTITION BY msg_key) AS n_versions
FROM model_records WHERE msg_key <> '' AND msg_value IS NOT NULL
QUALIFY {_RECENCY_RANK} = 1"""

SAVE_IMAGE_FILES = f"""
SELECT msg_key,
       replace(replace(replace(url_encode(msg_key), '.', '%2E'), '_', '%5F'), '~', '%7E')
           || '.png' AS file_name,
       octet_length(msg_value) AS n_bytes, sha256(msg_value) AS sha256
FROM image_records WHERE msg_key <> '' AND msg_value IS NOT NULL AND length(file_name) <= 255
QUALIFY {_RECENCY_RANK} = 1"""

HOPPING_COUNTS_STREAM = f"""
WITH keyed AS (SELECT *, {ARRIVAL_MS} AS arrival_ms FROM log_records WHERE msg_key <> '')
SELECT msg_key, start_ms, start_ms + 10000 AS end_ms, count(*) AS n_entries,
       count(*) FILTER (NOT {IS_LOG_KEYED}) AS n_malformed
FROM (SELECT *, {HOPPING_STARTS} AS start_ms FROM keyed) GROUP BY msg_key, start_ms"""

CASE_SESSIONS_STREAM = f"""
WITH {CASE_EVENTS},
marked AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY case_id ORDER BY arrival) AS gap
    FROM case_events),
sessions AS (
    SELECT *, count(*) FILTER (gap > 86400000) OVER (PARTITION BY case_id ORDER BY arrival) AS n
    FROM marked)
SELECT case_id, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, count(*) AS n_events,
       first(activity ORDER BY arrival) AS first_activity,
       last(activity ORDER BY arrival) AS last_activity
FROM sessions GROUP BY case_id, n"""

FOLLOWS_COUNTS_STREAM = f"""
WITH {LOG_EVENTS}
SELECT log_id, previous AS src, activity AS dst, count(*) AS n_steps,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM live WHERE previous IS NOT NULL GROUP BY ALL"""

DEVIATION_ALERTS_STREAM = f"""
WITH {ARCHIVE}, {LOG_EVENTS},
shown AS (
    SELECT log_id, activity, bool_or(pos = 1) AS opens, list_distinct(list(previous)) AS earlier
    FROM archive GROUP BY ALL)
SELECT msg_partition, msg_offset, log_id, case_id, previous AS previous_activity, activity,
       CASE WHEN opens IS NULL THEN 'new_activity'
            WHEN previous IS NULL AND NOT opens THEN 'new_start'
            WHEN previous IS NOT NULL AND NOT list_contains(earlier, previous) THEN 'new_step'
       END AS reason
FROM live LEFT JOIN shown USING (log_id, activity)
WHERE reason IS NOT NULL AND log_id IN (SELECT log_id FROM archive)"""
