"""DuckDB reference SQL for the feed queries."""

from traceloom.plans.dataset_sql import (
    ARRIVAL_MS,
    CASE_EVENTS,
    EVENT_MS,
    HOPPING_STARTS,
    IS_CASE_KEYED,
    IS_LOG_KEYED,
    LOG_EVENTS,
    TUMBLING_START,
    VARIANTS,
)

INGEST_CASE_RECORDS = f"""
WITH {CASE_EVENTS}
SELECT msg_partition, msg_offset, case_id IS NOT NULL AS is_valid, case_id, event_ms, activity, day
FROM case_records LEFT JOIN case_events USING (msg_partition, msg_offset)"""

WIRE_FORMAT_AUDIT = f"""
WITH tested AS (
    SELECT *, {IS_CASE_KEYED} AS by_case, {IS_LOG_KEYED} AS by_log
    FROM (SELECT 'case_records' AS source_table, * FROM case_records
          UNION ALL SELECT 'log_records', * FROM log_records))
SELECT source_table, msg_partition, count(*) AS n_records,
       count(*) FILTER (by_case AND NOT by_log) AS n_case_keyed,
       count(*) FILTER (by_log AND NOT by_case) AS n_log_keyed,
       count(*) FILTER (by_case AND by_log) AS n_both,
       count(*) FILTER (NOT by_case AND NOT by_log) AS n_neither,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM tested GROUP BY ALL"""

READ_VARIANT_FILES = f"WITH {VARIANTS} SELECT * FROM variants"

PUBLISH_VARIANT_LOGS = f"""
WITH {VARIANTS},
days AS (SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS d FROM variant_files),
cases AS (SELECT *, unnest(range(1, n_cases + 1)) AS i FROM variants JOIN days USING (file_name)),
steps AS (SELECT *, unnest(range(1, len(activities) + 1)) AS p FROM cases),
timed AS (
    SELECT *, label || '.' || i || '.' || d AS case_id,
           epoch_ms(TIMESTAMP '2018-01-01')
           + 1000 * (d * 86400 + 86399 * p // len(activities)) AS ms
    FROM steps)
SELECT d || '_' || file_name AS msg_key,
       row_number() OVER (PARTITION BY d ORDER BY ms, p, case_id, line_no) AS feed_pos,
       case_id || ',' || ms || ',' || activities[p] AS msg_value
FROM timed"""

PUBLISH_KEYED_LINES = """
SELECT line_no, split_part(line_text, ':', 1) AS msg_key,
       regexp_extract(line_text, '(?s)^[^:]*:(.*)$', 1) AS msg_value
FROM keyed_lines WHERE contains(line_text, ':')"""

SPLIT_ENTRIES = f"""
WITH lines AS (SELECT *, rtrim(msg_value, '|') AS entries FROM ({PUBLISH_KEYED_LINES}))
SELECT line_no, generate_subscripts(string_split(entries, '|'), 1) AS pos, msg_key,
       unnest(string_split(entries, '|')) AS entry
FROM lines WHERE entries <> ''"""

ENCODE_EVENTS = f"""
WITH timed AS (
    SELECT *, {EVENT_MS} || ',' || activity AS entry
    FROM process_events WHERE event_ts IS NOT NULL AND case_id <> '' AND activity <> '')
SELECT seq, 'case_keyed' AS wire_format, case_id AS msg_key, entry AS msg_value FROM timed
UNION ALL
SELECT seq, 'log_keyed', log_id, case_id || ',' || entry
FROM timed WHERE log_id <> '' AND NOT contains(case_id, ',')"""

PUBLISH_RECONCILIATION = f"""
WITH models AS (
    SELECT msg_key, count(*) AS n, max({ARRIVAL_MS}) AS ms
    FROM model_records WHERE msg_key <> '' AND msg_value <> '' GROUP BY ALL),
images AS (
    SELECT msg_key, count(*) AS n, max({ARRIVAL_MS}) AS ms
    FROM image_records WHERE msg_key <> '' AND octet_length(msg_value) > 0 GROUP BY ALL)
SELECT msg_key, coalesce(models.n, 0) AS n_models, coalesce(images.n, 0) AS n_images,
       models.ms AS last_model_ms, images.ms AS last_image_ms,
       CASE WHEN models.n IS NULL THEN 'no_model' WHEN images.n IS NULL THEN 'no_image'
            WHEN images.ms < models.ms THEN 'stale_image' ELSE 'ok' END AS status
FROM models FULL JOIN images USING (msg_key)"""

LOCAL_DAILY_LOGS = f"""
WITH {CASE_EVENTS}
SELECT strftime(timezone('Europe/Berlin', timezone('UTC', epoch_ms(event_ms))), '%Y-%m-%d') AS day,
       count(*) AS n_events, count(DISTINCT case_id) AS n_cases,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM case_events GROUP BY 1"""

DAY_RUNS = f"""
WITH {CASE_EVENTS},
marked AS (
    SELECT *,
           day IS DISTINCT FROM lag(day) OVER (PARTITION BY msg_partition ORDER BY arrival) AS cut
    FROM case_events),
runs AS (
    SELECT *, count(*) FILTER (cut) OVER (PARTITION BY msg_partition ORDER BY arrival) AS run_no
    FROM marked)
SELECT msg_partition, run_no, day, first(msg_offset ORDER BY arrival) AS first_offset,
       last(msg_offset ORDER BY arrival) AS last_offset,
       count(*) AS n_events, count(DISTINCT case_id) AS n_cases
FROM runs GROUP BY ALL"""

IDLE_SESSIONS = f"""
WITH {CASE_EVENTS},
marked AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY msg_partition ORDER BY arrival) AS gap
    FROM case_events),
sessions AS (
    SELECT *, count(*) FILTER (gap > 10000) OVER (PARTITION BY msg_partition ORDER BY arrival) AS n
    FROM marked)
SELECT msg_partition, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms,
       count(*) AS n_events, count(DISTINCT case_id) AS n_cases
FROM sessions GROUP BY msg_partition, n"""

_KEYED_VALUES = f"""
keyed AS (
    SELECT *, {ARRIVAL_MS} AS arrival_ms, [arrival_ms, msg_partition, msg_offset] AS arrival
    FROM log_records WHERE msg_key <> '' AND msg_value IS NOT NULL)"""

HOPPING_ENTRY_TEXT = f"""
WITH {_KEYED_VALUES}
SELECT msg_key || '[' || start_ms || ',' || (start_ms + 10000) || ')' AS window_key,
       count(*) AS n_entries, string_agg(msg_value, '|' ORDER BY arrival) AS entry_text
FROM (SELECT *, {HOPPING_STARTS} AS start_ms FROM keyed)
WHERE msg_value <> '' AND NOT contains(msg_value, '|')
GROUP BY msg_key, start_ms"""

TUMBLING_ENTRY_LISTS = f"""
WITH {_KEYED_VALUES}
SELECT msg_key, start_ms, start_ms + 10000 AS end_ms, list(msg_value ORDER BY arrival) AS entries
FROM (SELECT *, {TUMBLING_START} AS start_ms FROM keyed) GROUP BY msg_key, start_ms"""

WINDOW_CUT_CASES = f"""
WITH {LOG_EVENTS},
fragments AS (
    SELECT DISTINCT log_id, case_id, size_s, floor(arrival_ms / (1000 * size_s)) AS span
    FROM (SELECT *, unnest([3, 10, 60, 300]) AS size_s FROM log_events)),
counted AS (SELECT *, count(*) OVER (PARTITION BY log_id, case_id, size_s) AS n FROM fragments)
SELECT log_id AS msg_key, size_s, count(DISTINCT span) AS n_windows,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT case_id) FILTER (n > 1) AS n_cut_cases,
       count(*) AS n_fragments
FROM counted GROUP BY ALL"""

FEED_LATENESS = f"""
WITH {CASE_EVENTS},
linked AS (
    SELECT *, event_ms < lag(event_ms) OVER (PARTITION BY msg_partition ORDER BY arrival) AS is_back
    FROM case_events),
days AS (
    SELECT msg_partition, strftime(epoch_ms(arrival_ms), '%Y-%m-%d') AS arrival_day, count(*) AS n,
           count(*) FILTER (is_back) AS n_backwards, list_sort(list(arrival_ms - event_ms)) AS ms
    FROM linked GROUP BY ALL)
SELECT msg_partition, arrival_day, n AS n_events, n_backwards,
       ms[(50 * n + 99) // 100] AS p50_delay_ms, ms[(99 * n + 99) // 100] AS p99_delay_ms,
       ms[n] AS max_delay_ms
FROM days"""
