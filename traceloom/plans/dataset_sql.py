"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

# Floor timestamps to milliseconds explicitly, because `epoch_ms` rounds to the nearest.
ARRIVAL_MS = "floor(epoch_us(arrival_ts) / 1000)::BIGINT"
EVENT_MS = "floor(epoch_us(event_ts) / 1000)::BIGINT"

# Valid archive rows, then the same rows with their trace position and previous/next activity.
ARCHIVE = f"""
usable AS (
    SELECT seq, log_id, case_id, activity, {EVENT_MS} AS event_ms, {ARRIVAL_MS} AS arrival_ms
    FROM process_events
    WHERE log_id <> '' AND case_id <> '' AND activity <> ''),
archive AS MATERIALIZED (
    SELECT *, row_number() OVER trace AS pos, lag(activity) OVER trace AS previous,
           lead(activity) OVER trace AS next, event_ms - lag(event_ms) OVER trace AS wait_ms
    FROM usable
    WINDOW trace AS (PARTITION BY log_id, case_id ORDER BY seq)),
traces AS (
    SELECT log_id, case_id, count(*) AS n_events, list(activity ORDER BY pos) AS activities,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM archive GROUP BY ALL)"""

IS_CASE_KEYED = """coalesce(
    msg_key <> '' AND regexp_full_match(msg_value, '(?s)[+-]?[0-9]{1,13},.+'), false)"""
IS_LOG_KEYED = """coalesce(
    msg_key <> '' AND regexp_full_match(msg_value, '(?s)[^,]+,[+-]?[0-9]{1,13},.+'), false)"""

# Parsed events of the two feeds; `arrival` is the sort key for arrival order.
CASE_EVENTS = f"""
case_events AS (
    SELECT msg_partition, msg_offset, {ARRIVAL_MS} AS arrival_ms, msg_key AS case_id,
           try_cast(split_part(msg_value, ',', 1) AS BIGINT) AS event_ms,
           regexp_extract(msg_value, '(?s)^[^,]*,(.*)$', 1) AS activity,
           strftime(epoch_ms(event_ms), '%Y-%m-%d') AS day,
           [arrival_ms, msg_partition, msg_offset] AS arrival,
           arrival_ms >= epoch_ms(day::TIMESTAMP) + 26 * 3600000 AS is_late
    FROM case_records WHERE {IS_CASE_KEYED})"""
LOG_EVENTS = f"""
log_events AS (
    SELECT msg_partition, msg_offset, {ARRIVAL_MS} AS arrival_ms, msg_key AS log_id,
           split_part(msg_value, ',', 1) AS case_id,
           try_cast(split_part(msg_value, ',', 2) AS BIGINT) AS event_ms,
           regexp_extract(msg_value, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS activity,
           [arrival_ms, msg_partition, msg_offset] AS arrival
    FROM log_records WHERE {IS_LOG_KEYED}),
live AS (
    SELECT *, lag(activity) OVER (PARTITION BY log_id, case_id ORDER BY arrival) AS previous
    FROM log_events)"""

# Start times of the hopping windows (10 s size, 3 s advance) that contain `arrival_ms`.
HOPPING_STARTS = """unnest(list_filter(
    [floor(arrival_ms / 3000)::BIGINT * 3000 - back FOR back IN [0, 3000, 6000, 9000]],
    lambda start: arrival_ms < start + 10000))"""
TUMBLING_START = "floor(arrival_ms / 10000)::BIGINT * 10000"

VARIANTS = r"""
numbered_lines AS (
    SELECT file_name, unnest(string_split(file_text, chr(10))) AS line,
           generate_subscripts(string_split(file_text, chr(10)), 1) AS line_no
    FROM variant_files),
variants AS (
    SELECT file_name, line_no, try_cast(rtrim(fields[1], 'x') AS BIGINT) AS n_cases,
           fields[2] AS label, fields[3:] AS activities
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS fields FROM numbered_lines)
    WHERE len(fields) >= 3 AND regexp_full_match(fields[1], '[0-9]{1,6}x?') AND n_cases > 0)"""

# Reference implementation of the Alpha algorithm; each query supplies its input as MINED_EVENTS.
# Candidates are extended one activity at a time, and the maximal candidates become places.
MINED_EVENTS = "mined_events(log, case_id, place_in_trace, activity) AS"
ALPHA = """
linked AS MATERIALIZED (
    SELECT log, activity, lag(activity) OVER trace AS previous, lead(activity) OVER trace AS next
    FROM mined_events
    WINDOW trace AS (PARTITION BY log, case_id ORDER BY place_in_trace)),
neighbours AS MATERIALIZED (
    SELECT log, activity, list_distinct(list(previous)) AS earlier,
           list_distinct(list(next)) AS later, earlier || later AS related,
           [x FOR x IN earlier IF NOT list_contains(later, x)] AS causes,
           [x FOR x IN later IF NOT list_contains(earlier, x)] AS effects
    FROM (SELECT DISTINCT * FROM linked) GROUP BY log, activity
    HAVING NOT list_contains(later, activity)),
candidates(log, inputs, outputs) AS (
    SELECT a.log, [a.activity], [b.activity]
    FROM neighbours a JOIN neighbours b ON a.log = b.log AND list_contains(a.effects, b.activity)
    UNION
    SELECT log, if(is_input, list_sort(inputs || [activity]), inputs),
           if(is_input, outputs, list_sort(outputs || [activity]))
    FROM candidates JOIN neighbours USING (log), (VALUES (true), (false)) sides(is_input)
    WHERE if(is_input, list_has_all(effects, outputs), list_has_all(causes, inputs))
      AND NOT list_has_any(related || [activity], if(is_input, inputs, outputs))),
extensible AS (
    SELECT log, inputs, outputs FROM candidates JOIN neighbours USING (log)
    WHERE list_has_all(effects, outputs) AND NOT list_has_any(related || [activity], inputs)
       OR list_has_all(causes, inputs) AND NOT list_has_any(related || [activity], outputs)),
places AS MATERIALIZED (
    SELECT *, '([' || array_to_string(inputs, ', ') || '],[' || array_to_string(outputs, ', ')
              || '])' AS name
    FROM (FROM candidates EXCEPT FROM extensible)),
outlines AS (
    SELECT log, count(*) AS n_events, list_sort(list(DISTINCT activity)) AS transitions,
           list_sort(list(DISTINCT activity) FILTER (previous IS NULL)) AS starts,
           list_sort(list(DISTINCT activity) FILTER (next IS NULL)) AS ends
    FROM linked GROUP BY log),
nets AS (
    SELECT outlines.*, coalesce(names, []) AS places
    FROM outlines
    LEFT JOIN (SELECT log, list_sort(list(name)) AS names FROM places GROUP BY log) USING (log))"""

NET_LISTS = "transitions, starts, ends, places"
