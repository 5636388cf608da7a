"""DuckDB reference SQL for the discovery queries. Serialized documents and IDs are excluded."""

from traceloom.plans.dataset_sql import (
    ALPHA,
    ARCHIVE,
    CASE_EVENTS,
    HOPPING_STARTS,
    LOG_EVENTS,
    MINED_EVENTS,
    NET_LISTS,
    TUMBLING_START,
)

_ARCHIVE_NETS = f"""
WITH RECURSIVE {ARCHIVE},
{MINED_EVENTS} (SELECT log_id, case_id, seq, activity FROM usable), {ALPHA}"""

_DAILY_NETS = f"""
WITH RECURSIVE {CASE_EVENTS},
{MINED_EVENTS} (SELECT day, case_id, arrival, activity FROM case_events), {ALPHA}"""

DAILY_DISCOVERY = f"{_DAILY_NETS} SELECT log AS day, n_events, {NET_LISTS} FROM nets"

DAILY_MODEL_DRIFT = f"""{_DAILY_NETS},
days AS (
    SELECT log AS day, lag(log) OVER (ORDER BY log) AS previous_day FROM outlines
    QUALIFY previous_day IS NOT NULL),
today AS (SELECT day, inputs, outputs, previous_day FROM days JOIN places ON log = day),
earlier AS (SELECT day, inputs, outputs, previous_day FROM days JOIN places ON log = previous_day)
SELECT *, 'added' AS change_kind FROM (FROM today EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM today)"""

LATE_DAY_REFRESH = f"""
WITH RECURSIVE {CASE_EVENTS},
{MINED_EVENTS} (
    SELECT [day, 'whole'], case_id, arrival, activity FROM case_events
    UNION ALL SELECT [day, 'early'], case_id, arrival, activity FROM case_events WHERE NOT is_late),
{ALPHA},
changed AS (
    SELECT log[1] AS day, name, min(log[2]) AS edition
    FROM places GROUP BY log[1], inputs, outputs, name HAVING count(*) = 1),
days AS (
    SELECT day, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late
    FROM case_events GROUP BY day HAVING n_late > 0)
SELECT day, n_on_time, n_late,
       coalesce(list_sort(list(name) FILTER (edition = 'whole')), []) AS places_added,
       coalesce(list_sort(list(name) FILTER (edition = 'early')), []) AS places_removed
FROM days LEFT JOIN changed USING (day) GROUP BY day, n_on_time, n_late"""

TUMBLING_DISCOVERY = f"""
WITH RECURSIVE {LOG_EVENTS},
{MINED_EVENTS} (
    SELECT struct_pack(msg_key := log_id, start_ms := {TUMBLING_START}), case_id, arrival, activity
    FROM log_events),
{ALPHA}
SELECT log.msg_key AS msg_key, log.start_ms AS start_ms, n_events, {NET_LISTS} FROM nets"""

HOPPING_DISCOVERY = f"""
WITH RECURSIVE {LOG_EVENTS},
{MINED_EVENTS} (
    SELECT log_id || '[' || start_ms || ',' || (start_ms + 10000) || ')', case_id, arrival, activity
    FROM (SELECT *, {HOPPING_STARTS} AS start_ms FROM log_events)),
{ALPHA}
SELECT log AS model_key, n_events, {NET_LISTS} FROM nets"""

DISCOVER_NETS = f"{_ARCHIVE_NETS} SELECT log AS log_id, n_events, {NET_LISTS} FROM nets"

MAXIMAL_PLACES = (
    f"{_ARCHIVE_NETS} SELECT log AS log_id, inputs, outputs, name FROM places"
)

CANDIDATE_PLACES = f"""{_ARCHIVE_NETS}
SELECT log AS log_id, inputs, outputs, name IS NOT NULL AS is_maximal
FROM candidates LEFT JOIN places USING (log, inputs, outputs)"""

NET_NODES = f"""{_ARCHIVE_NETS}
SELECT log AS log_id, 'place' AS kind, name, inputs, outputs, 0 AS initial_tokens FROM places
UNION ALL SELECT log, 'transition', unnest(transitions), [], [], 0 FROM outlines
UNION ALL SELECT log, 'place', 'Start', [], [], 1 FROM outlines
UNION ALL SELECT log, 'place', 'End', [], [], 0 FROM outlines"""

NET_ARCS = f"""{_ARCHIVE_NETS}
SELECT log AS log_id, 'place' AS source_kind, name AS source_name, unnest(outputs) AS target_name
FROM places
UNION ALL SELECT log, 'transition', unnest(inputs), name FROM places
UNION ALL SELECT log, 'place', 'Start', unnest(starts) FROM outlines
UNION ALL SELECT log, 'transition', unnest(ends), 'End' FROM outlines"""

DISCOVERY_BY_CLASSIFIER = f"""
WITH RECURSIVE {ARCHIVE},
{MINED_EVENTS} (
    SELECT log_id, case_id, seq,
           coalesce(nullif(lower(regexp_extract(activity, '^[A-Za-z]+')), ''), activity)
    FROM usable),
{ALPHA},
raw AS (SELECT log_id, count(DISTINCT activity) AS n_raw_activities FROM usable GROUP BY ALL)
SELECT log_id, n_raw_activities, {NET_LISTS} FROM nets JOIN raw ON log = log_id"""

EVENT_TIME_DISCOVERY = f"""
WITH RECURSIVE {ARCHIVE},
{MINED_EVENTS} (
    SELECT log_id, case_id, [event_ms, min(seq)], activity
    FROM usable WHERE event_ms IS NOT NULL GROUP BY log_id, case_id, activity, event_ms),
{ALPHA}
SELECT log AS log_id, n_events, {NET_LISTS} FROM nets"""

FREQUENT_VARIANT_DISCOVERY = f"""
WITH RECURSIVE {ARCHIVE},
counted AS (
    SELECT log_id, activities, count(*) AS n, min(first_seq) AS seen FROM traces GROUP BY ALL),
kept AS MATERIALIZED (
    SELECT * FROM counted
    QUALIFY 5 * (sum(n) OVER (PARTITION BY log_id ORDER BY n DESC, seen) - n)
            < 4 * sum(n) OVER (PARTITION BY log_id)),
{MINED_EVENTS} (
    SELECT log_id, seen, generate_subscripts(activities, 1), unnest(activities) FROM kept),
{ALPHA},
sizes AS (SELECT log_id, sum(n)::BIGINT AS n_kept_cases FROM kept GROUP BY ALL)
SELECT log_id, n_kept_cases, {NET_LISTS} FROM nets JOIN sizes ON log = log_id"""

USER_JOURNEY_DISCOVERY = f"""
WITH RECURSIVE {MINED_EVENTS} (
    SELECT struct_pack(user_group := user_id // 10, day := strftime(ts, '%Y-%m-%d')), user_id,
           struct_pack(event_id, ts, event_type), event_type
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type <> ''),
{ALPHA}
SELECT log.user_group AS user_group, log.day AS day, inputs, outputs, name FROM places"""

INCREMENTAL_DISCOVERY = f"""
WITH RECURSIVE {ARCHIVE},
dated AS (
    SELECT *, strftime(date_trunc('week', epoch_ms(arrival_ms)), '%Y-%m-%d') AS monday FROM usable),
loads AS (SELECT DISTINCT log_id, monday AS week_start FROM dated),
{MINED_EVENTS} (
    SELECT [log_id, week_start], case_id, seq, activity
    FROM dated JOIN loads USING (log_id) WHERE monday <= week_start),
{ALPHA}
SELECT log[1] AS log_id, log[2] AS week_start, n_events, {NET_LISTS} FROM nets"""

IDENTICAL_NET_GROUPS = f"""{_ARCHIVE_NETS},
sets AS (SELECT log, list_sort(list([inputs, outputs])) AS place_set FROM places GROUP BY log)
SELECT log AS log_id, min(log) OVER same AS group_log_id, count(*) OVER same AS group_size
FROM outlines LEFT JOIN sets USING (log)
WINDOW same AS (PARTITION BY transitions, starts, ends, place_set)"""

WORKFLOW_NET_CHECK = f"""{_ARCHIVE_NETS},
from_start(log, activity) AS (
    SELECT log, unnest(starts) FROM outlines
    UNION
    SELECT log, unnest(outputs) FROM from_start JOIN places USING (log)
    WHERE list_contains(inputs, activity)),
to_end(log, activity) AS (
    SELECT log, unnest(ends) FROM outlines
    UNION
    SELECT log, unnest(inputs) FROM to_end JOIN places USING (log)
    WHERE list_contains(outputs, activity))
SELECT log AS log_id, [x FOR x IN transitions IF NOT list_contains(reached, x)] AS unreachable,
       [x FOR x IN transitions IF NOT list_contains(ending, x)] AS dead_ends,
       len(unreachable) + len(dead_ends) = 0 AS is_workflow_net
FROM outlines
JOIN (SELECT log, list(activity) AS reached FROM from_start GROUP BY log) USING (log)
JOIN (SELECT log, list(activity) AS ending FROM to_end GROUP BY log) USING (log)"""

HEURISTIC_DEPENDENCY_GRAPH = f"""
WITH {ARCHIVE},
steps AS (
    SELECT log_id, previous AS src, activity AS dst, count(*) AS n,
           count(*) FILTER (previous = next) AS n_returns
    FROM archive WHERE previous IS NOT NULL GROUP BY ALL),
weighed AS (
    SELECT f.log_id, f.src, f.dst, f.n AS n_steps, f.n_returns + coalesce(b.n_returns, 0) AS m,
           if(f.src = f.dst, f.n / (f.n + 1),
              (f.n - coalesce(b.n, 0)) / (f.n + coalesce(b.n, 0) + 1)) AS dependency,
           if(f.src = f.dst, null, dependency) AS rival
    FROM steps f LEFT JOIN steps b ON (f.log_id, f.src, f.dst) = (b.log_id, b.dst, b.src))
SELECT log_id, src, dst, n_steps, dependency,
       CASE WHEN dependency >= 0.9 THEN 'strong'
            WHEN src <> dst AND m >= 9 THEN 'short_loop'
            WHEN rival > 0 AND (rival = max(rival) OVER (PARTITION BY log_id, src)
                                OR rival = max(rival) OVER (PARTITION BY log_id, dst)) THEN 'best'
       END AS reason
FROM weighed QUALIFY reason IS NOT NULL"""
