"""DuckDB reference SQL for the log profiling queries."""

from traceloom.plans.dataset_sql import ARCHIVE

ASSEMBLE_TRACES = f"WITH {ARCHIVE} SELECT * FROM traces"

ASSEMBLE_LOGS = f"""
WITH {ARCHIVE}
SELECT log_id, count(DISTINCT case_id) AS n_traces, count(*) AS n_events,
       count(DISTINCT activity) AS n_activities, min(event_ms) AS first_ms,
       max(event_ms) AS last_ms, 'standard' AS lifecycle_model,
       ['time', 'lifecycle', 'concept'] AS extensions, 'concept:name' AS classifier
FROM usable GROUP BY log_id"""

XES_EVENT_ATTRIBUTES = f"""
WITH {ARCHIVE}
SELECT log_id AS log_name, case_id AS trace_name, pos, seq, activity AS concept_name,
       'complete' AS lifecycle_transition, event_ms AS time_ms
FROM archive"""

INTERLEAVE_EVENTS = f"""
WITH {ARCHIVE}
SELECT log_id, row_number() OVER feed AS feed_pos, case_id, pos, activity, event_ms
FROM archive WINDOW feed AS (PARTITION BY log_id ORDER BY event_ms NULLS LAST, pos, case_id)"""

TRACE_VARIANTS = f"""
WITH {ARCHIVE}
SELECT log_id, activities, count(*) AS n_cases,
       rank() OVER (PARTITION BY log_id ORDER BY n_cases DESC) AS variant_rank,
       n_cases / sum(n_cases) OVER (PARTITION BY log_id) AS case_share
FROM traces GROUP BY log_id, activities"""

PER_LOG_ANALYSIS = f"""
WITH {ARCHIVE},
variety AS (
    SELECT log_id, count(*) AS n_variants, sum(case_share * log2(1 / case_share)) AS entropy_bits
    FROM ({TRACE_VARIANTS}) GROUP BY log_id),
open_cases AS (
    SELECT a.log_id, a.case_id, count(*) AS n
    FROM traces a JOIN traces b
      ON a.log_id = b.log_id AND a.first_seq BETWEEN b.first_seq AND b.last_seq
    GROUP BY ALL)
SELECT log_id, n_variants, entropy_bits, max(n) AS peak_open_cases
FROM variety JOIN open_cases USING (log_id) GROUP BY ALL"""

LOG_ACTIVITIES = f"""
WITH {ARCHIVE}
SELECT log_id, activity, count(*) AS n_events, count(DISTINCT case_id) AS n_cases,
       count(*) FILTER (pos = 1) AS n_starts, count(*) FILTER (next IS NULL) AS n_ends
FROM archive GROUP BY ALL"""

DIRECTLY_FOLLOWS = f"""
WITH {ARCHIVE}
SELECT log_id, activity AS src, next AS dst, count(*) AS n_steps, count(DISTINCT case_id) AS n_cases
FROM archive WHERE next IS NOT NULL GROUP BY ALL"""

CAUSAL_PAIRS = f"""
WITH follows AS ({DIRECTLY_FOLLOWS})
SELECT log_id, src, dst FROM follows EXCEPT SELECT log_id, dst, src FROM follows"""

FOOTPRINT_MATRIX = f"""
WITH follows AS ({DIRECTLY_FOLLOWS}), names AS ({LOG_ACTIVITIES})
SELECT x.log_id, x.activity AS a, y.activity AS b,
       CASE WHEN ab.src IS NULL AND ba.src IS NULL THEN 'unrelated'
            WHEN ba.src IS NULL THEN 'causal'
            WHEN ab.src IS NULL THEN 'reverse'
            ELSE 'parallel' END AS relation
FROM names x JOIN names y ON x.log_id = y.log_id
LEFT JOIN follows ab ON ab.log_id = x.log_id AND ab.src = x.activity AND ab.dst = y.activity
LEFT JOIN follows ba ON ba.log_id = x.log_id AND ba.src = y.activity AND ba.dst = x.activity"""

EVENTUALLY_FOLLOWS = f"""
WITH {ARCHIVE},
supported AS (
    SELECT a.log_id, a.activity AS src, b.activity AS dst, count(DISTINCT a.case_id) AS n_cases
    FROM archive a JOIN archive b ON a.log_id = b.log_id AND a.case_id = b.case_id AND a.pos < b.pos
    GROUP BY ALL),
holding AS (SELECT log_id, activity AS src, count(DISTINCT case_id) AS n FROM archive GROUP BY ALL)
SELECT log_id, src, dst, n_cases, n_cases / n AS confidence
FROM supported JOIN holding USING (log_id, src)"""

SHORT_LOOPS = f"""
WITH {ARCHIVE},
loops AS (
    SELECT log_id, case_id, activity AS a, next AS b, 1 AS loop_length
    FROM archive WHERE activity = next
    UNION ALL
    SELECT log_id, case_id, previous, activity, 2
    FROM archive WHERE previous = next AND activity <> next)
SELECT log_id, a, b, loop_length, count(*) AS n_loops, count(DISTINCT case_id) AS n_cases
FROM loops GROUP BY ALL"""

LOG_COMPLETENESS = f"""
WITH {ARCHIVE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY first_seq) AS k FROM traces),
pairs AS (
    SELECT log_id, activity, next, count(DISTINCT case_id) AS n, min(k) AS first_k
    FROM archive JOIN ranked USING (log_id, case_id) WHERE next IS NOT NULL GROUP BY ALL),
sizes AS (SELECT log_id, count(*) AS n_cases FROM traces GROUP BY ALL)
SELECT log_id, n_cases, count(n) AS n_pairs, count(*) FILTER (n = 1) AS n_single_case_pairs,
       coalesce(max(first_k), 0) AS cases_needed
FROM sizes LEFT JOIN pairs USING (log_id) GROUP BY log_id, n_cases"""

ACTIVITY_REACHABILITY = f"""
WITH RECURSIVE follows AS MATERIALIZED (
    SELECT *, count(DISTINCT src) OVER (PARTITION BY log_id) AS longest FROM ({DIRECTLY_FOLLOWS})),
walks(log_id, src, dst, hops) AS (
    SELECT log_id, src, dst, 1 FROM follows
    UNION
    SELECT w.log_id, w.src, f.dst, hops + 1
    FROM walks w JOIN follows f ON w.log_id = f.log_id AND w.dst = f.src AND hops < longest)
SELECT log_id, src, dst, min(hops) AS hops FROM walks GROUP BY ALL"""

LOOP_GROUPS = f"""
WITH paths AS MATERIALIZED ({ACTIVITY_REACHABILITY}), counts AS ({LOG_ACTIVITIES}),
mutual AS (SELECT log_id, src, dst FROM paths INTERSECT SELECT log_id, dst, src FROM paths)
SELECT m.log_id, src AS group_id, list_sort(list(dst)) AS activities,
       sum(n_events - n_cases)::BIGINT AS n_repeats
FROM mutual m JOIN counts c ON m.log_id = c.log_id AND m.dst = c.activity
GROUP BY m.log_id, src HAVING count(*) > 1 AND src = min(dst)"""

OUT_OF_ORDER_CASES = f"""
WITH {ARCHIVE},
timed AS (
    SELECT *, max(event_ms) OVER (PARTITION BY log_id, case_id ORDER BY pos) - event_ms AS behind
    FROM archive WHERE event_ms IS NOT NULL)
SELECT log_id, case_id, count(*) FILTER (behind > 0) AS n_behind, max(behind) AS max_behind_ms,
       list(activity ORDER BY pos) <> list(activity ORDER BY event_ms, pos) AS changes_variant
FROM timed GROUP BY log_id, case_id HAVING n_behind > 0"""

CASE_DURATIONS = f"""
WITH {ARCHIVE},
cases AS (
    SELECT log_id, arg_max(activity, pos) AS end_activity, max(event_ms) - min(event_ms) AS duration
    FROM archive GROUP BY log_id, case_id),
ends AS (
    SELECT log_id, end_activity, count(*) AS n, avg(duration) AS mean,
           list_sort(list(duration)) AS ms
    FROM cases WHERE duration IS NOT NULL GROUP BY ALL)
SELECT log_id, end_activity, n AS n_cases, mean AS mean_ms, ms[(50 * n + 99) // 100] AS p50_ms,
       ms[(95 * n + 99) // 100] AS p95_ms, ms[n] AS max_ms
FROM ends"""

BOTTLENECK_TRANSITIONS = f"""
WITH {ARCHIVE}
SELECT log_id, previous AS src, activity AS dst, count(*) AS n_steps, avg(wait_ms) AS mean_wait_ms,
       list_sort(list(wait_ms))[(count(*) + 1) // 2] AS median_wait_ms,
       rank() OVER (PARTITION BY log_id ORDER BY median_wait_ms DESC) AS wait_rank
FROM archive WHERE wait_ms >= 0 GROUP BY log_id, previous, activity"""
