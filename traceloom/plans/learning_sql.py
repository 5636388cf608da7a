"""DuckDB reference SQL for the machine learning queries that have an exact expected result."""

from traceloom.plans.dataset_sql import ARCHIVE

UNUSUAL_TRACE_SCORES = f"""
WITH {ARCHIVE},
steps AS (
    SELECT log_id, case_id, previous AS a, activity AS b FROM archive
    UNION ALL SELECT log_id, case_id, activity, NULL FROM archive WHERE next IS NULL),
costs AS (
    SELECT log_id, case_id,
           -ln((count(*) OVER (PARTITION BY log_id, a, b) + 1)
               / (count(*) OVER (PARTITION BY log_id, a)
                  + count(DISTINCT b) OVER (PARTITION BY log_id) + 1)) AS cost
    FROM steps)
SELECT log_id, case_id, count(*) - 1 AS n_events, avg(cost) AS surprise, max(cost) AS worst_step
FROM costs GROUP BY ALL"""

_SIMILARITIES = f"""
WITH RECURSIVE {ARCHIVE},
pairs AS (
    SELECT log_id, activity, next, count(*) OVER (PARTITION BY log_id) AS size
    FROM archive WHERE next IS NOT NULL GROUP BY log_id, activity, next),
similarities AS MATERIALIZED (
    SELECT a.log_id AS log_a, b.log_id AS log_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM pairs a JOIN pairs b USING (activity, next) GROUP BY a.log_id, b.log_id, a.size, b.size)"""

SIMILAR_LOGS = (
    f"{_SIMILARITIES} FROM similarities WHERE log_a < log_b AND similarity >= 0.7"
)

PROCESS_FAMILIES = f"""{_SIMILARITIES},
relatives(log_id, other) AS (
    SELECT log_id, log_id FROM usable
    UNION
    SELECT log_id, log_b FROM relatives JOIN similarities ON other = log_a AND similarity >= 0.5)
SELECT log_id, min(other) AS family_id, count(*) AS family_size FROM relatives GROUP BY log_id"""
