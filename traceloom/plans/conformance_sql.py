"""DuckDB reference SQL for the footprint conformance query."""

from traceloom.plans.dataset_sql import ARCHIVE, LOG_EVENTS

FOOTPRINT_CONFORMANCE = f"""
WITH {ARCHIVE}, {LOG_EVENTS},
names AS (SELECT log_id, activity FROM archive UNION SELECT log_id, activity FROM live),
past AS (SELECT log_id, list(DISTINCT [previous, activity]) AS old FROM archive GROUP BY log_id),
present AS (SELECT log_id, list(DISTINCT [previous, activity]) AS new FROM live GROUP BY log_id),
cells AS (
    SELECT log_id, x.activity AS a, y.activity AS b FROM names x JOIN names y USING (log_id))
SELECT log_id, count(DISTINCT a) AS n_activities,
       count(*) FILTER (list_contains(old, [a, b]) <> list_contains(new, [a, b])
                        OR list_contains(old, [b, a]) <> list_contains(new, [b, a])) AS n_differing,
       1 - n_differing / count(*) AS conformance
FROM cells JOIN past USING (log_id) JOIN present USING (log_id) GROUP BY log_id"""
