"""DuckDB reference queries for testing the streaming tables after all input is processed."""

from arcwise.plans.runs_sql import RUN_METRICS_CTES, payload_field_sql

PEAK_MEMORY = f"""
WITH RECURSIVE {RUN_METRICS_CTES} SELECT run_id, peak AS peak_rss_bytes, ticks AS samples FROM peaks
"""

MEMORY_TIMELINE = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT run_id, time_bucket(INTERVAL 10 SECOND, sampled_at) AS window_start, count(*) AS samples,
       max(total) AS max_rss_bytes, avg(total) AS mean_rss_bytes
FROM totals GROUP BY ALL
"""

RUN_STATUS = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
logs AS (SELECT run_id, count(DISTINCT line_no) AS lines FROM run_logs GROUP BY run_id)
SELECT run_id, engine,
       CASE WHEN returncode IS NULL THEN 'running' WHEN returncode = 0 THEN 'ok'
            ELSE 'failed' END AS status,
       coalesce(lines, 0) AS log_lines, result_line_no,
       {payload_field_sql("total_seconds")} AS total_seconds
FROM bench_runs FULL JOIN logs USING (run_id) LEFT JOIN payloads USING (run_id)
"""

DEGREES_WITH_NEW_ARCS = """
SELECT id, count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS in_degree,
       count(*) AS degree
FROM (
    SELECT unnest([src, dst]) AS id, unnest([true, false]) AS sends
    FROM (FROM graph_edges UNION ALL FROM new_edges) WHERE src IS NOT NULL AND dst IS NOT NULL
)
GROUP BY id
"""
