"""DuckDB reference queries that the tests use to verify the `run_studies` jobs."""

from arcwise.plans.runs_sql import RUN_METRICS_CTES, payload_field_sql

ENGINE_STATISTICS = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT db, engine, count(*) AS runs, count(*) FILTER (returncode <> 0) AS failures,
       max(peak) AS max_peak_bytes, median(peak) FILTER (returncode = 0) AS median_peak_bytes,
       median({payload_field_sql("total_seconds")}) FILTER (returncode = 0) AS median_seconds
FROM runs GROUP BY db, engine
"""

BASELINE_COMPARISON = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
good AS (SELECT *, {payload_field_sql("total_seconds")} AS seconds FROM runs WHERE returncode = 0),
baseline AS (
    SELECT * FROM good WHERE engine = 'native'
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at, run_id) = 1
)
SELECT good.run_id, batch_id, good.engine, baseline.run_id AS baseline_run_id,
       good.peak / nullif(baseline.peak, 0) AS memory_ratio,
       good.seconds / nullif(baseline.seconds, 0) AS time_ratio
FROM good JOIN baseline USING (batch_id) WHERE good.engine <> 'native'
"""

MEMORY_LIMIT_TRADEOFF = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
means AS (
    SELECT db, coalesce(nullif(lower(db_memory_limit), ''), 'default') AS memory_limit,
           count(*) AS runs, avg(peak) AS mean_peak_bytes, avg(seconds) AS mean_load_seconds
    FROM (SELECT *, {payload_field_sql("load_seconds")} AS seconds FROM runs)
    WHERE engine = 'native' AND returncode = 0 AND peak IS NOT NULL AND seconds IS NOT NULL
    GROUP BY ALL
)
SELECT means.*, means.mean_peak_bytes / nullif(free.mean_peak_bytes, 0) AS peak_ratio,
       means.mean_load_seconds / nullif(free.mean_load_seconds, 0) AS load_ratio
FROM means LEFT JOIN means free ON free.db = means.db AND free.memory_limit = 'default'
"""

HEAP_REQUIREMENTS = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
sized AS (
    SELECT db, engine, returncode = 0 AS ok, returncode <> 0 AND oom_line_no IS NOT NULL AS oom,
           driver_memory[:-2]::BIGINT << (10 * strpos('kmgt', lower(driver_memory[-1]))) AS heap
    FROM runs WHERE regexp_full_match(driver_memory, '[0-9]{{1,6}}[kmgtKMGT]')
)
SELECT db, engine, count(*) FILTER (ok) AS ok_runs, count(*) FILTER (oom) AS oom_runs,
       min(heap) FILTER (ok) AS smallest_ok_bytes, max(heap) FILTER (oom) AS largest_oom_bytes,
       min(heap) FILTER (ok AND heap > coalesce(worst, -1)) AS safe_bytes
FROM (SELECT *, max(heap) FILTER (oom) OVER (PARTITION BY db, engine) AS worst FROM sized)
GROUP BY db, engine
"""

PHASES = ["load", "prepare", "build", "pagerank", "count", "degree"]

PHASE_BREAKDOWN = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
phases AS (
    SELECT engine, unnest({PHASES}) AS phase,
           unnest([{", ".join(payload_field_sql(f"{phase}_seconds") for phase in PHASES)}]) AS spent
    FROM runs WHERE returncode = 0
)
SELECT engine, phase, count(*) AS runs, sum(spent) AS sum_seconds, avg(spent) AS mean_seconds,
       sum(spent) / nullif(sum(sum(spent)) OVER (PARTITION BY engine), 0) AS time_share
FROM phases WHERE spent IS NOT NULL GROUP BY engine, phase
"""

RERUN_RATIOS = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
timed AS (SELECT *, {payload_field_sql("total_seconds")} AS total_seconds FROM runs WHERE returncode = 0)
SELECT run_id, total_seconds, count(*) OVER earlier AS baseline_runs,
       median(total_seconds) OVER earlier AS baseline_seconds,
       total_seconds / baseline_seconds AS ratio, ratio > 1.25 AS slower
FROM timed WHERE total_seconds > 0
WINDOW earlier AS (
    PARTITION BY engine, db, reset_probability, tol, max_iter, db_memory_limit, driver_memory,
                 shuffle_partitions
    ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_runs > 0
"""

METRICS = [
    "vertex_count",
    "score_count",
    "edge_count",
    "result_edge_count",
    "degree_sum",
]

COUNT_MISMATCHES = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
checks AS (
    SELECT run_id, engine, unnest({METRICS}) AS metric,
           unnest([{", ".join(payload_field_sql(metric, "BIGINT") for metric in METRICS)}]) AS reported,
           unnest([n_nodes, n_nodes, n_edges, n_edges, 2 * n_edges]) AS expected
    FROM runs JOIN graph_catalog USING (db)
)
SELECT run_id, metric, reported, expected FROM checks
WHERE reported > expected
   OR reported < expected AND NOT (engine = 'pregel' AND metric = 'score_count')
"""

TIME_SCALING = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
points AS (
    SELECT engine, ln(n_edges) AS x, ln(spent) AS y
    FROM (SELECT *, {payload_field_sql("total_seconds")} AS spent FROM runs) JOIN graph_catalog USING (db)
    WHERE returncode = 0 AND spent > 0 AND n_edges > 0
),
lines AS (
    SELECT engine, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points GROUP BY engine HAVING count(DISTINCT x) > 1
),
fits AS (
    SELECT engine, count(*) AS runs, a, b, sqrt(avg((y - a - b * x) ** 2)) AS e
    FROM points JOIN lines USING (engine) GROUP BY ALL
)
SELECT engine, runs, if(abs(a) < 1e-6, 0, a) AS intercept, if(abs(b) < 1e-6, 0, b) AS exponent,
       if(e < 1e-6, 0, e) AS rmse
FROM fits
"""
