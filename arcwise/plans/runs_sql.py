"""DuckDB reference queries that the tests use to verify the jobs in `runs`."""

JSON_TYPES = {
    "BIGINT": "('BIGINT', 'UBIGINT')",
    "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "BOOLEAN": "('BOOLEAN')",
    "VARCHAR": "('VARCHAR')",
}


def payload_field_sql(key: str, sql_type: str = "DOUBLE") -> str:
    """Build a SQL expression that extracts a payload field, or null on a type mismatch."""
    cast_expr = f"try_cast(payload ->> '{key}' AS {sql_type})"
    return (
        f"if(json_type(payload, '{key}') IN {JSON_TYPES[sql_type]}, {cast_expr}, NULL)"
    )


def payload_override_sql(key: str, sql_type: str, fallback_expr: str) -> str:
    """Build a SQL expression that uses the payload field if present, else `fallback_expr`."""
    return f"if(json_exists(payload, '{key}'), {payload_field_sql(key, sql_type)}, {fallback_expr})"


RUN_METRICS_CTES = """
seen AS MATERIALIZED (SELECT DISTINCT * FROM process_samples),
tree AS (
    SELECT seen.*, true AS is_root FROM seen JOIN bench_runs USING (run_id) WHERE pid = root_pid
    UNION
    SELECT child.*, false FROM tree JOIN seen child USING (run_id, tick)
    JOIN bench_runs USING (run_id) WHERE child.ppid = tree.pid AND child.pid <> root_pid
),
totals AS (
    SELECT run_id, tick, count(*) AS processes, sum(coalesce(rss_bytes, 0))::BIGINT AS total,
           coalesce(max(rss_bytes) FILTER (is_root), 0) AS root_bytes,
           max(sampled_at) FILTER (is_root) AS sampled_at
    FROM tree GROUP BY run_id, tick
),
peaks AS (
    SELECT run_id, total AS peak, count(*) OVER (PARTITION BY run_id) AS ticks,
           tick AS peak_tick, root_bytes
    FROM totals QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total DESC, tick) = 1
),
last_lines AS (
    SELECT run_id, max(line_no) AS result_line_no,
           try_cast(substr(arg_max(line, line_no), 13) AS JSON) AS parsed
    FROM run_logs WHERE starts_with(line, 'RESULT_JSON=') GROUP BY run_id
),
payloads AS (
    SELECT run_id, result_line_no, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS payload
    FROM last_lines
),
heap_errors AS (
    SELECT run_id, min(line_no) AS oom_line_no FROM run_logs
    WHERE contains(line, 'OutOfMemoryError') GROUP BY run_id
),
runs AS (
    SELECT * FROM bench_runs LEFT JOIN peaks USING (run_id) LEFT JOIN payloads USING (run_id)
    LEFT JOIN heap_errors USING (run_id)
)"""

TREE_TOTALS = f"""
WITH RECURSIVE {RUN_METRICS_CTES} SELECT run_id, tick, processes, total AS rss_bytes FROM totals
"""

PEAKS = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT run_id, coalesce(peak, 0) AS peak_rss_bytes, coalesce(ticks, 0) AS samples, peak_tick,
       coalesce(root_bytes, 0) AS root_bytes, coalesce(peak - root_bytes, 0) AS descendant_bytes
FROM runs
"""

PAYLOAD_FIELDS = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT run_id,
       CASE WHEN result_line_no IS NULL THEN 'missing' WHEN payload IS NULL THEN 'malformed'
            ELSE 'parsed' END AS state,
       result_line_no,
       {payload_field_sql("n_nodes", "BIGINT")} AS n_nodes,
       {payload_field_sql("n_edges", "BIGINT")} AS n_edges,
       {payload_field_sql("directed", "BOOLEAN")} AS directed,
       {payload_field_sql("iterations", "BIGINT")} AS iterations,
       {payload_field_sql("score_count", "BIGINT")} AS score_count,
       {payload_field_sql("total_seconds")} AS total_seconds,
       {payload_field_sql("edge_path", "VARCHAR")} AS edge_path
FROM (SELECT DISTINCT run_id FROM run_logs) LEFT JOIN payloads USING (run_id)
"""

FAILURES = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT run_id, batch_id, engine, returncode,
       CASE WHEN oom_line_no IS NOT NULL THEN 'out_of_memory' WHEN returncode < 0 THEN 'signal'
            ELSE 'other' END AS cause,
       oom_line_no
FROM runs WHERE returncode <> 0
"""

RECORDS = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT run_id,
       {payload_override_sql("engine", "VARCHAR", "engine")} AS engine,
       {payload_override_sql("returncode", "BIGINT", "returncode")} AS returncode,
       {payload_override_sql("peak_rss_bytes", "BIGINT", "coalesce(peak, 0)")} AS peak_rss_bytes,
       {payload_override_sql("samples", "BIGINT", "coalesce(ticks, 0)")} AS samples,
       {payload_field_sql("n_edges", "BIGINT")} AS n_edges,
       {payload_field_sql("score_count", "BIGINT")} AS score_count,
       {payload_field_sql("total_seconds")} AS total_seconds,
       if(runs.returncode <> 0, 'child process failed', {payload_field_sql("error", "VARCHAR")}) AS error
FROM runs
"""

RECORD_COLUMNS = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
keyed AS (
    SELECT *, ['engine', 'returncode', 'peak_rss_bytes', 'peak_rss_human', 'samples']
              || coalesce(json_keys(payload), []) || if(returncode <> 0, ['error'], []) AS keys
    FROM runs
),
cells AS (SELECT *, unnest(keys) AS name, generate_subscripts(keys, 1) AS place FROM keyed),
written AS (
    SELECT run_id, key AS name, arg_max(value::VARCHAR NOT IN ('null', '""'), id) AS filled
    FROM payloads, json_each(payload) GROUP BY ALL
)
SELECT name AS column_name,
       row_number() OVER (ORDER BY min((started_at, run_id, place))) AS column_no,
       count(DISTINCT run_id) FILTER (coalesce(filled, true) OR name = 'error' AND returncode <> 0)
           AS filled_cells
FROM cells LEFT JOIN written USING (run_id, name) GROUP BY name
"""

BATCH_SUMMARY = f"""
WITH RECURSIVE {RUN_METRICS_CTES},
sized AS (
    SELECT *, coalesce(peak, 0) AS size,
           len(list_filter([1, 2, 3, 4], lambda power: abs(size) >= 1024 ** power)) AS unit
    FROM runs
)
SELECT run_id, batch_id, engine, if(returncode = 0, 'ok', 'failed') AS status,
       printf('%.2f %s', size / 1024 ** unit, ['B', 'KiB', 'MiB', 'GiB', 'TiB'][unit + 1])
           AS peak_rss_human,
       coalesce(printf('%.2fs', {payload_field_sql("total_seconds")}), 'n/a') AS total_text,
       max((returncode <> 0)::INTEGER) OVER (PARTITION BY batch_id) AS batch_exit_code
FROM sized
"""

PUBLISHED_METRICS = f"""
WITH RECURSIVE {RUN_METRICS_CTES}
SELECT db, engine, run_id, if(returncode = 0, 'ok', 'failed') AS status,
       coalesce(peak, 0) / 1024 ** 3 AS peak_rss_gib,
       coalesce({payload_field_sql("prepare_seconds")}, {payload_field_sql("load_seconds")}) AS prepare_seconds,
       {payload_field_sql("total_seconds")} AS total_seconds
FROM runs
QUALIFY row_number() OVER (PARTITION BY db, engine ORDER BY started_at DESC, run_id DESC) = 1
"""
