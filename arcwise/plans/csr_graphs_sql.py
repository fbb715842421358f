"""DuckDB reference queries that the tests use to verify the `csr_graphs` jobs."""

from arcwise.plans.rankings_sql import (
    DELTA_ITERATION_CTES,
    L2_CHANGE,
    TEN_STEPS,
    power_iteration_ctes,
    source_vertices_sql,
)

DECLARED_SIZE = """
SELECT coalesce(sum(n_nodes), 0)::BIGINT AS n_nodes, coalesce(sum(n_edges), 0)::BIGINT AS n_edges,
       arg_min(directed, first_id) AS directed
FROM graph_metadata
"""

DECLARED_VERTICES = """
SELECT DISTINCT unnest(range(first_id, first_id + n_nodes)) AS id FROM graph_metadata
"""

RANGES = """
SELECT pos AS src, ptr AS start_idx, lead(ptr) OVER (ORDER BY pos) AS stop_idx
FROM csr_indptr QUALIFY stop_idx IS NOT NULL
"""

DECODED_ARCS = f"""
WITH stored AS (SELECT *, row_number() OVER (ORDER BY pos) AS place FROM csr_indices),
owned AS (
    SELECT src, unnest(generate_series(opening.place, closing.place)) AS place
    FROM ({RANGES})
    ASOF JOIN stored opening ON start_idx <= opening.pos
    ASOF JOIN stored closing ON stop_idx > closing.pos
)
SELECT src, target AS dst FROM owned JOIN stored USING (place)
"""

CSR_GRAPH = f"""
vertices AS MATERIALIZED ({DECLARED_VERTICES}),
decoded AS MATERIALIZED ({DECODED_ARCS}),
arcs AS MATERIALIZED (
    SELECT * FROM decoded
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
)"""

LOAD_PROFILE = f"""
WITH {CSR_GRAPH}, ends AS (SELECT unnest([src, dst]) AS id FROM decoded)
SELECT *, (SELECT count(*) FROM vertices) AS vertex_count,
       (SELECT count(*) FROM decoded) AS edge_count,
       (SELECT count(DISTINCT id) FROM ends) AS degree_count,
       (SELECT count(*) FROM ends) AS degree_sum
FROM ({DECLARED_SIZE})
"""

PREGEL_RANKS = f"""
WITH RECURSIVE {CSR_GRAPH},
{power_iteration_ctes("last", "max(change) > 0.01", scored=source_vertices_sql("decoded"), arcs="decoded")}
SELECT id, value AS rank, step AS iterations FROM last
"""

DELTA_RANKS = f"""
WITH RECURSIVE {CSR_GRAPH}, {DELTA_ITERATION_CTES}
SELECT id, share * count(*) OVER () AS rank, step AS iterations FROM delta
"""

DELTA_SUMMARY = f"""
WITH RECURSIVE {CSR_GRAPH}, {DELTA_ITERATION_CTES}
SELECT *, (SELECT coalesce(max(step), 0) FROM delta) AS iterations,
       (SELECT count(*) FROM delta) AS score_count,
       (SELECT count(*) FROM arcs) AS result_edge_count
FROM ({DECLARED_SIZE})
"""

FIXED_RANKS = f"""
WITH RECURSIVE {CSR_GRAPH}, {power_iteration_ctes("last", TEN_STEPS, preference="1")}
SELECT id, share * count(*) OVER () AS rank FROM last
"""

PROBABILITY_RANKS = f"""
WITH RECURSIVE {CSR_GRAPH}, {power_iteration_ctes("last", f"{L2_CHANGE} > 0.01")}
SELECT id, share AS rank, step AS iterations FROM last
"""

VERTEX_ROLES = f"""
WITH {CSR_GRAPH}
SELECT id, coalesce(arcs_out, 0) AS out_degree, coalesce(arcs_in, 0) AS in_degree,
       CASE WHEN out_degree + in_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'sink'
            WHEN in_degree = 0 THEN 'source' ELSE 'inner' END AS role
FROM vertices
LEFT JOIN (SELECT src AS id, count(*) AS arcs_out FROM decoded GROUP BY src) USING (id)
LEFT JOIN (SELECT dst AS id, count(*) AS arcs_in FROM decoded GROUP BY dst) USING (id)
"""

DEGREE_HISTOGRAM = f"""
SELECT direction, degree, count(*) AS vertices,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT
           AS vertices_at_least
FROM (
    SELECT unnest(['out', 'in', 'total']) AS direction,
           unnest([out_degree, in_degree, out_degree + in_degree]) AS degree
    FROM ({VERTEX_ROLES})
)
GROUP BY direction, degree
"""

VIOLATION_COUNTS = f"""
WITH vertices AS ({DECLARED_VERTICES}), ranges AS ({RANGES}),
targets AS (SELECT count(*) FROM csr_indices)
SELECT 'first_offset' AS rule, (arg_min(ptr, pos) IS DISTINCT FROM 0)::BIGINT AS violations
FROM csr_indptr
UNION ALL
SELECT 'last_offset', (arg_max(ptr, pos) IS DISTINCT FROM (FROM targets))::BIGINT FROM csr_indptr
UNION ALL
SELECT 'falling_offset', count(*) FROM ranges WHERE stop_idx < start_idx
UNION ALL
SELECT 'missing_offset', count(*) FROM vertices WHERE id NOT IN (SELECT src FROM ranges)
UNION ALL
SELECT 'stray_position', count(*) FROM csr_indices WHERE pos < 0 OR pos >= (FROM targets)
UNION ALL
SELECT 'unknown_target', count(*) FROM csr_indices WHERE target NOT IN (FROM vertices)
UNION ALL
SELECT 'declared_edges', count(*) FROM graph_metadata
WHERE n_edges <> (
    SELECT coalesce(sum(stop_idx::HUGEINT - start_idx), 0) FROM ranges
    WHERE src >= first_id AND src < first_id + n_nodes
)
"""

TRANSPOSED_ARRAYS = f"""
WITH {CSR_GRAPH},
widths AS (
    SELECT id, count(dst) AS width
    FROM (FROM vertices UNION ALL SELECT max(id) + 1 FROM vertices HAVING count(*) > 0)
    LEFT JOIN arcs ON dst = id GROUP BY id
)
SELECT 'indices' AS array_name, row_number() OVER (ORDER BY dst, src) - 1 AS pos, src AS value
FROM arcs
UNION ALL SELECT 'indptr', id, (sum(width) OVER (ORDER BY id) - width)::BIGINT FROM widths
"""
