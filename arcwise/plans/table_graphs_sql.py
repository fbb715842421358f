"""DuckDB reference queries that the tests use to verify the jobs in `table_graphs`."""

MEMBER_GRAPH = """
vertices AS (SELECT * FROM graph_vertices),
complete_arcs AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
arcs AS MATERIALIZED (
    SELECT src, dst FROM complete_arcs
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
)"""

GRAPH_COUNTS = """
SELECT (SELECT count(*) FROM graph_vertices) AS vertex_count,
       (SELECT count(*) FROM graph_edges) AS edge_count
"""

LOAD_COUNTS = f"""
WITH {MEMBER_GRAPH}
SELECT (SELECT count(*) FROM graph_vertices) AS vertex_count,
       (SELECT count(*) FROM graph_edges) AS edge_count,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_arcs,
       (SELECT count(*) FROM complete_arcs) - (SELECT count(*) FROM arcs) AS dangling_arcs,
       (SELECT count(*) FROM arcs) AS valid_arcs,
       (SELECT count(*) FROM arcs WHERE src = dst) AS self_loops,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM arcs) AS parallel_arcs,
       (SELECT count(*) FROM vertices WHERE id NOT IN (SELECT src FROM arcs)) AS sinks,
       (SELECT count(*) FROM vertices
        WHERE id NOT IN (SELECT src FROM arcs UNION SELECT dst FROM arcs)) AS isolated
"""

VERTEX_DEGREES = f"""
WITH {MEMBER_GRAPH}
SELECT id, count(*) AS degree FROM (SELECT unnest([src, dst]) AS id FROM complete_arcs) GROUP BY id
"""

DEGREE_SUMMARY = f"""
SELECT count(*) AS degree_count, coalesce(sum(degree), 0)::BIGINT AS degree_sum
FROM ({VERTEX_DEGREES})
"""

OUT_DEGREES = f"""
WITH {MEMBER_GRAPH} SELECT src AS id, count(*) AS out_degree FROM complete_arcs GROUP BY src
"""

ASYMMETRIC_PAIRS = """
SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id,
       count(*) FILTER (src < dst) AS forward_arcs, count(*) FILTER (src > dst) AS backward_arcs
FROM graph_edges WHERE src <> dst
GROUP BY ALL HAVING forward_arcs <> backward_arcs
"""

ENCODED_ARRAYS = f"""
WITH {MEMBER_GRAPH},
mapping AS (SELECT row_number() OVER (ORDER BY id) - 1 AS pos, id FROM vertices),
numbered AS (
    SELECT s.pos AS src, d.pos AS dst
    FROM arcs JOIN mapping s ON s.id = arcs.src JOIN mapping d ON d.id = arcs.dst
),
widths AS (
    SELECT pos, count(src) AS width
    FROM (SELECT pos FROM mapping UNION ALL SELECT count(*) FROM mapping)
    LEFT JOIN numbered ON src = pos GROUP BY pos
)
SELECT 'mapping' AS array_name, pos, id AS value FROM mapping
UNION ALL SELECT 'indptr', pos, (sum(width) OVER (ORDER BY pos) - width)::BIGINT FROM widths
UNION ALL SELECT 'indices', row_number() OVER (ORDER BY src, dst) - 1, dst FROM numbered
"""

RECEIVED_POSTS = f"""
WITH {MEMBER_GRAPH}
SELECT dst AS id, count(*) AS messages, sum(posts)::BIGINT AS posts_sum,
       max(posts) AS posts_max, avg(posts) AS posts_mean
FROM arcs JOIN vertices ON src = vertices.id WHERE posts IS NOT NULL GROUP BY dst
"""

SMOOTHED_ACTIVITY = f"""
WITH RECURSIVE {MEMBER_GRAPH},
walk(step, id, handle, score, peak) AS (
    SELECT 0, id, handle, coalesce(posts, 0)::DOUBLE, coalesce(posts, 0)::DOUBLE FROM vertices
    UNION ALL
    SELECT step + 1, id, handle, score / 2 + coalesce(mean, 0) / 2 AS smoothed,
           greatest(peak, smoothed)
    FROM walk LEFT JOIN (
        SELECT dst, avg(score) AS mean FROM walk JOIN arcs ON src = id GROUP BY dst
    ) ON dst = id
    WHERE step < 5
)
SELECT id, handle, score, peak FROM walk WHERE step = 5
"""

COMPONENTS = f"""
WITH RECURSIVE {MEMBER_GRAPH},
links AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
walk(id, label, changed) AS (
    SELECT id, id, true FROM vertices
    UNION ALL
    SELECT id, least(label, offer), offer < label
    FROM walk LEFT JOIN (
        SELECT dst, min(label) AS offer FROM walk JOIN links ON src = id GROUP BY dst
    ) ON dst = id
    WHERE (SELECT bool_or(changed) FROM walk)
)
SELECT id, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM walk GROUP BY id
"""

HOP_DISTANCES = f"""
WITH RECURSIVE {MEMBER_GRAPH},
walk(id, nearest, changed) AS (
    SELECT id, CASE WHEN verified THEN [0, id] END, true FROM vertices
    UNION ALL
    SELECT id, coalesce(nearest, offer), nearest IS NULL AND offer IS NOT NULL
    FROM walk LEFT JOIN (
        SELECT dst, min([nearest[1] + 1, nearest[2]]) AS offer
        FROM walk JOIN arcs ON src = id WHERE nearest IS NOT NULL GROUP BY dst
    ) ON dst = id
    WHERE (SELECT bool_or(changed) FROM walk)
)
SELECT id, min(nearest)[1] AS hops, min(nearest)[2] AS origin_id FROM walk GROUP BY id
"""
