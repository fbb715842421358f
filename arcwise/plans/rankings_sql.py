"""DuckDB reference queries that the tests use to verify the ranking jobs."""

from arcwise.plans.table_graphs_sql import MEMBER_GRAPH

UNIFORM_PREFERENCE = "(SELECT 1 / count(*) FROM vertices)"

ALL_VERTICES = """(
    SELECT vertices.*, count(src) AS out_degree FROM vertices LEFT JOIN arcs ON src = id
    GROUP BY ALL
)"""


def source_vertices_sql(arcs: str) -> str:
    """Return a subquery for the IDs with an out-arc; it is empty if the graph has no vertices."""
    return f"""(
        SELECT src AS id, count(*) AS out_degree FROM {arcs}
        WHERE EXISTS (SELECT 1 FROM vertices) GROUP BY src
    )"""


def power_iteration_ctes(
    name: str,
    continue_condition: str,
    *,
    scored: str = ALL_VERTICES,
    arcs: str = "arcs",
    preference: str = UNIFORM_PREFERENCE,
    reset: float = 0.15,
) -> str:
    """Return two CTEs: `<name>_walk` with every iteration's values, and `<name>` with the last.

    Iteration continues while the aggregate predicate `continue_condition` holds for the current
    iteration's rows.
    """
    return f"""
{name}_walk(step, id, out_degree, preference, value, change) AS (
    SELECT 0::BIGINT, id, out_degree, start, start, 'inf'::DOUBLE
    FROM (SELECT *, ({preference})::DOUBLE AS start FROM {scored})
    UNION ALL
    SELECT step + 1, id, out_degree, preference,
           {reset} * preference + (1 - {reset}) * coalesce(inflow, 0) AS updated,
           abs(updated - value)
    FROM {name}_walk LEFT JOIN (
        SELECT dst, sum(value / out_degree) AS inflow
        FROM {name}_walk JOIN {arcs} ON src = id GROUP BY dst
    ) ON dst = id
    WHERE (SELECT {continue_condition} FROM {name}_walk)
),
{_last_step_cte(name)}"""


def _last_step_cte(name: str) -> str:
    return f"""
{name} AS (
    SELECT *, value / sum(value) OVER () AS share
    FROM {name}_walk WHERE step = (SELECT max(step) FROM {name}_walk)
)"""


DELTA_ITERATION_CTES = f"""
delta_walk(step, id, out_degree, value, gain) AS (
    SELECT 0::BIGINT, id, out_degree, 0.15::DOUBLE, 0.15::DOUBLE FROM {ALL_VERTICES}
    UNION ALL
    SELECT step + 1, id, out_degree, value + 0.85 * coalesce(inflow, 0), 0.85 * coalesce(inflow, 0)
    FROM delta_walk LEFT JOIN (
        SELECT dst, sum(gain / out_degree) AS inflow
        FROM delta_walk JOIN arcs ON src = id WHERE gain > 0.01 + 1e-12 GROUP BY dst
    ) ON dst = id
    WHERE (SELECT bool_or(gain > 0.01 + 1e-12 AND out_degree > 0) FROM delta_walk)
),
{_last_step_cte("delta")}"""

TEN_STEPS = "max(step) < 10"
L2_CHANGE = "sqrt(sum(change * change))"
IN_DEGREES = "(SELECT dst AS id, count(*) AS arcs_in FROM arcs GROUP BY dst)"

RANKED_SOURCES = f"""
WITH RECURSIVE {MEMBER_GRAPH},
{power_iteration_ctes("last", "max(change) > 1e-6", scored=source_vertices_sql("complete_arcs"), arcs="complete_arcs")}
SELECT id, out_degree, value AS rank, step AS iterations FROM last
"""

RANKS_AFTER_TWELVE_STEPS = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", "max(step) < 12")}
SELECT id, share AS rank, step AS iterations FROM last
"""

EDGE_WEIGHTS = f"""
WITH {MEMBER_GRAPH} SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM arcs
"""

TOP_MEMBERS = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", f"{L2_CHANGE} > 1e-4")}
SELECT row_number() OVER (ORDER BY round(share, 12) DESC, id) AS place, id, handle,
       coalesce(arcs_in, 0) AS in_degree, share AS rank
FROM last JOIN vertices USING (id) LEFT JOIN {IN_DEGREES} USING (id)
QUALIFY place <= 100
"""

UNDIRECTED_RANKS = f"""
WITH RECURSIVE vertices AS (SELECT id FROM graph_vertices),
arcs AS MATERIALIZED (
    SELECT * FROM (SELECT src, dst FROM graph_edges UNION SELECT dst, src FROM graph_edges)
    WHERE src <> dst AND src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
),
{power_iteration_ctes("last", f"{L2_CHANGE} > 1e-4")}
SELECT id, out_degree AS neighbors, share AS rank, step AS iterations FROM last
"""

COPURCHASE_RANKS = f"""
WITH RECURSIVE vertices AS (SELECT p_partkey AS id FROM part),
arcs AS MATERIALIZED (
    SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b USING (l_orderkey) WHERE a.l_partkey <> b.l_partkey
),
{power_iteration_ctes("last", "max(change) > 1e-6", scored=source_vertices_sql("arcs"))}
SELECT id, value AS rank, step AS iterations FROM last
"""

SEED_PREFERENCE = "if(verified, 1 / (SELECT count(*) FROM vertices WHERE verified), 0)"

PERSONALIZED_RANKS = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", TEN_STEPS, preference=SEED_PREFERENCE)}
SELECT id, share AS rank FROM last WHERE EXISTS (SELECT 1 FROM vertices WHERE verified)
"""

RESET_PROBABILITIES = {"p05": 0.05, "p15": 0.15, "p30": 0.3, "p50": 0.5}

RANKS_BY_RESET = f"""
WITH RECURSIVE {MEMBER_GRAPH},
{",".join(power_iteration_ctes(name, TEN_STEPS, reset=reset) for name, reset in RESET_PROBABILITIES.items())}
""" + " UNION ALL ".join(
    f"SELECT {reset}::DOUBLE AS reset_probability, id, share AS rank FROM {name}"
    for name, reset in RESET_PROBABILITIES.items()
)

RANK_BY_DEGREE = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", TEN_STEPS)}
SELECT coalesce(2 ** floor(log2(arcs_in)), 0)::BIGINT AS degree_from, count(*) AS vertices,
       coalesce(sum(arcs_in), 0)::BIGINT AS in_arcs, sum(share) AS rank_share,
       max(share) AS max_rank
FROM last LEFT JOIN {IN_DEGREES} USING (id) GROUP BY ALL
"""

VARIANT_DISTANCES = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {DELTA_ITERATION_CTES},
{power_iteration_ctes("fixed", TEN_STEPS, preference="1")},
{power_iteration_ctes("pregel", "max(change) > 0.01", scored=source_vertices_sql("arcs"))},
{power_iteration_ctes("probability", f"{L2_CHANGE} > 0.01")},
shares AS (
    SELECT MAP {{'delta': delta.share, 'fixed': fixed.share, 'pregel': pregel.share,
                 'probability': probability.share}} AS share_by
    FROM delta JOIN fixed USING (id) JOIN probability USING (id) LEFT JOIN pregel USING (id)
),
pairs(variant_a, variant_b) AS (
    VALUES ('delta', 'fixed'), ('delta', 'pregel'), ('delta', 'probability'),
           ('fixed', 'pregel'), ('fixed', 'probability'), ('pregel', 'probability')
),
gaps AS (
    SELECT variant_a, variant_b, share_by[variant_a] AS a, share_by[variant_b] AS b,
           abs(coalesce(a, 0) - coalesce(b, 0)) AS gap
    FROM pairs LEFT JOIN shares ON true
)
SELECT variant_a, variant_b, count(a + b) AS scored_by_both,
       if(sum(gap) < 1e-12, 0, sum(gap)) AS l1_distance,
       if(max(gap) < 1e-12, 0, max(gap)) AS max_difference
FROM gaps GROUP BY ALL
"""

CONVERGENCE_TRACE = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", "max(step) < 15")}
SELECT step AS iteration, max(change) AS max_change, {L2_CHANGE} AS l2_change,
       count(*) FILTER (change > 1e-6 + 1e-15) AS active_vertices, sum(value) AS rank_sum,
       coalesce(sum(value) FILTER (out_degree = 0), 0) AS sink_sum
FROM (SELECT * REPLACE (if(change < 1e-15, 0, change) AS change) FROM last_walk)
WHERE step > 0 GROUP BY step
"""

TOLERANCE_COSTS = f"""
WITH RECURSIVE {MEMBER_GRAPH}, {power_iteration_ctes("last", "max(step) < 25")},
steps AS (
    SELECT step, unnest(['max', 'l1', 'l2']) AS norm,
           unnest([max(change), sum(change), {L2_CHANGE}]) AS moved,
           sum(abs(value - final_value)) AS distance
    FROM last_walk JOIN (SELECT id, value AS final_value FROM last) USING (id)
    WHERE step > 0 GROUP BY step
)
SELECT norm, tol, min(step) AS iterations, bool_or(moved <= tol) AS converged,
       arg_min(if(distance < 1e-12, 0, distance), step) AS l1_error
FROM (SELECT *, unnest([0.01, 0.001, 0.0001])::DOUBLE AS tol FROM steps)
WHERE moved <= tol OR step = 25 GROUP BY ALL
"""
