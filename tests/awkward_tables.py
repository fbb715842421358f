"""Small input tables covering the edge cases that the jobs must handle.

All logs, result files and corrupt arrays here are synthetic test data.
"""

from datetime import datetime, timedelta

GIB = 1024**3
START = datetime(2025, 3, 1, 12, 0, 5)

# Blocks that overlap, leave a gap, are empty, or declare the wrong arc count.
GRAPH_METADATA = [(2, 3, 4, True), (0, 4, 7, False), (7, 2, 1, True), (20, 0, 0, True)]

# Missing positions; empty, decreasing and overlapping ranges; and a corrupt last offset.
CSR_INDPTR = [
    (9, 11),
    (0, 1),
    (1, 4),
    (2, 4),
    (3, 8),
    (4, 6),
    (5, 9),
    (7, 10),
    (12, 2**60),
]

# Positions before the first range and far past the rest; self-loops, duplicates, unknown targets.
CSR_INDICES = [
    *enumerate([3, 1, 1, 2, 2, 0, 7, 2**34, 3, 0, 4, 8]),
    (-1, 0),
    (2**40, 1),
]

GRAPH_VERTICES = [
    (-5, "negative", 7, True),
    (1, None, None, None),
    (2, "", 0, False),
    (3, "Zoë", 40, False),
    (2**40, "far", 3, True),
    (50, "isolated", 9, None),
    (60, "sink", None, False),
    (70, "pair", 1, False),
    (71, "pair", 2, False),
]
GRAPH_EDGES = [
    *[
        (-5, 1),
        (-5, 1),
        (1, -5),
        (1, 2),
        (2, 3),
        (3, 3),
        (3, 1),
        (2**40, 1),
        (2**40, 3),
        (3, 60),
    ],
    *[
        (70, 71),
        (71, 70),
        (None, 1),
        (2, None),
        (None, None),
        (99, 2),
        (2, 98),
        (97, 97),
    ],
]
NEW_EDGES = [(-5, 1), (50, 3), (60, 70), (None, 2), (96, 1), (2, 2)]

PART = [(key,) for key in range(6)]
LINEITEM = [
    (1, 0),
    (1, 1),
    (1, 1),
    (1, 2),
    (2, 1),
    (2, 2),
    (3, 2),
    (3, 77),
    (3, None),
    (4, 5),
]


def _make_run(
    run_id, batch_id, engine, db, returncode, offset_minutes, heap=None, limit=None
):
    settings = (0.15, 0.01, None, limit, heap, 200 if heap else None, 0.1)
    started_at = START + timedelta(minutes=offset_minutes)
    return (run_id, batch_id, engine, db, *settings, 100, started_at, returncode)


GRAPH_CATALOG = [
    ("a.db", 10, 40, True),
    ('b, "2".db', 100, 900, False),
    ("none.db", 0, 0, True),
]
BENCH_RUNS = [
    _make_run(1, 1, "native", "a.db", 0, 0),
    _make_run(2, 1, "pregel", "a.db", 0, 1, heap="4g"),
    _make_run(3, 1, "delta", "a.db", 1, 2, heap="4096M"),
    _make_run(4, 2, "native", "a.db", 0, 3, limit="2GB"),
    _make_run(5, 2, "native", "a.db", 0, 3, limit=""),
    _make_run(6, 2, "load", "a.db", 0, 4, heap="plenty"),
    _make_run(7, 3, "delta", "a.db", -9, 5, heap="8G"),
    _make_run(8, 3, "delta", "a.db", 0, 6, heap="2g"),
    _make_run(9, 4, "native", 'b, "2".db', 0, 7),
    _make_run(10, 4, "Native", "missing.db", 2, 7, heap="4g\n"),
    _make_run(11, 5, "native", "a.db", 0, 8),
    _make_run(12, 5, "native", "a.db", 0, 8),
    _make_run(13, 5, "pregel", "none.db", 0, 9, heap="1t"),
    _make_run(14, 6, "delta", "a.db", 0, -1, heap="16g"),
]


def _make_sample(run_id, tick, pid, ppid, rss_bytes):
    return (
        run_id,
        tick,
        pid,
        ppid,
        rss_bytes,
        START + timedelta(seconds=4 * tick + pid % 3),
    )


PROCESS_SAMPLES = [
    # Peak total RSS (11) occurs twice and differs from the sum of the per-process peaks.
    *[
        _make_sample(1, 0, 100, 1, 10),
        _make_sample(1, 0, 101, 100, 1),
        _make_sample(1, 0, 101, 100, 1),
    ],
    *[
        _make_sample(1, 1, 100, 1, 2),
        _make_sample(1, 1, 101, 100, 8),
        _make_sample(1, 2, 100, 1, 11),
    ],
    # A launcher, an unrelated process, a parent with null RSS, an orphan, and a tick with no root.
    *[
        _make_sample(2, 0, 1, None, 500),
        _make_sample(2, 0, 100, 1, None),
        _make_sample(2, 0, 7, 1, 900),
    ],
    *[
        _make_sample(2, 0, 102, 100, None),
        _make_sample(2, 0, 103, 102, 1152),
        _make_sample(2, 0, 105, 104, 70),
    ],
    _make_sample(2, 1, 102, 100, 9 * GIB),
    # A cycle through the root, a disconnected cycle, and a process that is its own parent.
    *[
        _make_sample(3, 0, 100, 102, GIB),
        _make_sample(3, 0, 101, 100, GIB),
        _make_sample(3, 0, 102, 101, GIB),
    ],
    *[
        _make_sample(3, 0, 8, 9, 5),
        _make_sample(3, 0, 9, 8, 5),
        _make_sample(3, 0, 6, 6, 5),
    ],
    *[_make_sample(4, 3, 100 + depth, 99 + depth, 1000) for depth in range(14)],
    *[_make_sample(5, 0, 100, 100, 1023), _make_sample(9, 0, 100, None, 1024**5)],
    *[
        _make_sample(11, 0, 100, 1, 0),
        _make_sample(13, 0, 100, 1, 77),
        _make_sample(99, 0, 100, 1, 1),
    ],
]


def _result(run_id, line_no, payload):
    return (run_id, line_no, f"RESULT_JSON={payload}")


RUN_LOGS = [
    *[
        (1, 1, "starting"),
        (1, 1, "starting"),
        (1, 2, None),
        (1, 70, "no OutOfMemoryError here"),
    ],
    _result(1, 3, '{"warmup": true, "total_seconds": 99}'),
    _result(
        1, 130, ' {"total_seconds": 1.125, "load_seconds": 0.5, "score_count": 9}  '
    ),
    _result(
        1, 130, ' {"total_seconds": 1.125, "load_seconds": 0.5, "score_count": 9}  '
    ),
    _result(
        2,
        1,
        '{"score_count": 9, "total_seconds": 2.675, "prepare_seconds": 0, "Note": ""}',
    ),
    *[
        (2, 2, 'see RESULT_JSON={"total_seconds": 5}'),
        (2, 3, 'result_json={"n_nodes": 1}'),
    ],
    *[
        (3, 4, "java.lang.OutOfMemoryError: Java heap space"),
        (3, 9, "OutOfMemoryError again"),
    ],
    _result(3, 5, '{"error": "own words", "result_edge_count": 41, "returncode": 0}'),
    _result(
        4,
        1,
        '{"engine": "other", "samples": null, "load_seconds": 2, "total_seconds": 4}',
    ),
    _result(
        5, 1, '{"peak_rss_bytes": "big", "load_seconds": 1e0, "total_seconds": "12"}'
    ),
    _result(
        6, 1, '{"n_edges": 40.0, "directed": "true", "edge_path": 7, "degree_sum": 79}'
    ),
    (7, 1, "outofmemoryerror"),
    *[
        _result(8, 1, '{"total_seconds": 3}'),
        _result(8, 2, '{"total_seconds": 3, "n_no'),
    ],
    _result(
        9, 1, '{"note": "a, \\"b\\"\\n\\u00e9", "error": "slow", "total_seconds": 30}'
    ),
    _result(10, 1, "[1, 2]"),
    _result(
        11, 1, '{"total_seconds": 1.5, "n_nodes": 10, "directed": false, "run_id": 5}'
    ),
    _result(
        12,
        1,
        '{"total_seconds": 1, "iterations": [3], "edge_path": "/e", "x": {"y": 1}}',
    ),
    _result(13, 1, '{"total_seconds": 8, "build_seconds": 0, "score_count": 1}'),
    *[_result(14, 1, ""), _result(98, 1, '{"total_seconds": 6}'), (97, 1, "")],
]

CSV_TEXTS = [
    "engine,returncode,peak_rss_bytes,peak_rss_human,total_seconds\r\nnative,0,1e9,1 GB,1.125\r\n",
    "total_seconds,returncode,prepare_seconds,load_seconds\n\n 3.5 ,0.0,0,2\n2d, 0,n/a,+.5e1",
    'engine,note,returncode\n"a,b","line\r\nbreak ""quoted"" \\",0,extra\n\nshort\n""\n,,\n',
    "returncode,peak_rss_human,returncode,total_seconds\n1,,0,2.675\n0\n",
    'peak_rss_bytes,total_seconds,Returncode,"engine"\nnan,"12,5",0,ñ\n',
    "engine,returncode\n\r\n\n",
    "engine,returncode",
    "",
    None,
]
SCENARIOS = [
    "nightly",
    "nightly",
    "Nightly",
    "nightly ",
    "caf\u00e9",
    "cafe\u0301",
    "nightly",
]
RESULT_FILES = [
    (
        file_id,
        SCENARIOS[file_id % len(SCENARIOS)],
        START - timedelta(days=file_id // 2),
        text,
    )
    for file_id, text in enumerate(CSV_TEXTS * 2)
]

TABLES = {
    "graph_metadata": GRAPH_METADATA,
    "csr_indptr": CSR_INDPTR,
    "csr_indices": CSR_INDICES,
    "graph_vertices": GRAPH_VERTICES,
    "graph_edges": GRAPH_EDGES,
    "new_edges": NEW_EDGES,
    "part": PART,
    "lineitem": LINEITEM,
    "graph_catalog": GRAPH_CATALOG,
    "bench_runs": BENCH_RUNS,
    "process_samples": PROCESS_SAMPLES,
    "run_logs": RUN_LOGS,
    "result_files": RESULT_FILES,
}
