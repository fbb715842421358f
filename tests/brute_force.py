"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def reference_pagerank(
    ids: Sequence[int], arcs: Sequence[tuple[int, int]]
) -> dict[int, float]:
    """Run enough PageRank iterations to converge, and normalize the ranks to sum to 1."""
    if not ids:
        return {}
    vertex_index = {vertex: index for index, vertex in enumerate(ids)}
    src, dst = (
        np.array([vertex_index[arc[end]] for arc in arcs], dtype=int) for end in (0, 1)
    )
    out_degree = np.bincount(src, minlength=len(ids))
    ranks = np.full(len(ids), 1 / len(ids))
    for _ in range(250):
        contributions = np.bincount(dst, ranks[src] / out_degree[src], len(ids))
        ranks = 0.15 / len(ids) + 0.85 * contributions
    return dict(zip(ids, (ranks / ranks.sum()).tolist()))


def exact_reach(
    ids: Iterable[int], arcs: Sequence[tuple[int, int]], hops: int
) -> dict[int, int]:
    """Use bitsets to count the vertices that reach each vertex within `hops`, itself included."""
    reached_by = {vertex: 1 << index for index, vertex in enumerate(ids)}
    for _ in range(hops):
        previous = dict(reached_by)
        for src, dst in arcs:
            reached_by[dst] |= previous[src]
    return {vertex: bitset.bit_count() for vertex, bitset in reached_by.items()}


def parse_csv_rows(text: str | None) -> list[dict[str, str]]:
    """Parse CSV data rows, dropping missing fields and extra fields not in the header."""
    rows = csv.DictReader(io.StringIO(text or "", newline=""))
    return [
        {k: v for k, v in row.items() if k is not None and v is not None}
        for row in rows
    ]


def number(cell: str | None) -> float | None:
    if cell is None or re.search(r"[^0-9eE.+\- ]", cell):
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def figures(row: dict[str, str]) -> dict:
    """Parse the status and numeric metrics from one CSV row."""
    prepare_seconds = number(row.get("prepare_seconds"))
    return {
        "status": "ok" if row.get("returncode") == "0" else "failed",
        "peak": number(row.get("peak_rss_bytes")) or 0.0,
        "prepare": (
            number(row.get("load_seconds"))
            if prepare_seconds is None
            else prepare_seconds
        ),
        "total": number(row.get("total_seconds")),
    }


def scenario_board(files: Iterable[tuple]) -> list[tuple]:
    files_by_scenario = defaultdict(list)
    for _, scenario, written_at, text in files:
        files_by_scenario[scenario].append((written_at, parse_csv_rows(text)[:1]))

    def aggregate_column(
        agg_func, rows: list[dict], column: str, divisor: int = 1
    ) -> float | None:
        values = (number(row.get(column)) for row in rows)
        return agg_func(
            (value / divisor for value in values if value is not None), default=None
        )

    board = []
    for scenario, group in files_by_scenario.items():
        first_rows = [row for _, rows in group for row in rows]
        ok_rows = [row for row in first_rows if row.get("returncode") == "0"]
        counts = (len(group), len(group) - len(first_rows), len(ok_rows))
        best_seconds = aggregate_column(min, ok_rows, "total_seconds")
        peak_gib = aggregate_column(max, first_rows, "peak_rss_bytes", 1024**3)
        board.append(
            (scenario, *counts, best_seconds, peak_gib, max(ts for ts, _ in group))
        )
    return board
