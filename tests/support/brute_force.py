"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
from collections.abc import Iterable

from lotline.functions.text import MISSING_TOKENS
from lotline.model.feed import USED_COLUMNS


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            gap_cost = min(prev_costs[column + 1], costs[-1]) + 1
            costs.append(min(gap_cost, prev_costs[column] + (left_char != right_char)))
    return costs[-1]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components: dict[int, set[int]] = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and records using Python's `csv` reader."""
    content = io.StringIO(text.encode().decode("utf-8-sig"), newline="")
    rows = [row for row in csv.reader(content) if row]
    return (rows[0], rows[1:]) if rows else ([], [])


def extract_used_cells(header: list[str], record: list[str]) -> dict[str, str | None]:
    def get_cell(name: str) -> str | None:
        index = header.index(name) if name in header else len(record)
        text = record[index] if index < len(record) else ""
        return None if text in MISSING_TOKENS else text

    return {column.name: get_cell(column.header) for column in USED_COLUMNS}
