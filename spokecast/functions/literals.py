"""Render Python values as SQL. ``F.lit`` on a list costs several JVM calls per element."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise


def sql_string(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_array(values: Iterable[str]) -> str:
    """Return a SQL array literal of strings."""
    return f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)"


def sql_double(number: float) -> str:
    """Return a full-precision SQL literal for a finite double."""
    return f"{float(number)!r}D"


def sql_double_array(values: Iterable[float]) -> str:
    """Return a SQL array literal of finite doubles."""
    return f"CAST(array({', '.join(map(sql_double, values))}) AS ARRAY<DOUBLE>)"


def build_range_predicate(column: str, values: Iterable[int], most: int = 16) -> str:
    """Build a filter that covers ``values`` and is compact enough for predicate pushdown.

    Uses up to ``most`` ranges, split at the widest gaps, so it may also match other values.
    """
    ordered = sorted(set(values))
    if not ordered:
        return "false"
    gaps = sorted(
        (gap for gap in pairwise(ordered) if gap[1] - gap[0] > 1), key=_gap_sort_key
    )
    bounds = [
        ordered[0],
        *(bound for gap in sorted(gaps[: most - 1]) for bound in gap),
        ordered[-1],
    ]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return " OR ".join(
        f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
    )


def _gap_sort_key(gap: tuple[int, int]) -> int:
    return gap[0] - gap[1]
