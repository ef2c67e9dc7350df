"""Helpers that write portable SQL text for the jobs' reference queries.

The reference queries run on engines whose decimal division may go through
a double; these helpers keep quotients exact by working in scaled integers.
"""

from __future__ import annotations


def exact_div_round(num: str, num_scale: int, den: str, den_scale: int, places: int) -> str:
    """SQL for ``round(num / den, places)``, half away from zero, exact.

    ``num`` and ``den`` are decimal expressions with the given scales.  Both
    are turned into integers (``x * 10^scale``) and the rounded quotient is
    ``sign * ((2|A| + |B|) div (2|B|))`` with A = N * 10^(den_scale + places)
    and B = D * 10^num_scale.  Null when ``den`` is null or 0.
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + places)})"
    b = f"(CAST(NULLIF(({den}), 0) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    return f"CAST({q} AS DECIMAL(38,0)) / {10 ** places}"


def exact_mean_round(column: str, scale: int, places: int) -> str:
    """SQL for the mean of the non-null values of ``column``, rounded exactly."""
    return exact_div_round(f"SUM({column})", scale, f"COUNT({column})", 0, places)
