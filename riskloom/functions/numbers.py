"""Numeric expressions with explicit handling of null, NaN and infinity."""

from collections.abc import Iterable

from riskloom.functions.literals import quoted


def is_finite(expr: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({expr})) < double('inf')"


def finite_or_null(expr: str) -> str:
    """Cast to double, replacing NaN and infinity with null. ``expr`` may be expensive, so it is evaluated only once.

    Taking the value modulo infinity leaves a finite number unchanged and turns an infinite one into NaN.
    """
    return f"nanvl(double({expr}) % double('inf'), NULL)"


def finite_or_zero(expr: str) -> str:
    """Cast to double, replacing null, NaN and infinity with 0."""
    return f"IF({is_finite(expr)}, double({expr}), 0D)"


def double_array(columns: Iterable[str]) -> str:
    """Combine the given columns into one ``array<double>``."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def finite_array(columns: Iterable[str]) -> str:
    """Build a :func:`double_array` with :func:`finite_or_zero` applied to each element.

    Inlining the check for every column of a wide table would generate a method too large for the JIT compiler.
    """
    return f"transform({double_array(columns)}, _x -> {finite_or_zero('_x')})"


def total(expr: str) -> str:
    """Sum an expression, returning 0 instead of null when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)"


def clip_at_zero(expr: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"IF({expr} < 0, 0D, {expr})"
