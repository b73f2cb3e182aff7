"""Helpers for quoting values and building SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal, also escaping ``${name}`` to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that it can contain any character."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def is_in(text: str, values: Iterable[str]) -> str:
    """Return a predicate that checks whether ``text`` is one of ``values``."""
    literals = ", ".join(map(quote, values))
    return f"({text} IN ({literals}))" if literals else "false"


def total(expression: str) -> str:
    """Sum ``expression`` over a group, returning 0 if there are no non-null values."""
    return f"coalesce(sum({expression}), 0)"


def totals(*columns: str) -> dict[str, str]:
    """Map each column name to its :func:`total` expression."""
    return {name: total(name) for name in columns}


def matching_labels(**conditions: str) -> str:
    """Return an array of the labels whose condition is true."""
    labels = ", ".join(
        f"if({condition}, {quote(label)}, '')"
        for label, condition in conditions.items()
    )
    return f"array_remove(array({labels}), '')"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expression} AS {quote_identifier(name)}")
            if name.isidentifier()
            else F.expr(expression).alias(name)
        )
        for name, expression in expressions.items()
    ]
