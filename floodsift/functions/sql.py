"""Render Python values and identifiers as Spark SQL, and convert SQL expressions to columns."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | list | tuple | None) -> str:
    """Render a SQL literal. Floats become DOUBLE with no loss of precision, and lists become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return "'" + escaped.replace("${", "$\\{") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, list | tuple):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def constant_array(values: Iterable, element_type: str) -> str:
    """Build a large constant array as a single plan node instead of one node per value.

    Values must be numbers or strings without commas.
    """
    joined = ",".join(map(str, values))
    items = f"split({literal(joined)}, ',')" if joined else "array()"
    return f"cast({items} AS ARRAY<{element_type}>)"


def is_in(value: str, choices: tuple | list) -> str:
    """Build an ``IN`` predicate over the given constants."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def let(body: str, **bindings: str) -> str:
    """Bind names in ``body`` to expressions that are evaluated once. Later bindings may use earlier ones.

    Unlike a separate column, a binding is evaluated only if its conditional branch is taken.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]
