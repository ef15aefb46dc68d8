"""Small general-purpose column helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions accept."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Wrap a column name in backticks, since names read from files may contain spaces or dots."""
    return f"`{name}`"


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_blank(column: ColumnOrName) -> Column:
    """Return true for strings that are null, empty or contain only spaces."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string; `lit` would send it element by element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")


def named_struct(**fields: object) -> Column:
    """Build a struct from columns or literal values."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream operators do not re-evaluate it.

    Spark inlines a projected expression into each pushed-down filter and re-evaluates it for each row of a later
    `explode`, which could parse the same string many times. It does neither with the output of a generator.
    """
    return F.explode(F.array(expr))
