"""Small helpers for building expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `expr`, evaluating it once however often it is referenced."""
    return transform(array(expr), lambda value: func(value))[0]


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `expr` so that downstream filters do not recompute it.

    Predicate pushdown inlines a regular column's expression into each filter on it, but does not
    inline generators. The result must be used as a top-level column.
    """
    return explode(array(expr))
