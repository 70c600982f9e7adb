"""Helper for long chains of computed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """``value``, in a form that filters aren't pushed below.

    Spark copies a computed column's expression into each filter that it moves
    closer to the scan. For a column at the end of a long chain the copies
    multiply with every link. A random draw in the expression, which never
    changes the value, keeps the filter where it is.
    """
    return F.when(F.rand(0) * 0 == 0, value)
