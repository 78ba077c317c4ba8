"""Computing a column expression once and using it many times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row.

    The optimizer may copy a column's expression to every place that uses it, which inside a lambda means once for
    each array element; a lambda's own argument is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
