"""Duration sums and the H:MM:SS rendering used by the corpus report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations are summed as decimals so the total does not depend on the order
# in which partitions are combined; the truncated second of the report would
# otherwise flip between runs.
_EXACT = "decimal(38,18)"


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a DOUBLE column, as DECIMAL; NULL over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_EXACT))


def seconds_of(exact: Column) -> Column:
    """The decimal total as DOUBLE seconds, 0.0 when there were no rows."""
    return F.coalesce(exact.cast("double"), F.lit(0.0))


def format_hms(seconds: Column) -> Column:
    """Seconds as 'H:MM:SS': whole seconds truncated, hours not wrapped at 24."""
    whole = F.floor(F.coalesce(seconds, F.lit(0))).cast("bigint")
    return F.format_string(
        "%d:%02d:%02d", F.floor(whole / 3600), F.floor(whole / 60) % 60, whole % 60
    )
