"""State codes from a ``City, ST`` location string.

A location may name several cities and states (``A-B, NY-NJ-PA``); the
multi-state code is kept whole as one category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_second_part(location: Column) -> Column:
    """Trimmed text after the first comma up to the next comma; null without a comma."""
    return F.when(
        location.contains(","),
        F.trim(F.substring_index(_after_first_comma(location), ",", 1)),
    )


def _after_first_comma(location: Column) -> Column:
    return F.regexp_extract(location, r"^[^,]*,(.*)$", 1)


def state_last_part(location: Column) -> Column:
    """Trimmed text after the last comma; the whole trimmed location without one."""
    return F.trim(F.substring_index(location, ",", -1))
