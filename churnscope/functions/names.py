"""Safe feature names for one-hot indicator columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALNUM = "[^a-z0-9]+"


def feature_name(prefix: str, value: Column) -> Column:
    """``prefix`` + value in lower case, each run of other characters as '_'."""
    return F.concat(F.lit(prefix), F.regexp_replace(F.lower(value), _NOT_ALNUM, "_"))
