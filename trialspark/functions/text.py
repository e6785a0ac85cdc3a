"""Text comparison that looks past spacing and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Text without outer spaces, runs of spaces reduced to one, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(F.col(column)), " +", " ")), F.lit(""))
