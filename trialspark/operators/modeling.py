"""Modeled tables: select, rename and type the columns each table keeps.

A modeled table keeps every staged row, copies and null keys included.  The
four study dates are cast from ISO text; text that is not a date fails the job
rather than turning into a silent null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.tables import MODELED, ModeledSpec

ISO_DATE = "yyyy-MM-dd"


def strict_date(column: str, date_format: str = ISO_DATE) -> Column:
    """Parse text as a date, by default ISO ``yyyy-mm-dd``; null stays null, bad text raises."""
    text = F.col(column)
    parsed = F.try_to_date(text, date_format)
    failure = F.raise_error(F.concat(F.lit(f"unparsable date in {column}: "), text))
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, failure.cast("date"))
    )


def model_columns(spec: ModeledSpec) -> list[Column]:
    cols = []
    for out, source in spec.columns:
        col = strict_date(source) if out in spec.dates else F.col(source)
        cols.append(col.alias(out))
    return cols


def model_table(staged: DataFrame, name: str) -> DataFrame:
    """Build modeled table ``name`` from its staged source DataFrame."""
    return staged.select(*model_columns(MODELED[name]))
