"""Curated tables: one whole modeled row per registry number.

Each table is curated on ``nct_number`` alone, as every report expects: the
survivor is the lowest ``serialid``, then every other column in listed order,
ascending with nulls last.  Tables without a ``serialid`` (eligibility, cohort
trials) order by all their columns.  Distinct child rows of one study collapse
to one on purpose; :func:`curate_by_natural_key` keeps distinct records instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialspark.operators.dedupe import dedupe_by_key
from trialspark.tables import KEY, MODELED


def curate_table(modeled: DataFrame, name: str, narrow_order: bool = False) -> DataFrame:
    """Curate modeled table ``name``: one row per ``nct_number``.

    Rows that share a ``serialid`` are copies of one record, so ordering by
    ``serialid`` alone picks the same survivor as the full order.  With
    ``narrow_order`` that shorter order is used, which lets Catalyst prune the
    columns a downstream report never reads; the full order is the default for
    written tables because it does not depend on that property of the extract.
    """
    spec = MODELED[name]
    order = spec.survivor_order()
    if narrow_order and spec.has_serialid:
        order = ("serialid",)
    return dedupe_by_key(modeled, (KEY,), order)


def curate_by_natural_key(modeled: DataFrame, name: str) -> DataFrame:
    """Deduplicate on the table's natural key so distinct records survive.

    Nulls equal nulls inside a key.  Among a key's rows the lowest ``serialid``
    survives (rows sharing one are copies).
    """
    spec = MODELED[name]
    keys = (KEY,) + spec.natural_key
    order = ("serialid",) if spec.has_serialid else tuple(c for c in spec.output_columns if c not in keys)
    return dedupe_by_key(modeled, keys, order)
