"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as ``table`` needs to have no column of that name."""
    taken, found = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
