"""Column names that any table can take on beside its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name already."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own_columns(table: DataFrame) -> list[Column]:
    """All columns of a table, to select them again after others were added."""
    return [F.col(f"`{c}`") for c in table.columns]
