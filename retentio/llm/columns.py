"""Callers' columns kept out of the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def set_aside(docs: DataFrame, replaced: tuple[str, ...] = ()) -> tuple[list[Column], list[Column]]:
    """The columns of ``docs``, but for ``replaced``, under names that no operator
    uses, and the columns that give them their own names back."""
    names = [c for c in docs.columns if c not in replaced]
    return (
        [F.col(_quoted(c)).alias(f"own {c}") for c in names],
        [F.col(_quoted(f"own {c}")).alias(c) for c in names],
    )
