"""Column-name normalisation: lower case, each space and hyphen turned into `_`.

Nothing else changes, so a dot stays a dot. Renaming goes through `toDF`, which
never parses a name as a nested field, and two headers that would end up with the
same name are rejected instead of silently shadowing each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class ColumnNameCollision(ValueError):
    """Two source headers normalise to the same column name."""


def snake_case(name: str) -> str:
    """`Sub-Category` -> `sub_category`; `Order ID` -> `order_id`."""
    return name.lower().replace(" ", "_").replace("-", "_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalised names in source order; raises when two of them coincide."""
    names = list(names)
    result = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for source, target in zip(names, result):
        if target in seen:
            raise ColumnNameCollision(
                f"headers {seen[target]!r} and {source!r} both normalise to {target!r}"
            )
        seen[target] = source
    return result


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of `df` to its snake-case form."""
    return df.toDF(*normalized_names(df.columns))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns in `mapping` that exist; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
