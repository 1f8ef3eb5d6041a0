"""MERGE (upsert) for plain DataFrames.

Assignments reference the target row with ``old`` and the source row with ``new``. As in SQL, they are all evaluated
against the pre-merge values.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Assignments = Mapping[str, Column]


@cache
def old(name: str) -> Column:
    """Reference a column of the existing (target) row."""
    return F.col(f"old.{name}")


@cache
def new(name: str) -> Column:
    """Reference a column of the incoming (source) row."""
    return F.col(f"new.{name}")


@dataclass(frozen=True)
class MergeKey:
    """The columns that identify a row. Unless ``nulls_match`` is set, a row with a null in any is always inserted."""

    columns: tuple[str, ...]
    nulls_match: bool = False

    def matches(self) -> Column:
        """Return the join condition between ``old`` and ``new``."""
        operator = "<=>" if self.nulls_match else "="
        return F.expr(
            " AND ".join(f"old.{name} {operator} new.{name}" for name in self.columns)
        )


def sum_assignments(*columns: str) -> dict[str, Column]:
    """Build assignments that add the old and new values, for counters."""
    return {name: old(name) + new(name) for name in columns}


def largest(*columns: str) -> dict[str, Column]:
    """Build assignments that keep the maximum, for latest timestamps and flags that stay true. Nulls are ignored."""
    return {name: F.greatest(old(name), new(name)) for name in columns}


def min_assignments(*columns: str) -> dict[str, Column]:
    """Build assignments that keep the minimum, for earliest timestamps. Nulls are ignored."""
    return {name: F.least(old(name), new(name)) for name in columns}


def ordering_key(side: Callable[[str], Column], columns: Iterable[str]) -> Column:
    """Pack columns of the ``old`` or ``new`` row into a struct that compares lexicographically, nulls first."""
    return F.struct(*map(side, columns))


def conditional_assignments(
    condition: Column, columns: Iterable[str]
) -> dict[str, Column]:
    """Build assignments that take all the new values if ``condition`` holds, and otherwise keep all the old ones."""
    return {name: F.when(condition, new(name)).otherwise(old(name)) for name in columns}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def merge(
    target: DataFrame,
    source: DataFrame,
    key: MergeKey,
    on_match: Assignments | None = None,
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``. Both must have the same columns.

    Matched rows take the ``on_match`` assignments, and the source values in all other columns. Unmatched source rows
    are inserted and unmatched target rows are kept. The job fails if a target row matches multiple source rows.
    """
    on_match = on_match or {}

    def build_merge_expr(name: str) -> str:
        upsert_expr = (
            f"if(_is_stored, _matched_{name}, new.{name})"
            if name in on_match
            else f"new.{name}"
        )
        return f"if(_offer > 0, {upsert_expr}, old.{name}) AS {name}"

    # This window needs no extra shuffle if the source was already grouped by the merge key.
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key.columns)} ORDER BY NULL) AS _offer"
    return (
        target.selectExpr("*", "true AS _is_stored")
        .alias("old")
        .join(
            source.selectExpr("*", row_number_expr).alias("new"),
            key.matches(),
            "full_outer",
        )
        .filter(
            "if(_is_stored AND _offer > 1, raise_error('a stored row matches several batch rows'), true)"
        )
        .withColumns({f"_matched_{name}": value for name, value in on_match.items()})
        .selectExpr(*map(build_merge_expr, target.columns))
    )
