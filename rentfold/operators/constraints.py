"""Validate relational constraints on Parquet tables, which have no built-in constraint enforcement."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rentfold.operators.frames import aggregate
from rentfold.operators.joins import hot_keys, lookup

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. `checks` and `foreign_keys` are keyed by constraint name."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast validated rows to the table's schema. Decimals round half away from zero."""
        return [
            f"cast({column} as {sql_type}) as {column}"
            for column, sql_type in self.types.items()
        ]

    @property
    def constraints(self) -> dict[str, str]:
        """Mapping from constraint name to constraint type."""
        return {
            PRIMARY_KEY: "PRIMARY KEY",
            **dict.fromkeys(self.foreign_keys, "FOREIGN KEY"),
            **dict.fromkeys([NOT_NULL, *self.checks], "CHECK"),
        }

    @property
    def row_constraints(self) -> list[str]:
        """Names of the row-level constraints, i.e. all except the primary key."""
        return [name for name in self.constraints if name != PRIMARY_KEY]


def breaks(constraint: str) -> str:
    """Return the name of the column that flags or counts violations of a constraint."""
    return f"breaks_{constraint}"


def _all_not_null(columns: Sequence[str]) -> str:
    return " and ".join(f"{column} is not null" for column in columns)


def flag_violations(
    df: DataFrame, table: Table, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a boolean violation column per row-level constraint. Nulls violate only `not_null`, not other checks."""
    conditions = {
        NOT_NULL: f"not ({_all_not_null([name for name in table.columns if name not in table.nullable])})"
    }
    for name, condition in table.checks.items():
        referenced_cols = [
            column for column in table.columns if re.search(rf"\b{column}\b", condition)
        ]
        conditions[name] = (
            f"{_all_not_null(referenced_cols)} and ({condition}) is not true"
        )
    joined = df
    for name, parent in table.foreign_keys.items():
        parent_keys = parent_dfs[parent].selectExpr(
            *parent.key, f"true as found_{name}"
        )
        joined = lookup(
            joined, parent_keys, parent.key, "left", hot_keys(df, parent.key)
        )
        conditions[name] = f"{_all_not_null(parent.key)} and found_{name} is null"
    flags = [f"{condition} as {breaks(name)}" for name, condition in conditions.items()]
    return joined.selectExpr(*df.columns, *flags)


def count_violations_per_key(
    flagged: DataFrame, table: Table, batch_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Count violations of each constraint per batch and primary key. Every row with a duplicate key is counted."""
    return aggregate(
        flagged,
        [*batch_cols, *table.key],
        f"if(count(*) > 1 and {_all_not_null(table.key)}, count(*), 0) as {breaks(PRIMARY_KEY)}",
        *(
            f"count_if({breaks(name)}) as {breaks(name)}"
            for name in table.row_constraints
        ),
        *agg_exprs,
    )


def build_violation_report(
    df: DataFrame,
    table: Table,
    parent_dfs: Mapping[Table, DataFrame],
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch and constraint with `constraint_name`, `constraint_type` and the `violations` count."""
    per_key = count_violations_per_key(
        flag_violations(df, table, parent_dfs), table, batch_cols
    )
    totals = aggregate(
        per_key,
        batch_cols,
        *(f"sum({breaks(name)}) as {breaks(name)}" for name in table.constraints),
    )
    stack_args = [
        f"'{name}', '{kind}', coalesce({breaks(name)}, 0)"
        for name, kind in table.constraints.items()
    ]
    return totals.selectExpr(
        *batch_cols,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (constraint_name, constraint_type, violations)",
    )
