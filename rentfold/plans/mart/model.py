"""Mart storage and the changes that loads apply to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from rentfold.functions.measures import row_rates
from rentfold.operators.constraints import Table
from rentfold.operators.merge import greatest_per_key, upsert
from rentfold.plans.mart.reports import register_dashboard
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_MONTH, DIM_PROPERTY, FACTS, MART_TABLES
from rentfold.sources.store import Change, RowFilter, TableStore
from rentfold.sources.tables import table_path

CORRECTED_FACTS = "corrected_facts"


def _in_months(months: Sequence[str]) -> Column:
    return col("month").cast("string").isin(list(months))


class Mart(TableStore):
    """Two dimensions and a fact table partitioned by month. A load rewrites only the affected partitions.

    Row-level corrections are stored separately and merged on read until a load compacts them into the fact table.
    """

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, layout: Layout) -> Mart:
        """Open the layout's mart, initializing it from the mart tables in `data_dir` if it does not exist."""
        mart = cls(spark, layout.mart)
        if not mart.version:
            mart.commit(
                *(
                    mart.link(t.name, table_path(data_dir, t.name), dict(t.types))
                    for t in MART_TABLES
                )
            )
        return mart

    def table(self, table: Table) -> DataFrame:
        """Read a table's declared columns. The result is empty until the table's first load."""
        return (
            self.tracked_facts() if table is FACTS else self._stored(table)
        ).selectExpr(*table.columns)

    def _stored(self, table: Table) -> DataFrame:
        if table.name in self:
            return self.read(table.name)
        columns = [
            f"cast(null as {sql_type}) as {column}"
            for column, sql_type in table.types.items()
        ]
        return self.spark.range(0).selectExpr(*columns)

    def tables(self) -> dict[Table, DataFrame]:
        return {table: self.table(table) for table in MART_TABLES}

    def rated_facts(self) -> DataFrame:
        """Return the facts with their derived rate columns."""
        return self.table(FACTS).selectExpr("*", *row_rates())

    def tracked_facts(
        self, months: Sequence[str] | None = None, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the facts with the `last_load_id` that wrote each row, optionally filtered by month or key."""
        facts = row_filter(self._stored(FACTS))
        if "last_load_id" not in facts.columns:
            facts = facts.selectExpr("*", "bigint(null) as last_load_id")
        if CORRECTED_FACTS in self:
            facts = upsert(facts, self.read(CORRECTED_FACTS, row_filter), FACTS.key)
        return facts if months is None else facts.where(_in_months(months))

    def properties_with(self, properties: DataFrame) -> DataFrame:
        """Return the property dimension with the given names and cities upserted (SCD Type 1, no deletes)."""
        return upsert(
            self.table(DIM_PROPERTY),
            properties.selectExpr(*DIM_PROPERTY.columns),
            DIM_PROPERTY.key,
        )

    def months_with(self, months: Sequence[str]) -> DataFrame:
        """Return the month dimension with any missing `months` added."""
        months_df = self.spark.range(0, 1, 1, 1).select(
            explode(lit(list(months)).cast("array<date>")).alias("month")
        )
        return self.table(DIM_MONTH).union(months_df).distinct()

    def facts_with_loads(self, updates: DataFrame, months: Sequence[str]) -> DataFrame:
        """Merge staged rows with the facts for `months`, keeping the highest load ID regardless of arrival order."""
        return greatest_per_key(
            self.tracked_facts(months).unionByName(updates), FACTS.key, ["last_load_id"]
        )

    def fact_changes(self, facts: DataFrame, months: Sequence[str]) -> list[Change]:
        """Build the changes that overwrite the `months` partitions with `facts` and update the month dimension."""
        changes = [
            self.replace_months(FACTS.name, facts, months),
            self._listing(months),
        ]
        if CORRECTED_FACTS in self:
            changes.append(
                self.replace(
                    CORRECTED_FACTS,
                    self.read(CORRECTED_FACTS).where(~_in_months(months)),
                )
            )
        return changes

    def corrections(self, facts: DataFrame, months: Sequence[str]) -> list[Change]:
        """Build the changes that upsert individual fact rows, writing only those rows.

        The rows must include `last_load_id` and fall within `months`.
        """
        return [self.upsert(CORRECTED_FACTS, facts, FACTS.key), self._listing(months)]

    def _listing(self, months: Sequence[str]) -> Change:
        return self.replace(DIM_MONTH.name, self.months_with(months))

    def register_views(self) -> DataFrame:
        """Offer the tables to SQL as `mart_<table>` and the dashboard as `portfolio_dashboard`, which is returned."""
        for table in MART_TABLES:
            df = self.rated_facts() if table is FACTS else self.table(table)
            df.createOrReplaceTempView(f"mart_{table.name}")
        return register_dashboard(self.table(FACTS))
