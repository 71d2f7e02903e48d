"""Monthly totals per property, maintained incrementally over a stream of raw rows validated on arrival.

Validation results are not final: a later row with a conflicting key retracts a row that was already counted. For each
unique key, Spark's state store therefore tracks the first-seen row and whether another row conflicts with it. Each
micro-batch is validated together with only the first-seen rows that share its keys. Totals are updated by the
resulting delta, and the rejections table is append-only.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentfold.functions.measures import truncate_to_month
from rentfold.functions.text import join_codes, split_codes, trim_whitespace
from rentfold.operators.duplicates import build_duplicate_prefilter
from rentfold.operators.frames import aggregate, split, sum_exprs, union_all
from rentfold.operators.joins import hot_keys, lookup
from rentfold.operators.sieve import BloomFilter
from rentfold.period import Period
from rentfold.plans.portfolio import Portfolio
from rentfold.plans.quality.rules import EXACT_DUPLICATE
from rentfold.plans.quality.validation import (
    flag_of,
    validate_rows,
    pack_raw_rows,
    rejected_rows,
    unique_keys,
    with_unique_keys,
)
from rentfold.runtime import Scratch, materialize_with_stats, tasks_for
from rentfold.sources.extracts import Source
from rentfold.sources.store import Change, RowFilter, TableStore
from rentfold.streaming.runner import apply_stream, build_key_filter

_GRAIN = ["property_id", "month"]


@dataclass(frozen=True)
class RunningTotals:
    """Sums of `measures` over a source's accepted rows, per property and month of `date_column`.

    The stored table also contains `row_count` and any columns added by `derive`, which receives the sums and a filter
    that restricts other tables to the affected properties.
    """

    source: Source
    date_column: str
    measures: Mapping[str, str]
    store: TableStore
    derive: Callable[[DataFrame, RowFilter], DataFrame]

    def follow(
        self, stream: DataFrame, portfolio: Portfolio, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of raw text rows against a static snapshot of the portfolio's properties and units."""
        units = materialize_with_stats(portfolio.units.select("unit_id", "property_id"))

        def compute_changes(batch: DataFrame, scratch: Scratch) -> list[Change]:
            validated = self._judge(batch, units, portfolio.period, scratch)
            return self._changes(self._with_change(validated, scratch), scratch)

        return apply_stream(
            self._with_claims(stream),
            self.source.name,
            self.store,
            compute_changes,
            interval,
        )

    def totals(self) -> DataFrame:
        """Return the totals for property-months that have accepted rows."""
        return self.store.read(self._table("totals")).where("row_count > 0")

    def quarantine(self) -> DataFrame:
        """Return all rows rejected or retracted so far, with their original text and accumulated reason codes."""
        codes = f"array_distinct(flatten(collect_set({split_codes('reason_code')})))"
        rejections = aggregate(
            self.store.read(self._table("rejections")),
            ["raw"],
            "sum(rejected_copies) + int(any(was_counted)) as copies",
            f"{join_codes(codes)} as reason_code",
            "max(copy_reason_code) as copy_reason_code",
        )
        return rejected_rows(rejections)

    def _table(self, suffix: str) -> str:
        return f"{self.source.name}_{suffix}"

    @property
    def _claims(self) -> dict[str, str]:
        """A SQL array expression for each unique key, indexed by the reason code for violating it."""
        return {
            code: f"array({', '.join(f'string({column})' for column in columns)})"
            for code, columns in unique_keys(self.source).items()
        }

    def _with_claims(self, stream: DataFrame) -> DataFrame:
        """Union incoming `raw` rows with the state of each conflicting or previously seen unique key (`claim`)."""
        packed = pack_raw_rows(stream, self.source)
        explode_keys_expr = (
            f"explode(array({', '.join(self._claims.values())})) as claim"
        )
        # The batch timestamp is checkpointed, so the first-seen row is stable across replays.
        key_states = aggregate(
            packed.selectExpr("raw", "now() as seen_at", explode_keys_expr),
            ["claim"],
            "min(struct(seen_at, raw)).raw as raw",
            "min(seen_at) < max(seen_at) as came_earlier",
            "min(raw) <> max(raw) as contested",
        )
        return union_all(
            [packed.select("raw"), key_states.where("came_earlier or contested")]
        )

    def _screened(
        self, batch: DataFrame, num_tasks: int, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows to validate into candidates (possible duplicates or key conflicts) and unique rows.

        Small batches skip the prefilter and return `(rows, None)`.
        """
        rows = batch.where("claim is null or came_earlier").selectExpr(
            "raw", "claim is not null as came_earlier"
        )
        if not num_tasks:
            return rows, None
        is_candidate = build_duplicate_prefilter(
            rows, [["raw"]], hot_keys(rows, ["raw"]), num_tasks, scratch
        )
        conflict_filter = BloomFilter(
            batch.where("contested").selectExpr("claim as id"), scratch
        )
        for key_expr in self._claims.values():
            is_candidate |= conflict_filter.passes(key_expr)
        candidates, unique_rows = split(
            with_unique_keys(rows, self.source), is_candidate
        )
        return candidates, unique_rows.selectExpr(
            "*", "bigint(not came_earlier) as arrivals"
        )

    def _judge(
        self, batch: DataFrame, units: DataFrame, period: Period, scratch: Scratch
    ) -> DataFrame:
        """Validate the distinct incoming rows and the first-seen rows from earlier batches that share their keys.

        `is_sound` marks rows that pass every check other than key uniqueness.
        """
        num_tasks = tasks_for(batch)
        candidates, unique_rows = self._screened(batch, num_tasks, scratch)
        agg_exprs = [
            "count_if(not came_earlier) as arrivals",
            "any(came_earlier) as came_earlier",
        ]
        rows = scratch.table(
            with_unique_keys(aggregate(candidates, ["raw"], *agg_exprs), self.source)
        )
        unit_id = trim_whitespace("raw.unit_id")
        key_sets = [[unit_id], *([key_expr] for key_expr in self._claims.values())]
        skewed_keys = hot_keys(
            batch,
            *key_sets,
            derive=lambda sample: with_unique_keys(sample, self.source),
        )
        units = build_key_filter(
            batch.selectExpr(f"{unit_id} as unit_id"), ["unit_id"], scratch
        )(units)
        for code, key_expr in self._claims.items():
            conflicts = batch.where("contested").selectExpr(
                "claim", f"true as {flag_of(code)}"
            )
            rows = lookup(
                rows.selectExpr("*", f"{key_expr} as claim"),
                conflicts,
                ["claim"],
                "left",
                skewed_keys,
            ).drop("claim")
        if unique_rows is not None:
            rows = union_all([rows, unique_rows])
        # Duplicates may arrive in different batches, so compute for every row the reason codes a duplicate would get.
        validated = validate_rows(
            rows.selectExpr("*", "2L as copies"),
            self.source,
            units,
            period,
            skewed_keys,
            num_tasks,
        ).selectExpr(
            "raw",
            "arrivals",
            "came_earlier",
            "reason_code",
            "copy_reason_code",
            f"copy_reason_code = '{EXACT_DUPLICATE}' as is_sound",
            "property_id",
            f"{truncate_to_month(self.date_column)} as month",
            *(f"{measure} as {name}" for name, measure in self.measures.items()),
        )
        return scratch.table(validated)

    def _with_change(self, validated: DataFrame, scratch: Scratch) -> DataFrame:
        """Add a `change` column: 1 for a newly accepted row, -1 for a retracted row, and 0 otherwise.

        An otherwise valid row from an earlier batch is retracted on a key conflict, unless the small `rivalled` table
        records a previous conflict, in which case it is already excluded from the totals.
        """
        is_retraction = "came_earlier and is_sound and reason_code is not null"
        retractions = validated.where(is_retraction).selectExpr("*", "-1 as change")
        if self._table("rivalled") in self.store and not retractions.isEmpty():
            prior_conflicts = self.store.read(
                self._table("rivalled"), build_key_filter(retractions, ["raw"], scratch)
            )
            retractions = retractions.join(
                prior_conflicts.distinct().selectExpr("raw", "true as listed"),
                "raw",
                "left",
            )
            retractions = retractions.selectExpr(
                *validated.columns, "if(listed, 0, change) as change"
            )
        remaining = validated.where(f"not ({is_retraction})")
        return remaining.selectExpr(
            "*", "int(reason_code is null and not came_earlier) as change"
        ).union(retractions)

    def _changes(self, validated: DataFrame, scratch: Scratch) -> list[Change]:
        signed_sums = [
            f"sum(if(change > 0, {name}, -{name})) as {name}" for name in self.measures
        ]
        totals = scratch.table(
            aggregate(
                validated.where("change <> 0"),
                _GRAIN,
                "sum(change) as row_count",
                *signed_sums,
            )
        )
        property_filter = build_key_filter(totals, ["property_id"], scratch)
        if self._table("totals") in self.store:
            existing = self.store.read(self._table("totals"), property_filter).join(
                totals, _GRAIN, "left_semi"
            )
            totals = aggregate(
                existing[totals.columns].union(totals),
                _GRAIN,
                *sum_exprs(["row_count", *self.measures]),
            )
        rejections = validated.selectExpr(
            "raw",
            "arrivals - greatest(change, 0) as rejected_copies",
            "reason_code is null or change < 0 as was_counted",
            "reason_code",
            "copy_reason_code",
        ).where("rejected_copies > 0 or reason_code is not null")
        new_conflicts = validated.where(
            "is_sound and reason_code is not null and (change < 0 or not came_earlier)"
        )
        return [
            self.store.append(self._table("rivalled"), new_conflicts.select("raw")),
            self.store.append(self._table("rejections"), rejections),
            self.store.upsert(
                self._table("totals"), self.derive(totals, property_filter), _GRAIN
            ),
        ]
