"""Overlap detection and gaps-and-islands analysis for date intervals, per key.

Intervals are rows with an inclusive `start_date` and `end_date`; a null end date means open-ended. Overlap detection
avoids self-joins: intervals are aggregated to one row per key and day, then scanned with window functions. Window
partition size is therefore bounded by the number of days, however many intervals a key has. The `with_` functions
read their input more than once, so materialize expensive inputs first.
"""

from pyspark.sql import DataFrame

from rentfold.operators.duplicates import aggregate_by_key
from rentfold.operators.frames import (
    aggregate,
    add_optimizer_barrier,
    repartition_by_keys,
)
from rentfold.operators.joins import HotKeys, hot_keys, lookup, salted_lookup
from rentfold.period import Period

_OPEN_END_DATE = "date'9999-12-30'"
_LAST_DAY = f"coalesce(end_date, {_OPEN_END_DATE})"


def _sweep_starts(
    intervals_df: DataFrame,
    key: str,
    *extra_aggs: str,
    tasks: int = 0,
    hot: HotKeys = (),
) -> DataFrame:
    """Return one row per key and start date, flagging whether its intervals overlap earlier, later or any others."""
    group_cols = [key, "start_date"]
    agg_exprs = ["count(*) as starting", f"max({_LAST_DAY}) as reach", *extra_aggs]
    if hot:
        starts_df = aggregate_by_key(intervals_df, group_cols, hot, tasks, *agg_exprs)
    else:
        # The aggregation and the window functions share a single shuffle by key.
        starts_df = aggregate(
            repartition_by_keys(intervals_df, [key], tasks), group_cols, *agg_exprs
        )
    window = f"partition by {key} order by start_date"
    return (
        repartition_by_keys(starts_df, [key], tasks)
        .selectExpr(
            "*",
            f"max(reach) over ({window} rows between unbounded preceding and 1 preceding) >= start_date as joins_earlier",
            f"lead(start_date) over ({window}) <= reach as joins_later",
        )
        .selectExpr(
            "*", "(starting > 1 or joins_earlier or joins_later) is true as overlapping"
        )
    )


def find_overlapping_starts(
    intervals_df: DataFrame, key: str, tasks: int = 0, hot: HotKeys = ()
) -> DataFrame:
    """Return the distinct (key, start date) pairs of intervals that overlap another interval."""
    return (
        _sweep_starts(intervals_df, key, tasks=tasks, hot=hot)
        .where("overlapping")
        .select(key, "start_date")
    )


def drop_overlapping_intervals(
    intervals_df: DataFrame, key: str, tasks: int = 0, hot: HotKeys = ()
) -> DataFrame:
    """Keep only non-overlapping intervals. Each is unique by key and start date, so `first` preserves its columns."""
    extra_aggs = [
        f"first({column}) as {column}"
        for column in intervals_df.columns
        if column not in (key, "start_date")
    ]
    starts_df = _sweep_starts(intervals_df, key, *extra_aggs, tasks=tasks, hot=hot)
    return starts_df.where("not overlapping").select(intervals_df.columns)


def with_overlap_counts(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return the overlapping intervals with their overlap count (`partners`) and `first_shared_day`.

    The count is the number of other intervals that start on or before its end, minus those that end before its start.
    """
    bounded_df = intervals_df.selectExpr("*", f"{_LAST_DAY} as last_day")
    events_df = bounded_df.selectExpr(
        key, "stack(2, start_date, 1, 0, last_day, 0, 1) as (day, starts, ends)"
    )
    daily_df = add_optimizer_barrier(
        aggregate(events_df, [key, "day"], "sum(starts) as starts", "sum(ends) as ends")
    )
    running_window = f"(partition by {key} order by day rows unbounded preceding)"
    lookahead_window = f"(partition by {key} order by day desc rows between unbounded preceding and 1 preceding)"
    timeline_df = daily_df.selectExpr(
        key,
        "day",
        f"sum(starts) over {running_window} as started",
        f"sum(ends) over {running_window} - ends as ended_before",
        f"min(if(starts > 0, day, null)) over {lookahead_window} as next_start",
    )
    start_counts_df = timeline_df.withColumnRenamed("day", "start_date")
    end_counts_df = timeline_df.selectExpr(
        key, "day as last_day", "started as started_by_end"
    )
    start_keys = [key, "start_date"]
    end_keys = [key, "last_day"]
    hot = hot_keys(bounded_df, start_keys, end_keys)
    joined_df = lookup(
        lookup(bounded_df, start_counts_df, start_keys, hot=hot),
        end_counts_df,
        end_keys,
        hot=hot,
    )
    return joined_df.selectExpr(
        *intervals_df.columns,
        "started_by_end - ended_before - 1 as partners",
        "if(started - ended_before > 1, start_date, next_start) as first_shared_day",
    ).where("partners > 0")


def with_overlap_groups(intervals_df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the overlapping intervals with the id, size, start and end of their transitive overlap group (island).

    A new group begins at each start date that no earlier interval covers. Its id is the minimum `id_col` in the group.
    """
    island_expr = f"count_if(joins_earlier is not true) over (partition by {key} order by start_date)"
    starts_df = _sweep_starts(
        intervals_df, key, f"min({id_col}) as first_name"
    ).selectExpr("*", f"{island_expr} as chain")
    group_window = f"(partition by {key}, chain)"
    groups_df = starts_df.where("overlapping").selectExpr(
        key,
        "start_date",
        f"min(first_name) over {group_window} as group_id",
        f"sum(starting) over {group_window} as group_size",
        f"min(start_date) over {group_window} as group_start",
        f"max(reach) over {group_window} as group_reach",
    )
    return salted_lookup(intervals_df, groups_df, [key, "start_date"]).selectExpr(
        *intervals_df.columns,
        "group_id",
        "group_size",
        "group_start",
        f"nullif(group_reach, {_OPEN_END_DATE}) as group_end",
    )


def gaps(
    entities_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    id_col: str,
    period: Period,
) -> DataFrame:
    """Find each entity's maximal uncovered date ranges within the period. Its intervals must not overlap.

    Adds `gap_start` and `gap_end`, plus the ids of any adjacent intervals as `name_before` and `name_after`.
    """
    window = f"(partition by {key} order by start_date)"
    neighbours_df = intervals_df.selectExpr(
        key,
        f"{id_col} as name",
        "start_date",
        f"{_LAST_DAY} as last_day",
        f"lag({id_col}) over {window} as previous_name",
        f"lag(end_date) over {window} as previous_end",
        f"lead(start_date) over {window} is null as is_last",
    )
    # An entity with no intervals gets nulls from the left join, so its leading gap spans the whole period.
    leading_gap = (
        "true, date_add(previous_end, 1), date_sub(start_date, 1), previous_name, name"
    )
    trailing_gap = "is_last, date_add(last_day, 1), null, name, null"
    candidates_df = entities_df.join(neighbours_df, key, "left").selectExpr(
        *entities_df.columns,
        f"stack(2, {leading_gap}, {trailing_gap}) as (applies, free_from, free_until, name_before, name_after)",
    )
    return (
        candidates_df.where("applies")
        .selectExpr(
            *entities_df.columns,
            f"greatest(free_from, {period.first_day}) as gap_start",
            f"least(free_until, {period.last_day}) as gap_end",
            "name_before",
            "name_after",
        )
        .where("gap_start <= gap_end")
    )
