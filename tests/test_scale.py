"""Tests that query plans scale on a cluster: pruned scans, few shuffles and no partition skew from hot keys."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from rentfold import queries
from rentfold.errors import SettingsError
from rentfold.operators.duplicates import deduplicate_and_flag_conflicts, repeat_rows
from rentfold.operators.frames import aggregate
from rentfold.operators.joins import hot_keys, lookup, salted_lookup
from rentfold.plans.portfolio import Extracts
from rentfold.runtime import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_run_folder,
    shared_folder,
)
from rentfold.sources.extracts import PROPERTIES, UNITS, WORK_ORDERS
from tests.support.results import collect_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in collect_rows(
            df.selectExpr("spark_partition_id() as task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_reports_push_down_month_filters_and_prune_columns(spark, sample_dir, plan_of):
    plan = plan_of(queries.rent_by_city(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(month,2026-01-01), LessThanOrEqual(month,2026-06-30)"
        in plan
    )
    assert (
        "ReadSchema: struct<property_id:string,month:date,earned_monthly_rent_usd:decimal(18,2)>"
        in plan
    )


def test_selecting_valid_rows_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(Extracts.from_tables(spark, sample_dir).sound(WORK_ORDERS))
    assert re.findall(r"Exchange|Sort|FileScan", plan) == [
        "Sort",
        "Exchange",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.validate_leases, "raw_leases"),
        (queries.meter_reading_coverage, "raw_meter_readings"),
    ],
)
def test_validation_branches_share_one_scan(
    spark, sample_dir, configure, plan_of, query, table
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert plan_of(query(spark, sample_dir)).count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.validate_leases,
        queries.lease_overlap_counts,
        queries.lease_conflict_groups,
        queries.unit_month_snapshot,
        queries.repeat_work_orders,
        queries.lease_maintenance_cost,
        queries.mart_drift,
        queries.frequent_order_units,
        queries.extract_text_rows,
        queries.arrival_outcomes,
    ],
)
def test_plans_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, sample_dir, configure, plan_of, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        r"Cartesian|NestedLoop|Broadcast|Python|InPandas|InArrow",
        plan_of(query(spark, sample_dir)),
    )


def test_lookup_between_aggregations_uses_adaptive_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) as key", "xxhash64(id) as value"
    )
    lookup_df = aggregate(spark.range(5000), ["id % 1000 as key"], "count(*) as weight")
    joined_df = lookup(skewed_df, lookup_df, ["key"])
    totals_df = aggregate(joined_df, ["key"], "sum(weight) as weight", "max(value)")
    assert sum(row.weight for row in totals_df.collect()) == 750_000
    assert "skew=true" in plan_of(totals_df)


@pytest.fixture
def plain_shuffles(configure):
    """Force shuffle joins, as on a cluster with large tables when adaptive query execution cannot help."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_reduces_skew_and_matches_unsalted_join(
    spark, plain_shuffles, how
):
    skewed_df = spark.range(0, 60_000, 1, 32).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id % 2000 end as key"
    )
    lookup_df = spark.range(1000).selectExpr("id as key", "-id as value")
    assert len(hot_keys(skewed_df, ["key"])) == 2
    salted_df = salted_lookup(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert (
        max_partition_fraction(salted_df)
        < 0.15
        < 0.3
        < max_partition_fraction(unsalted_df)
    )
    assert Counter(collect_rows(salted_df)) == Counter(collect_rows(unsalted_df))


def test_hot_key_detection_does_not_cap_key_count(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2000",
        }
    )
    assert (
        len(hot_keys(spark.range(2_000_000).selectExpr("id % 200 as key"), ["key"]))
        == 200
    )


def test_deduplication_and_conflict_detection_avoid_skew_on_hot_keys(
    spark, plain_shuffles
):
    key_expr = "case id % 3 when 0 then -1 when 1 then -2 else id end as key"
    value_expr = "if(id % 3 = 1, 0, id) as value"
    skewed_df = spark.range(0, 60_000, 1, 32).selectExpr(key_expr, value_expr)
    deduplicated_df = deduplicate_and_flag_conflicts(
        skewed_df, "key", "rivalled", hot_keys(skewed_df, ["key"])
    )
    assert max_partition_fraction(deduplicated_df) < 0.1
    expected = {(-1, 1, True): 20_000, (-2, 20_000, False): 1, (0, 1, False): 20_000}
    assert (
        Counter(
            collect_rows(deduplicated_df, "least(key, 0)", "copies", "rivalled is true")
        )
        == expected
    )


def test_small_inputs_are_not_sampled_for_hot_keys(spark):
    assert hot_keys(spark.range(10_000).selectExpr("7 as key"), ["key"]) == ()


def test_work_order_validation_avoids_skew_on_hot_unit_id(spark, plain_shuffles):
    unit_id_expr = "if(id % 3 = 0, ' 7', string(id % 2000))"
    raw_dfs = {
        PROPERTIES: spark.sql("select '1', 'House', 'Ålvik'"),
        UNITS: spark.range(0, 2000, 1, 32).selectExpr(
            "string(id)", "'1' as parent", "'50'", "'1'"
        ),
        WORK_ORDERS: spark.range(0, 30_000, 1, 32).selectExpr(
            "string(id)",
            unit_id_expr,
            "'2026-01-01'",
            "''",
            "'LOW'",
            "'1'",
            "'2'",
            "'OPEN'",
        ),
    }
    extracts = Extracts(lambda source: raw_dfs[source].toDF(*source.columns))
    for df in (
        extracts.accepted.units,
        extracts.accepted.work_orders,
        extracts.judged(WORK_ORDERS),
    ):
        assert max_partition_fraction(df) < 0.2
    assert extracts.accepted.work_orders.count() == 30_000


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.sql("select 'row' as text, 1000000L as times"), "times"
    )
    assert (
        max_partition_fraction(repeated_df)
        < 1 / spark.sparkContext.defaultParallelism + 0.02
    )


def test_checkpoints_and_run_folders_use_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert new_run_folder(spark, "job").startswith(shared_dir)
    assert materialize(spark.range(3)).count() == 3
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{shared_dir}")


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
