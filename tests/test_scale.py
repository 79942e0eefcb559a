"""Scalability tests for query plan shapes and partition balance under key skew."""

import bisect
import itertools
import random
import re

import pytest
from pyspark.sql.functions import col

from offblock.catalog import REPORTS
from offblock.operators.keyed import attach, count_by
from offblock.operators.ordered import (
    asof_join,
    add_running_totals,
    compute_slice_bounds,
)
from offblock.operators.sketches import estimate_quantiles
from offblock.plans import (
    feature_groups,
)
from offblock.sql_definitions import get_definition
from tests.helpers import assert_matches_sql, make_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_prunes_unused_columns(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(feature_groups.route_arrival_history(spark, small_dir))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "airport",
        "carrier_code",
        "flight_date",
        "origin_airport",
        "arrival_delay_min",
    }
    assert set(re.findall(r"(\w+):", schema)) == expected_columns
    assert plan.count("$3-$1-$2") == 1, "the date should be parsed once per row"


@pytest.mark.parametrize(("name", "n_scans"), [("inbound_aircraft_delay", 3)])
def test_slices_and_carry_over_rows_share_one_scan(
    spark, configure, small_dir, name, n_scans
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        get_executed_plan(REPORTS[name](spark, small_dir)).count("FileScan") == n_scans
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    joined_df = attach(df, count_by(df, ["key"], "n"), ["key"])
    assert sum(row.n == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("name", ["request_features", "inbound_aircraft_delay"])
def test_results_match_sql_without_broadcast_joins_or_aqe(
    spark, configure, awkward_dir, name
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    configure(NO_BROADCAST_CONF | settings)
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir), get_definition(name), awkward_dir
    )


def test_quantile_error_bound_holds_across_many_skewed_partitions(spark):
    df = spark.range(0, 200_000, 1, 150).filter("id < 30000 OR id % 7 = 0")
    values = sorted(row.id for row in df.collect())
    probabilities = [0.001, 0.3, 0.5, 0.9, 0.999]
    estimate = estimate_quantiles(df, [], col("id"), probabilities, 500).first()
    ranks = [bisect.bisect(values, value) / len(values) for value in estimate.quantiles]
    assert ranks == pytest.approx(
        probabilities, abs=1 / 500
    ) and estimate.n_values == len(values)


def test_slices_stay_balanced_for_clustered_values(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0.5D + id * 1e-13, id / 30000) AS x"
    )
    bounds = compute_slice_bounds(df, "x")
    slice_ids = sorted(bisect.bisect(bounds, row.x) for row in df.collect())
    assert (
        max(len(list(group)) for _, group in itertools.groupby(slice_ids)) < 30_000 / 12
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("bounds", [[], [-5.0, 3.0, 3.5, 40.0, 1000.0]])
def test_running_totals_match_reference_for_any_slice_bounds(spark, descending, bounds):
    rng = random.Random(1)
    rows = [
        (group, float(x), rng.randrange(5))
        for group in ("a", None)
        for x in range(-9, 60, 3)
    ]
    df = make_df(spark, "group string, x double, n long", rows)
    totals = add_running_totals(df, ["group"], "x", ["n"], bounds, descending).collect()
    assert len(totals) == len(rows)
    for row in totals:
        group_rows = [(x, n) for group, x, n in rows if group == row.group]
        window_values = [
            n for x, n in group_rows if (x >= row.x if descending else x <= row.x)
        ]
        assert (row.n_running, row.n_total) == (
            sum(window_values),
            sum(n for _, n in group_rows),
        )


def test_asof_join_finds_latest_prior_event_across_empty_slices(spark):
    rng = random.Random(2)
    times = [None, -8, -7, 0, 1, 6, 7, 8, 70, 700, 701]

    def make_random_rows(count):
        return [
            (n, rng.choice(["a", "a", "b", None]), rng.choice(times))
            for n in range(count)
        ]

    left_rows = make_random_rows(200)
    events = make_random_rows(25)
    schema = "id long, key string, time long"
    joined_df = asof_join(
        make_df(spark, schema, left_rows),
        make_df(spark, schema, events),
        ["key"],
        "time",
        "event",
        7,
    )

    def get_latest_event_id(key, time):
        prior_events = [
            (t, n)
            for n, k, t in events
            if None not in (k, t, time) and k == key and t < time
        ]
        return max(prior_events)[1] if prior_events else None

    actual = sorted(joined_df.select("id", col("event.id")).collect())
    assert actual == [(n, get_latest_event_id(key, time)) for n, key, time in left_rows]
