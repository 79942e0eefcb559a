"""Data profiling for the flight tables.

Unless stated otherwise, functions expect the output of ``records.union_flight_tables``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count_if,
    create_map,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from offblock.functions.numeric import histogram_median, or_zero, percent
from offblock.functions.text import (
    is_decimal_number,
    is_whole_number,
    stripped,
    us_date,
)
from offblock.operators.keyed import count_by, union_all
from offblock.operators.records import is_delayed, is_flight_record
from offblock.operators.sketches import group_by_merge_bucket
from offblock.sources.schemas import EXPORT_FIELDS

TABLES_WITH_DELAYS = ("departures", "arrivals")

_GROUP_KEY = ("table_name", "airport")

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def build_table_profile(flights: DataFrame) -> DataFrame:
    """Profile row count, date range, carriers, delays and missing values per table and airport.

    A single scan counts rows by carrier, by other airport and by delay minute. All metrics,
    including the exact median, are then derived from these three small histograms.
    """
    dimensions = ("carrier_code", "other_airport", "delay_min")
    histograms = flights.groupingSets(
        [(*_GROUP_KEY, dim) for dim in dimensions], *_GROUP_KEY, *dimensions
    ).agg(
        F.count("*").alias("n"),
        F.min("flight_date").alias("date_min"),
        F.max("flight_date").alias("date_max"),
        count_if(isnull("tail_number")).alias("missing_tail"),
    )

    delay, n = col("delay_min"), col("n")
    n_delays = when(delay.isNotNull(), n)
    group_window = Window.partitionBy(*_GROUP_KEY)
    cumulative_histograms = histograms.withColumns(
        {
            "n_running": F.sum(n_delays).over(group_window.orderBy(delay)),
            "n_total": F.sum(n_delays).over(group_window),
            "mean": F.sum(delay * n.cast("double")).over(group_window)
            / F.sum(n_delays).over(group_window),
        }
    )

    # Every record has a carrier, so the carrier histogram counts each record exactly once.
    is_carrier_bin = col("carrier_code").isNotNull()
    n_rows = F.sum(when(is_carrier_bin, n))
    missing_tail = F.sum(when(is_carrier_bin, col("missing_tail")))
    sum_of_squares = F.sum(n * (delay - col("mean")) ** 2)

    def count_delays_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, n)))

    def build_count_and_percent(
        count: Column, count_name: str, pct_prefix: str
    ) -> list[Column]:
        count = when(col("table_name").isin(*TABLES_WITH_DELAYS), count)
        return [
            count.alias(count_name),
            percent(count, n_rows).alias(f"{pct_prefix}_pct"),
        ]

    is_late = is_delayed("delay_min")
    return cumulative_histograms.groupBy(*_GROUP_KEY).agg(
        n_rows.alias("n_rows"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        sort_array(collect_set("carrier_code")).alias("carriers"),
        F.count("other_airport").alias("n_other_airports"),
        missing_tail.alias("missing_tail"),
        percent(missing_tail, n_rows).alias("missing_tail_pct"),
        F.max("mean").alias("delay_mean"),
        histogram_median("delay_min", "n", "n_running", "n_total").alias(
            "delay_median"
        ),
        sqrt(try_divide(sum_of_squares, F.max("n_total") - 1)).alias("delay_std"),
        F.min(delay).alias("delay_min"),
        F.max(delay).alias("delay_max"),
        *build_count_and_percent(
            count_delays_where(~is_late), "on_time_count", "on_time"
        ),
        *build_count_and_percent(
            count_delays_where(is_late), "delayed_count", "delayed"
        ),
        *build_count_and_percent(count_delays_where(delay < 0), "early_count", "early"),
        *build_count_and_percent(
            n_rows - or_zero(F.max("n_total")), "missing_delay", "missing_delay"
        ),
    )


def build_field_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile missing values, inferred type and date range per raw table, airport and field."""
    field_values = union_all(
        raw_df.filter(is_flight_record()).selectExpr(
            f"'{table}' AS table_name",
            "airport",
            f"posexplode(array({', '.join(EXPORT_FIELDS[table])})) AS (position, cell)",
        )
        for table, raw_df in raw_tables.items()
    )
    # Ordered from narrowest to widest; a field is inferred as the widest type of its values.
    type_names = ("empty", "bigint", "double", "string")
    type_rank = (
        when(is_whole_number("cell"), type_names.index("bigint"))
        .when(stripped("cell").isNull(), type_names.index("empty"))
        .when(is_decimal_number("cell"), type_names.index("double"))
        .otherwise(type_names.index("string"))
    )
    is_date_field = col("position") == EXPORT_FIELDS["departures"].index("flight_date")
    type_counts = count_by(
        field_values.withColumns(
            {"width": type_rank, "day": when(is_date_field, us_date("cell"))}
        ),
        [*_GROUP_KEY, "position", "width", "day"],
        "n",
    )

    def count_values_of_type(type_name: str) -> Column:
        return expr(f"sum(if(width = {type_names.index(type_name)}, n, 0))")

    field_names = create_map(
        *[
            lit(item)
            for table in raw_tables
            for item in (table, list(EXPORT_FIELDS[table]))
        ]
    )
    profile = type_counts.groupBy(*_GROUP_KEY, "position").agg(
        field_names[col("table_name")][col("position")].alias("column_name"),
        expr("position + 1L AS field_no"),
        F.sum("n").alias("n_rows"),
        count_values_of_type("empty").alias("n_missing"),
        count_values_of_type("bigint").alias("n_whole"),
        lit(list(type_names))[F.max("width")].alias("inferred_type"),
        F.min("day").alias("date_min"),
        F.max("day").alias("date_max"),
        when(is_date_field, F.count("day")).alias("n_dates"),
    )
    return profile.drop("position")


def _top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    # Filtering directly on the rank lets each task keep only k rows per group before the shuffle.
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_k = df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
    return top_k.withColumn("rank_no", expr("bigint(rank_no)"))


def get_top_connections(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` other airports by flight count per table and airport, ties by code."""
    flights_with_route = flights.filter("other_airport IS NOT NULL")
    counts = count_by(flights_with_route, [*_GROUP_KEY, "other_airport"], "n_flights")
    ranked = _top_k_per_group(
        counts, _GROUP_KEY, [desc("n_flights"), asc("other_airport")], k
    )
    return ranked.select(*_GROUP_KEY, "rank_no", "other_airport", "n_flights")


def get_first_and_last_records(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` earliest and ``k`` latest dated records per table and airport."""
    output_cols = (
        "row_id",
        "flight_date",
        "carrier_code",
        "flight_number",
        "other_airport",
    )
    exploded = flights.filter("flight_date IS NOT NULL").selectExpr(
        *_GROUP_KEY,
        *output_cols,
        "explode(map('first', 1, 'last', -1)) AS (edge, direction)",
    )
    order = [expr("unix_date(flight_date) * direction"), expr("row_id * direction")]
    ranked = _top_k_per_group(exploded, [*_GROUP_KEY, "edge"], order, k)
    return ranked.select(*_GROUP_KEY, "edge", "rank_no", *output_cols)


def estimate_delay_quantiles(
    flights: DataFrame, levels_pct: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay quantiles per table and airport from a histogram with one-minute bins."""
    levels = [pct / 100 for pct in levels_pct]
    histogram = count_by(
        flights.filter("delay_min IS NOT NULL"), [*_GROUP_KEY, "delay_min"], "n"
    )
    quantiles = histogram.groupBy(*_GROUP_KEY).agg(
        F.sum("n").alias("n_values"),
        percentile("delay_min", levels, col("n")).alias("quantiles"),
    )
    return quantiles.select(
        "*", posexplode("quantiles").alias("level", "delay_min")
    ).select(
        *_GROUP_KEY,
        lit(list(levels_pct))[col("level")].cast("long").alias("level_pct"),
        "n_values",
        "delay_min",
    )


def estimate_network_size(departures: DataFrame) -> DataFrame:
    """Estimate distinct aircraft, routes and scheduled flights in departures, monthly and overall.

    Overall counts merge the monthly HyperLogLog sketches, so the input is scanned only once.
    """
    columns_by_metric = {
        "n_aircraft": ["tail_number"],
        "n_routes": ["airport", "dest_airport"],
        "n_flight_combos": ["airport", "carrier_code", "dest_airport", "flight_number"],
    }

    def build_hll_sketch(columns: list[str]) -> Column:
        all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _SKETCH_BITS)

    partial_sketches = group_by_merge_bucket(
        departures, trunc("flight_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            build_hll_sketch(columns).alias(name)
            for name, columns in columns_by_metric.items()
        ],
    )
    monthly_sketches = partial_sketches.groupBy("month").agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in columns_by_metric],
    )
    period_sketches = monthly_sketches.withColumn(
        "period", expr("explode(array('all', left(string(month), 7)))")
    )
    default_total_row = departures.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS n_rows"
    )
    return (
        union_all([period_sketches.filter("period IS NOT NULL"), default_total_row])
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in columns_by_metric
            ],
        )
    )
