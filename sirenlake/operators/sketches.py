"""Compact, mergeable sketches for approximate queries without rescanning the incidents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    nullif,
    shiftright,
    unix_date,
    xxhash64,
)

from sirenlake.functions.clock import utc_date
from sirenlake.functions.geo import SERVICE_AREA, Area, grid_index
from sirenlake.functions.rounding import hundredths
from sirenlake.operators.marts import RESPONSE_COLUMN

# A KLL sketch of this size has a rank error within 0.14 percent at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
HOTSPOT_BUCKET_BITS = 14

SERVED_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
ACTIVITY_IDS = {"ambulances": "ambulance_id", "incidents": "incident_id"}


def response_summaries(fact: DataFrame) -> DataFrame:
    """Build a KLL sketch of response times for each non-null town and month."""
    sketch = kll_sketch_agg_bigint(hundredths(RESPONSE_COLUMN), QUANTILE_SKETCH_SIZE)
    return (
        fact.dropna(subset=["town", RESPONSE_COLUMN])
        .groupBy("town", "call_month")
        .agg(count("*").alias("incidents"), sketch.alias("sketch"))
    )


def response_quantiles(
    summaries: DataFrame, quantiles: Mapping[str, float] = SERVED_QUANTILES
) -> DataFrame:
    """Merge sketches to estimate quantiles per town and month, per town, per month and overall."""
    level = get(lit(["town_month", "town", "month", "all"]), grouping_id().cast("int"))
    merged = summaries.cube("town", "call_month").agg(
        level.alias("level"),
        F.sum("incidents").alias("incidents"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return merged.select(
        "level",
        "town",
        "call_month",
        "incidents",
        *[
            (kll_sketch_get_quantile_bigint("sketch", lit(p)) / 100).alias(name)
            for name, p in quantiles.items()
        ],
    )


def activity_summaries(events: DataFrame) -> DataFrame:
    """Count events and build HLL sketches of ambulance and incident IDs per station and day."""
    sketches = [
        hll_sketch_agg(nullif(column, lit("")), DISTINCT_SKETCH_BITS).alias(name)
        for name, column in ACTIVITY_IDS.items()
    ]
    return (
        events.dropna(subset=["station", "event_ts"])
        .groupBy("station", utc_date("event_ts").alias("event_date"))
        .agg(count("*").alias("events"), *sketches)
    )


def trailing_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate activity per station and day over a rolling window of ``days`` days.

    Event counts are exact; distinct ambulance and incident counts are approximate.
    """
    station_window = Window.partitionBy("station").orderBy(unix_date("event_date"))
    rolling_window = station_window.rangeBetween(1 - days, 0)
    return summaries.select(
        "station",
        "event_date",
        F.sum("events").over(rolling_window).alias("events"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(rolling_window)).alias(name)
            for name in ACTIVITY_IDS
        ],
    )


def call_hotspots(
    incidents: DataFrame,
    min_share: float = 0.002,
    cells_per_degree: int = 10_000,
    area: Area = SERVICE_AREA,
) -> DataFrame:
    """Return the grid cells containing at least ``min_share`` of all incidents in the area.

    With tens of millions of cells, map-side aggregation is ineffective, so heavy hitters are found
    in two passes. The first counts incidents in a fixed number of hash buckets. A frequent cell
    always falls in a frequent bucket, and at most ``1 / min_share`` buckets can be frequent. The
    second pass computes exact counts for only the cells in those buckets.
    """
    cell_keys = ["spot_y", "spot_x"]
    calls = (
        incidents.filter(area.contains())
        .select(
            grid_index("lat", cells_per_degree), grid_index("lon", cells_per_degree)
        )
        .toDF(*cell_keys)
        .withColumn(
            "bucket", shiftright(xxhash64(*cell_keys), 64 - HOTSPOT_BUCKET_BITS)
        )
    )
    is_frequent = col("incidents") / col("all_incidents") >= min_share
    buckets = calls.groupBy("bucket").agg(count("*").alias("incidents"))
    frequent_buckets = (
        buckets.withColumn("all_incidents", buckets.agg(F.sum("incidents")).scalar())
        .filter(is_frequent)
        .drop("incidents")
    )
    return (
        calls.join(broadcast(frequent_buckets), "bucket")
        .groupBy(cell_keys)
        .agg(
            count("*").alias("incidents"), F.max("all_incidents").alias("all_incidents")
        )
        .filter(is_frequent)
    )
