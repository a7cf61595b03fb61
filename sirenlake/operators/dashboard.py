"""Dashboard filters and panel aggregations computed from the fact table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    translate,
    try_divide,
    when,
)

from sirenlake.functions.rounding import percent, rounded_mean, rounded_ratio
from sirenlake.operators.alerts import THRESHOLDS
from sirenlake.operators.marts import RESPONSE_COLUMN, response_stats
from sirenlake.operators.quantiles import (
    BELOW,
    DURATION,
    MEDIAN,
    P90,
    TOTAL,
    WEIGHT,
    duration_histogram,
    group_duration_histograms,
    rounded_quantile,
    tally,
    with_cumulative_counts,
)
from sirenlake.schemas import DOUBLE, LONG, STRING, schema
from sirenlake.sources.literals import create_literal_df
from sirenlake.vocabulary import (
    CRITICAL,
    GOLDEN_HOUR_MINUTES,
    INCIDENT_TYPES,
    RESPONSE_TARGET_MINUTES,
    SEVERITIES,
)

ANY = "all"
WEATHER_SETTINGS = ("rain", "dry", ANY)
SEVERITY_SETTINGS = {
    "+".join(subset): subset
    for size in range(len(SEVERITIES))
    for subset in combinations(SEVERITIES, size + 1)
}

PANEL_SCHEMA = schema(
    panel=STRING,
    item=STRING,
    call_hour=LONG,
    incidents=LONG,
    median_response_min=DOUBLE,
    p90_response_min=DOUBLE,
    avg_response_min=DOUBLE,
    golden_hour_pct=LONG,
    towns=LONG,
    band=STRING,
    share_pct=DOUBLE,
)


@dataclass(frozen=True)
class Slice:
    """Dashboard filter settings. ``types=None`` matches any type; an empty set matches none."""

    severities: Collection[str] = SEVERITIES
    types: Collection[str] | None = None
    weather: str = ANY

    def __post_init__(self):
        if self.weather not in WEATHER_SETTINGS:
            raise ValueError(
                f"weather must be one of {WEATHER_SETTINGS}, got {self.weather!r}"
            )

    def matches(self) -> Column:
        predicate = col("severity").isin(*self.severities)
        if self.types is not None:
            predicate &= col("incident_type").isin(*self.types)
        if self.weather != ANY:
            predicate &= _is_raining() if self.weather == "rain" else ~_is_raining()
        return predicate


DEFAULT_SLICE = Slice()


def slice_incidents(fact: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Return one row per named slice and matching incident, using a single filtered scan."""
    predicates = {name: filters.matches() for name, filters in slices.items()}
    matches_any = lit(False)
    for pred in predicates.values():
        matches_any |= pred
    names = array_compact(
        array(*[when(pred, name) for name, pred in predicates.items()])
    )
    return fact.filter(matches_any).select(
        explode(names).alias("slice_name"), *fact.columns
    )


def extract(fact: DataFrame) -> DataFrame:
    """Select the eight columns that a browser dashboard needs, with short aliases."""
    return fact.select(
        "town",
        col("incident_type").alias("type"),
        col("severity").alias("sev"),
        col("call_hour").alias("hour"),
        col(RESPONSE_COLUMN).alias("resp"),
        col("total_minutes").alias("total"),
        "station",
        _is_raining().alias("rain"),
    )


def kpi_summary(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Compute the KPIs for one slice, along with the unfiltered incident count."""
    in_slice = col("shown")
    histogram = _kpi_histogram(fact.withColumn("shown", filters.matches()), ["shown"])
    incident_count, *metrics = _kpi_aggregates(in_slice)
    distinct_aggs = struct(
        count_distinct("town").alias("towns"),
        count_distinct("ambulance_id").alias("ambulances"),
    )
    coverage = fact.filter(filters.matches()).agg(distinct_aggs).scalar()
    return (
        with_cumulative_counts(histogram, ["shown"])
        .agg(incident_count, tally().alias("all_incidents"), *metrics)
        .withColumns({"towns": coverage["towns"], "ambulances": coverage["ambulances"]})
    )


def kpi_filter_cube(fact: DataFrame) -> DataFrame:
    """Precompute KPIs for every filter combination, so incident-level data stays on the cluster.

    Incidents are pre-aggregated by severity, type and weather. Only the aggregated rows are then
    replicated to the filter combinations that match them.
    """
    dimensions = ["severity", "type", "sky"]
    filter_keys = ["severities", "incident_type", "weather"]
    known_type = when(col("incident_type").isin(*INCIDENT_TYPES), col("incident_type"))
    labelled = fact.filter(DEFAULT_SLICE.matches()).withColumns(
        {"type": known_type, "sky": when(_is_raining(), "rain").otherwise("dry")}
    )
    # Partition by duration so the exploded rows can be aggregated without another shuffle.
    num_partitions = fact.sparkSession.sparkContext.defaultParallelism
    histograms = (
        _explode_filter_settings(
            _kpi_histogram(labelled, dimensions).repartition(num_partitions, DURATION)
        )
        .groupBy(*filter_keys, DURATION)
        .agg(*[F.sum(name).alias(name) for name in (WEIGHT, "critical", "in_time")])
    )
    kpis = (
        with_cumulative_counts(histograms, filter_keys)
        .groupBy(filter_keys)
        .agg(*_kpi_aggregates(lit(True)))
    )
    town_counts = (
        _explode_filter_settings(labelled.select(*dimensions, "town").distinct())
        .groupBy(filter_keys)
        .agg(count_distinct("town").alias("towns"))
    )
    filter_grid = create_literal_df(
        fact.sparkSession,
        product(SEVERITY_SETTINGS, (*INCIDENT_TYPES, ANY), WEATHER_SETTINGS),
        schema(**dict.fromkeys(filter_keys, STRING)),
    )
    cube = filter_grid.join(kpis, filter_keys, "left").join(
        town_counts, filter_keys, "left"
    )
    return cube.fillna(0, ["incidents", "towns"])


def town_profile(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Compute response time statistics and the status band for each town.

    The 90th percentile is returned in both interpolated and discrete form. The discrete value is
    an observed response time: the upper of the two values used for interpolation.
    """
    up_to_p90 = when(col(BELOW) * 10 <= col(TOTAL) * 9, col(DURATION))
    stats = group_duration_histograms(
        fact.filter(filters.matches()), ["town"], RESPONSE_COLUMN
    ).agg(
        tally().alias("incidents"),
        rounded_quantile(MEDIAN).alias("median_response_min"),
        rounded_quantile(P90).alias("p90_response_min"),
        rounded_ratio(F.max(up_to_p90), lit(100)).alias("p90_discrete_min"),
    )
    over_target = col("median_response_min") > RESPONSE_TARGET_MINUTES
    return stats.withColumns({"band": _status_band(), "over_target": over_target})


def town_response_map(fact: DataFrame, towns: DataFrame) -> DataFrame:
    """Return every town in ``towns`` with its coordinates, median response time and status band."""
    stats = response_stats(fact, ["town"]).select(
        "town", "incidents", "median_response_min"
    )
    joined = towns.select("town", "lat", "lon").join(stats, "town", "left")
    return joined.fillna(0, ["incidents"]).withColumn("band", _status_band())


def hourly_profile(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Compute the incident count and mean response time for all 24 hours, including empty ones."""
    hourly_stats = (
        fact.filter(filters.matches())
        .groupBy("call_hour")
        .agg(
            count("*").alias("incidents"),
            rounded_mean(RESPONSE_COLUMN).alias("avg_response_min"),
        )
    )
    hours = fact.sparkSession.range(0, 24, 1, 1).toDF("call_hour")
    # The broadcast side has at most 24 rows.
    return hours.join(broadcast(hourly_stats), "call_hour", "left").fillna(
        0, ["incidents"]
    )


def type_counts(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Return the type filter options with their count and median response time in the slice.

    Rows are sorted by descending count. Every type in the table is listed, even if the slice has
    no incidents of that type.
    """
    slice_response = when(filters.matches(), col(RESPONSE_COLUMN))
    typed_incidents = fact.filter(isnotnull("incident_type"))
    stats = group_duration_histograms(
        typed_incidents, ["incident_type"], slice_response
    ).agg(
        tally(isnotnull(DURATION)).alias("incidents"),
        rounded_quantile(MEDIAN).alias("median_response_min"),
    )
    position = row_number().over(Window.orderBy("incident_type")).cast("long")
    return (
        stats.withColumn("list_position", position)
        .withColumn("label", translate("incident_type", "_", " "))
        .select(
            "incident_type",
            "label",
            "list_position",
            "incidents",
            "median_response_min",
        )
        .orderBy(desc("incidents"), "incident_type")
    )


def severity_mix(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Compute the incident count and percentage for each severity, most severe first."""
    counts = fact.filter(filters.matches()).agg(
        *[
            count_if(col("severity") == severity).alias(severity)
            for severity in SEVERITIES
        ]
    )
    counts_with_total = counts.withColumn("total", sum(map(col, SEVERITIES)))
    return counts_with_total.unpivot(
        "total", list(SEVERITIES), "severity", "incidents"
    ).select(
        "severity",
        array_position(lit(list(SEVERITIES)), col("severity")).alias("list_position"),
        "incidents",
        try_divide(col("incidents") * 100, "total").alias("share_pct"),
    )


def station_heatmap(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Pivot incident counts by station (rows) and call hour (columns ``h00`` to ``h23``)."""
    hours = list(range(24))
    matrix = (
        fact.filter(filters.matches())
        .groupBy("station")
        .pivot("call_hour", hours)
        .count()
    )
    return (
        matrix.toDF("station", *[f"h{hour:02}" for hour in hours])
        .fillna(0)
        .orderBy("station")
    )


def panels(fact: DataFrame, filters: Slice = DEFAULT_SLICE) -> DataFrame:
    """Union a slice's six panels into one ``PANEL_SCHEMA`` table, with nulls for unused metrics.

    ``item`` holds the row's town, type, severity or station. Each panel counts every incident in
    the slice, so a null town, type or station is also an item.
    """
    filtered = fact.filter(filters.matches())
    heatmap = station_heatmap(fact, filters)
    hourly_counts = posexplode(array(*heatmap.columns[1:])).alias(
        "call_hour", "incidents"
    )
    panel_dfs = {
        "kpi": kpi_summary(filtered, filters),
        "town": town_profile(fact, filters).withColumnRenamed("town", "item"),
        "hour": hourly_profile(fact, filters),
        "type": filtered.groupBy("incident_type").count().toDF("item", "incidents"),
        "severity": severity_mix(fact, filters).withColumnRenamed("severity", "item"),
        "station_hour": heatmap.select(col("station").alias("item"), hourly_counts),
    }
    aligned = [
        df.withColumn("panel", lit(name)).to(PANEL_SCHEMA)
        for name, df in panel_dfs.items()
    ]
    return reduce(DataFrame.unionByName, aligned)


def _is_raining() -> Column:
    return col("is_raining").eqNullSafe(True)


def _status_band() -> Column:
    degraded = THRESHOLDS.degraded()
    return when(degraded, "degraded").when(~degraded, "ok").otherwise("no_data")


def _explode_filter_settings(df: DataFrame) -> DataFrame:
    """Replicate each row per filter combination matching its ``severity``, ``type`` and ``sky``."""
    settings_by_severity = [
        [name for name, subset in SEVERITY_SETTINGS.items() if severity in subset]
        for severity in SEVERITIES
    ]
    matching_settings = map_from_arrays(
        lit(list(SEVERITIES)), lit(settings_by_severity)
    )[col("severity")]
    types = when(isnull("type"), lit([ANY])).otherwise(array("type", lit(ANY)))
    return (
        df.withColumn("severities", explode(matching_settings))
        .withColumn("incident_type", explode(types))
        .withColumn("weather", explode(array("sky", lit(ANY))))
    )


def _kpi_histogram(fact: DataFrame, keys: list[str]) -> DataFrame:
    is_critical = col("severity") == CRITICAL
    in_golden_hour = is_critical & (col("total_minutes") <= GOLDEN_HOUR_MINUTES)
    counts = count_if(is_critical).alias("critical"), count_if(in_golden_hour).alias(
        "in_time"
    )
    return duration_histogram(fact, keys, RESPONSE_COLUMN, *counts)


def _kpi_aggregates(predicate: Column) -> list[Column]:
    in_time, critical = (
        F.sum(when(predicate, col(name))) for name in ("in_time", "critical")
    )
    return [
        tally(predicate).alias("incidents"),
        rounded_quantile(MEDIAN, predicate).alias("median_response_min"),
        rounded_quantile(P90, predicate).alias("p90_response_min"),
        percent(in_time, critical, places=0).cast("long").alias("golden_hour_pct"),
    ]
