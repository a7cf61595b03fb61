"""Station placement analysis based on recorded incidents inside the service area."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from sirenlake.functions.driving import driving_minutes, speed_kmh
from sirenlake.functions.geo import (
    SERVICE_AREA,
    Area,
    grid_index,
    haversine_km,
    km_from,
)
from sirenlake.operators.components import connected_components
from sirenlake.operators.marts import RESPONSE_COLUMN
from sirenlake.operators.ordering import rank_descending
from sirenlake.operators.proximity import nearest_site, sites_within
from sirenlake.operators.quantiles import (
    MEDIAN,
    group_duration_histograms,
    quantile,
    tally,
)
from sirenlake.schemas import DOUBLE, LONG, schema
from sirenlake.sources.literals import create_literal_df
from sirenlake.sources.storage import checkpoint_df, stored
from sirenlake.vocabulary import RESPONSE_TARGET_MINUTES

EXPANSION_PLAN_SCHEMA = schema(
    round_no=LONG,
    site_id=LONG,
    incidents_helped=LONG,
    minutes_saved=DOUBLE,
    minutes_left=DOUBLE,
)


def out_of_area_dispatches(
    incidents: DataFrame, stations: DataFrame, area: Area = SERVICE_AREA
) -> DataFrame:
    """Count out-of-area dispatches and compare median response times, by nearest station."""
    served = incidents.filter(area.contains() & isnotnull("station"))
    with_nearest = nearest_site(
        served, stations.select("station", "lat", "lon")
    ).select(
        col("site.station").alias("home"),
        (col("station") != col("site.station")).alias("elsewhere"),
        RESPONSE_COLUMN,
    )
    is_out_of_area = col("elsewhere")
    stats = group_duration_histograms(
        with_nearest, ["home"], RESPONSE_COLUMN, split_by=["elsewhere"]
    ).agg(
        tally().alias("area_incidents"),
        tally(is_out_of_area).alias("served_elsewhere"),
        quantile(MEDIAN, ~is_out_of_area).alias("median_own_min"),
        quantile(MEDIAN, is_out_of_area).alias("median_elsewhere_min"),
    )
    station_stats = stations.select("station").join(
        stats, equal_null("station", "home"), "left"
    )
    return station_stats.drop("home").fillna(0, ["area_incidents", "served_elsewhere"])


def rank_sites(
    incidents: DataFrame,
    stations: DataFrame,
    sites: DataFrame,
    area: Area = SERVICE_AREA,
) -> DataFrame:
    """Rank candidate sites by the driving minutes each would have saved on its own."""
    savings = _savings_by_site(
        _find_candidate_sites(_aggregate_demand(incidents, stations, area), sites)
    )
    scored = (
        sites.select("site_id")
        .join(
            savings.select("site_id", "incidents_helped", "minutes_saved"),
            "site_id",
            "left",
        )
        .fillna(0, ["incidents_helped", "minutes_saved"])
    )
    # Checkpoint before ranking because floating-point sums vary slightly between evaluations.
    ranked = rank_descending(
        checkpoint_df(scored), "site_rank", F.round("minutes_saved", 2)
    )
    return ranked.orderBy("site_rank", "site_id")


def plan_expansion(
    incidents: DataFrame,
    stations: DataFrame,
    sites: DataFrame,
    new_stations: int = 5,
    area: Area = SERVICE_AREA,
) -> DataFrame:
    """Greedily select sites, maximising the additional driving time saved in each round.

    Candidate location-site pairs are computed once. Each round runs a single aggregation over
    them and collects only the top row to the driver.
    """
    baseline = Observation()
    total_minutes = F.sum(col("incidents") * col("minutes")).alias("minutes")
    demand = checkpoint_df(
        _aggregate_demand(incidents, stations, area).observe(baseline, total_minutes)
    )
    candidates = stored(_find_candidate_sites(demand, sites))
    minutes_left = baseline.get["minutes"]

    plan = []
    while len(plan) < new_stations:
        best = (
            _savings_by_site(candidates)
            .orderBy(F.round("minutes_saved", 2).desc(), "site_id")
            .first()
        )
        if best is None:
            break
        minutes_left -= best.minutes_saved
        plan.append(
            (
                len(plan) + 1,
                best.site_id,
                best.incidents_helped,
                best.minutes_saved,
                minutes_left,
            )
        )
        distance_km = haversine_km(lit(best.lat), lit(best.lon), col("lat"), col("lon"))
        minutes_from_best = driving_minutes(distance_km, col("speed"))
        candidates = candidates.withColumn(
            "minutes", least("minutes", minutes_from_best)
        )
    return create_literal_df(incidents.sparkSession, plan, EXPANSION_PLAN_SCHEMA)


def relocate_stations(
    incidents: DataFrame,
    stations: DataFrame,
    iterations: int = 10,
    area: Area = SERVICE_AREA,
) -> DataFrame:
    """Iteratively move each station to the centroid of the incidents nearest to it.

    Runs k-means initialised with the current stations. A station with an empty cluster keeps its
    position.
    """
    locations = stored(incidents.filter(area.contains()).groupBy("lat", "lon").count())
    centroids = stations.select(
        "station", "lat", "lon", lit(0).cast("long").alias("incidents")
    )
    weight = col("count")

    def weighted_mean(coordinate: str) -> Column:
        mean = F.sum(col(coordinate) * weight) / F.sum(weight)
        return coalesce(mean, F.max(coordinate)).alias(coordinate)

    centroid_aggs = [
        weighted_mean("lat"),
        weighted_mean("lon"),
        zeroifnull(F.sum(weight)).alias("incidents"),
    ]
    for _ in range(iterations):
        current = centroids.drop("incidents")
        assigned = nearest_site(locations, current).select(
            "site.station", "lat", "lon", "count"
        )
        cluster_points = assigned.unionByName(current, allowMissingColumns=True)
        centroids = checkpoint_df(cluster_points.groupBy("station").agg(*centroid_aggs))
        centroids = centroids.filter(isnotnull("station"))

    origins = stations.select("station", struct("lat", "lon").alias("origin"))
    return centroids.join(origins, "station").select(
        "station",
        col("lat").alias("new_lat"),
        col("lon").alias("new_lon"),
        "incidents",
        km_from(col("origin")).alias("moved_km"),
    )


def dead_zones(
    incidents: DataFrame, cells_per_degree: int = 200, area: Area = SERVICE_AREA
) -> DataFrame:
    """Group grid cells where most calls miss the response target into contiguous regions."""
    cell = struct(
        grid_index("lat", cells_per_degree).alias("y"),
        grid_index("lon", cells_per_degree).alias("x"),
    )
    is_late = col(RESPONSE_COLUMN) > RESPONSE_TARGET_MINUTES
    slow_cells = checkpoint_df(
        incidents.filter(area.contains())
        .groupBy(cell.alias("node"))
        .agg(count("*").alias("incidents"), count_if(is_late).alias("late_incidents"))
        .filter(col("late_incidents") * 2 > col("incidents"))
    )
    y, x = col("node.y"), col("node.x")
    offsets = (-1, 0, 1)
    neighbours = [
        struct((y + dy).alias("y"), (x + dx).alias("x"))
        for dy in offsets
        for dx in offsets
    ]
    edges = slow_cells.select(
        "node", explode(array(*neighbours)).alias("neighbour")
    ).join(slow_cells.select(col("node").alias("neighbour")), "neighbour", "left_semi")
    cells = slow_cells.join(connected_components(edges), "node")
    regions = cells.groupBy("root").agg(
        count("*").alias("region_cells"), F.sum("incidents").alias("region_incidents")
    )
    return cells.join(regions, "root").select(
        y.alias("cell_y"),
        x.alias("cell_x"),
        "incidents",
        "late_incidents",
        col("root.y").alias("region_y"),
        col("root.x").alias("region_x"),
        "region_cells",
        "region_incidents",
    )


def _aggregate_demand(
    incidents: DataFrame, stations: DataFrame, area: Area
) -> DataFrame:
    """Count incidents by location and speed, with driving time from the nearest staffed station."""
    locations = (
        incidents.filter(area.contains())
        .groupBy("lat", "lon", speed_kmh("ts_call").alias("speed"))
        .agg(count("*").alias("incidents"))
    )
    staffed_stations = stations.filter(col("ambulance_count") > 0).select("lat", "lon")
    return nearest_site(locations, staffed_stations).select(
        *locations.columns,
        col("km").alias("station_km"),
        driving_minutes(col("km"), col("speed")).alias("minutes"),
    )


def _find_candidate_sites(demand: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each location with the sites at least as close as its nearest staffed station.

    More distant sites cannot reduce its driving time.
    """
    candidates = sites_within(
        demand, sites.select("site_id", "lat", "lon"), col("station_km")
    )
    site_minutes = driving_minutes(col("km"), col("speed"))
    return candidates.withColumn("site_minutes", site_minutes).drop("km", "station_km")


def _savings_by_site(candidates: DataFrame) -> DataFrame:
    """Sum incidents reached sooner and minutes saved per site, omitting sites with no savings."""
    saving = col("minutes") - col("site_minutes")
    helped = when(saving > 0, col("incidents"))
    site_savings = candidates.groupBy("site.site_id", "site.lat", "site.lon").agg(
        F.sum(helped).alias("incidents_helped"),
        F.sum(helped * saving).alias("minutes_saved"),
    )
    return site_savings.filter(col("incidents_helped") > 0)
