"""DuckDB SQL reference implementations of the siting queries (all-pairs joins; small data only)."""

from sirenlake.plans.common_sql import IN_SERVICE_AREA, INCIDENTS, km, seconds, speed

_IN_AREA_INCIDENTS = f"(select * from {INCIDENTS} where {IN_SERVICE_AREA})"
_DRIVE_MINUTES = f"greatest(2, 60 * 1.4 * {km('place', 'scene')} / {speed('ts_call')})"

_DRIVE_TIME_CTES = f"""
    best_0 as (
        select incident_id, min({_DRIVE_MINUTES}) as best
        from {_IN_AREA_INCIDENTS} scene, stations place where ambulance_count > 0 group by all
    ), drives as materialized (
        select incident_id, site_id, {_DRIVE_MINUTES} as drive from {_IN_AREA_INCIDENTS} scene, candidate_sites place
    )"""

OUT_OF_AREA_DISPATCHES = f"""
    with homed as (
        select place.station, scene.station <> place.station as elsewhere, minutes_to_scene
        from {_IN_AREA_INCIDENTS} scene, stations place where scene.station is not null
        qualify row_number() over (
            partition by incident_id order by {km("place", "scene")}, place.station) = 1
    )
    select station, count(elsewhere) as area_incidents,
        count(*) filter (elsewhere) as served_elsewhere,
        median(minutes_to_scene) filter (not elsewhere) as median_own_min,
        median(minutes_to_scene) filter (elsewhere) as median_elsewhere_min
    from stations left join homed using (station) group by station"""

RANKED_SITES = f"""
    with {_DRIVE_TIME_CTES}, savings as (
        select site_id, best - drive as saving
        from drives join best_0 using (incident_id) where drive < best
    )
    select site_id, count(saving) as incidents_helped, coalesce(fsum(saving), 0) as minutes_saved,
        rank() over (order by round(coalesce(fsum(saving), 0), 2) desc) as site_rank
    from candidate_sites left join savings using (site_id) group by site_id"""


def _site_selection_cte(no: int) -> str:
    return f"""
    choice_{no} as materialized (
        select {no}::bigint as round_no, site_id,
            count(*) filter (drive < best) as incidents_helped,
            fsum(best - least(best, drive)) as minutes_saved,
            fsum(least(best, drive)) as minutes_left
        from drives join best_{no - 1} using (incident_id) group by site_id
        having incidents_helped > 0 order by round(minutes_saved, 2) desc, site_id limit 1
    ), best_{no} as materialized (
        select incident_id, least(best, drive) as best
        from best_{no - 1} join drives using (incident_id) join choice_{no} using (site_id)
    )"""


EXPANSION_PLAN = f"""
    with {_DRIVE_TIME_CTES}, {", ".join(map(_site_selection_cte, range(1, 6)))}
    {" union all ".join(f"select * from choice_{round_no}" for round_no in range(1, 6))}"""


def _kmeans_step_cte(no: int) -> str:
    return f"""
    centres_{no} as materialized (
        select station, coalesce(avg(member.lat), place.lat) as lat,
            coalesce(avg(member.lon), place.lon) as lon, count(member.lat) as incidents
        from centres_{no - 1} place left join (
            select place.station, scene.lat, scene.lon from scenes scene, centres_{no - 1} place
            qualify row_number() over (
                partition by incident_id order by {km("place", "scene")}, place.station) = 1
        ) member using (station)
        group by station, place.lat, place.lon
    )"""


RELOCATED_STATIONS = f"""
    with scenes as {_IN_AREA_INCIDENTS}, centres_0 as (from stations), {", ".join(map(_kmeans_step_cte, range(1, 11)))}
    select station, moved.lat as new_lat, moved.lon as new_lon, incidents,
        {km("stations", "moved")} as moved_km
    from centres_10 moved join stations using (station)"""

DEAD_ZONES = f"""
    with recursive slow as (
        select floor(200 * lat)::bigint as cell_y, floor(200 * lon)::bigint as cell_x,
            count(*) as incidents,
            count(*) filter ({seconds("ts_call", "ts_scene")} > 900) as late_incidents
        from {_IN_AREA_INCIDENTS} group by all having late_incidents > incidents / 2
    ), reached as (
        select cell_y, cell_x, cell_y as y, cell_x as x from slow
        union
        select reached.cell_y, reached.cell_x, slow.cell_y, slow.cell_x
        from reached, range(-1, 2) north (dy), range(-1, 2) east (dx), slow
        where slow.cell_y = y + dy and slow.cell_x = x + dx
    )
    select own.*, first(y order by y, x) as region_y, first(x order by y, x) as region_x,
        count(*) as region_cells, sum(other.incidents)::bigint as region_incidents
    from slow own join reached using (cell_y, cell_x)
    join slow other on other.cell_y = y and other.cell_x = x
    group by all"""
