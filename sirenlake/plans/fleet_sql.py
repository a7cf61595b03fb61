"""DuckDB SQL reference implementations of the fleet queries (all-pairs joins; small data only)."""

from sirenlake.plans.common_sql import (
    EVENTS,
    IN_SERVICE_AREA,
    INCIDENTS,
    in_utc,
    km,
    rounded,
    seconds,
    speed,
)

_UNIT_EVENTS = (
    f"(select * from {EVENTS} where event_ts is not null and ambulance_id <> '')"
)

PLANNED_UNITS = """
    select station, unit_no, 'AMB-' || short_code || '-' || unit_no as ambulance_id, lat, lon
    from (select *, unnest(generate_series(1, ambulance_count)) as unit_no from stations)"""

DOUBLE_BOOKINGS = f"""
    select ambulance_id, event_ts as dispatch_ts, incident_id,
        lag(event_ts) over unit as previous_ts, lag(incident_id) over unit as previous_incident_id
    from (
        select distinct ambulance_id, event_type, event_ts, incident_id from {_UNIT_EVENTS}
        where event_type in ('ambulance_dispatched', 'ambulance_available'))
    window unit as (
        partition by ambulance_id order by event_ts, event_type, incident_id nulls first)
    qualify event_type = 'ambulance_dispatched' and lag(event_type) over unit = event_type"""

ON_SCENE_NORMS = f"""
    select incident_id, severity, minutes_on_scene, low::bigint as norm_low,
        high::bigint as norm_high, minutes_on_scene between low and high as within_norm
    from {INCIDENTS} left join (
        values ('critical', 6, 12), ('serious', 8, 16), ('moderate', 10, 20), ('minor', 8, 15)
    ) norms (severity, low, high) using (severity)"""

FLEET_UTILIZATION = f"""
    with reports as {_UNIT_EVENTS}, spans as (
        select sent.ambulance_id, greatest(min(sent.event_ts), timestamp '2025-02-01') as began,
            least(back.event_ts, timestamp '2025-06-01') as ended
        from (from reports where event_type = 'ambulance_dispatched') sent
        asof left join (from reports where event_type = 'ambulance_available') back
            on sent.ambulance_id = back.ambulance_id and sent.event_ts < back.event_ts
        group by sent.ambulance_id, back.event_ts
    ), pieces as (
        select *, unnest(range(date_trunc('hour', began), ended, interval 1 hour)) as hour_start
        from spans join fleet_units using (ambulance_id) where ended > began
    ), busy as (
        select station, hour(hour_start) as hour_of_day,
            sum(epoch_us(least(ended, hour_start + interval 1 hour))
                - epoch_us(greatest(began, hour_start))) / 6e7 as total
        from pieces group by all
    )
    select station, hour_of_day, units, coalesce(total, 0) as busy_minutes,
        100 * busy_minutes / (units * 120 * 60) as busy_pct
    from (select station, count(*) as units, unnest(range(24)) as hour_of_day
        from fleet_units group by station)
    left join busy using (station, hour_of_day)"""

TURNAROUND_BY_HOSPITAL = f"""
    with reports as {_UNIT_EVENTS}, freed as (
        select arrival.*, back.event_ts as free_at
        from (select distinct ambulance_id, event_ts, hospital from reports
            where event_type = 'arrived_hospital') arrival
        asof left join (from reports where event_type = 'ambulance_available') back
            on arrival.ambulance_id = back.ambulance_id and arrival.event_ts <= back.event_ts
    ), timed as (
        select hospital, case when not exists (
            from reports sent where sent.event_type = 'ambulance_dispatched'
                and sent.ambulance_id = freed.ambulance_id
                and sent.event_ts > freed.event_ts and sent.event_ts < free_at)
            then (epoch_us(free_at) - epoch_us(event_ts)) / 6e7 end as turnaround
        from freed
    )
    select hospital, count(*) as arrivals, count(turnaround) as "matched",
        median(turnaround) as median_turnaround_min,
        quantile_cont(turnaround, 0.9) as p90_turnaround_min
    from timed group by hospital"""

PEAK_STATION_LOAD = f"""
    with jobs as (from {INCIDENTS} where ts_hospital > ts_dispatch), loads as (
        select own.incident_id, own.station, own.ts_dispatch, count(*) as under_way
        from jobs own join jobs other on other.station = own.station
            and other.ts_dispatch <= own.ts_dispatch and own.ts_dispatch < other.ts_hospital
        group by all
    )
    select station, date_trunc('month', ts_dispatch)::timestamp as dispatch_month,
        count(*) as dispatches, max(under_way) as peak_load,
        first(ts_dispatch order by under_way desc, ts_dispatch) as peak_ts,
        (select count(*) from fleet_units where fleet_units.station = loads.station) as units
    from loads group by station, dispatch_month"""

TRAVEL_ESTIMATES = f"""
    select incident_id, {km("base", "scene")} as km, 1.4 * km as road_km,
        {speed("ts_dispatch")} as speed_kmh,
        if(km is null, null, greatest(2, 60 * road_km / speed_kmh)) as estimated_minutes,
        {seconds("ts_dispatch", "ts_scene")} / 60 as actual_minutes
    from {INCIDENTS} scene left join stations base using (station)"""

NEAREST_HOSPITAL = f"""
    select incident_id, ward.hospital as nearest_hospital, {km("ward", "scene")} as km,
        scene.hospital = ward.hospital as taken_to_nearest
    from incident_records scene left join hospitals ward on scene.lat + scene.lon is not null
    qualify row_number() over (partition by incident_id order by km, list_no, ward.hospital) = 1"""

HOSPITAL_BYPASS = f"""
    select hospital, count(incident_id) as nearest_to,
        count(incident_id) - count(extra) as destination_unknown,
        count(*) filter (extra > 0) as bypassed,
        {rounded("100 * avg((extra > 0)::int)")} as bypassed_pct,
        avg(extra) filter (extra > 0) as avg_extra_km
    from hospitals left join (
        select incident_id, nearest_hospital, {km("ward", "scene")} - km as extra
        from (from incident_records where {IN_SERVICE_AREA}) scene
        left join hospitals ward using (hospital) join ({NEAREST_HOSPITAL}) using (incident_id))
    on nearest_hospital = hospital
    group by hospital"""

EARLIEST_ARRIVAL = f"""
    with calls as {in_utc("waiting_calls", "call_ts")}, options as (
        select call_id, ambulance_id, station, list_no,
            greatest(free_at, call_ts + interval 150 second) as dispatch_ts,
            (epoch_us(dispatch_ts) - epoch_us(call_ts)) / 6e7
                + greatest(2, 60 * 1.4 * {km("unit", "calls")} / {speed("dispatch_ts")})
                as eta_minutes
        from calls join {in_utc("fleet_units", "free_at")} unit on calls.lat + calls.lon is not null
    )
    select call_id, ambulance_id, station, dispatch_ts, eta_minutes
    from calls left join options using (call_id)
    qualify row_number() over (
        partition by call_id order by eta_minutes, list_no, ambulance_id) = 1"""
