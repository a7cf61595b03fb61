"""DuckDB reference SQL for the dashboard queries."""

from sirenlake.plans.common_sql import FACT, MEDIAN, P90, SEVERITIES, TYPES, rounded

_SHOWN = f"(select * from {FACT} where severity in {SEVERITIES})"
_IN_TIME_PCT = "100 * avg((total_minutes <= 60)::int) filter (severity = 'critical')"
_GOLDEN_HOUR = f"{rounded(_IN_TIME_PCT, 0)}::bigint as golden_hour_pct"

EXTRACT = f"""
    select town, incident_type as "type", severity as sev, call_hour as "hour",
        minutes_to_scene as resp, total_minutes as total, station, is_raining is true as rain
    from {FACT}"""

_SLICES = """(values
    ('wet_trauma', ['critical', 'serious'], ['road_accident', 'violence', 'fall'], [true]),
    ('dry_medical', ['moderate', 'minor'], ['cardiac', 'respiratory'], [false]),
    ('critical_births', ['critical'], ['maternity'], [true, false]),
    ('nothing', [], ['cardiac'], [true, false])) slices (slice_name, severities, kinds, rain)"""
_SLICED = f"""{FACT}, {_SLICES}
    where severity in severities and incident_type in kinds and (is_raining is true) in rain"""

SLICED_INCIDENTS = f"""
    select slice_name, incident_id, town, incident_type, severity, minutes_to_scene
    from {_SLICED}"""

PANELS = f"""
    with shown as (from {_SLICED}), names as (select slice_name from {_SLICES}),
    hours as (from range(24) clock (call_hour)), panels as (
        select slice_name, 'kpi' as panel, count(incident_id) as incidents, {MEDIAN}, {P90},
            {_GOLDEN_HOUR}, count(distinct town) as towns
        from names left join shown using (slice_name) group by slice_name
        union all by name
        select slice_name, 'town' as panel, town as item, count(*) as incidents, {MEDIAN}, {P90},
            if(median_response_min > 20, 'degraded', 'ok') as band
        from shown group by slice_name, town
        union all by name
        select slice_name, 'hour' as panel, call_hour, count(incident_id) as incidents,
            {rounded("avg(minutes_to_scene)")} as avg_response_min
        from (from names, hours) left join shown using (slice_name, call_hour) group by all
        union all by name
        select slice_name, 'type' as panel, incident_type as item, count(*) as incidents
        from shown group by all
        union all by name
        select slice_name, 'severity' as panel, severity as item, count(incident_id) as incidents,
            100 * incidents / nullif(sum(incidents) over (partition by slice_name), 0) as share_pct
        from (select *, unnest(list_value{SEVERITIES}) as severity from names)
        left join shown using (slice_name, severity) group by slice_name, severity
        union all by name
        select slice_name, 'station_hour' as panel, station as item, hours.call_hour,
            count(*) filter (shown.call_hour = hours.call_hour) as incidents
        from shown, hours group by all
    )
    select slice_name, panel, item, call_hour, incidents, median_response_min, p90_response_min,
        avg_response_min, golden_hour_pct, towns, band, share_pct
    from panels"""

KPI_SUMMARY = f"""
    select count(*) as incidents, (select count(*) from incident_records) as all_incidents,
        {MEDIAN}, {P90}, {_GOLDEN_HOUR},
        count(distinct town) as towns, count(distinct ambulance_id) as ambulances
    from {_SHOWN}"""

KPI_FILTER_CUBE = f"""
    with severity_sets as (
        select string_agg(name, '+' order by place) as severities
        from range(1, 16) masks (mask),
            (select unnest(list_value{SEVERITIES}) as name, unnest([1, 2, 4, 8]) as place)
        where mask & place > 0 group by mask
    ), settings as (
        from severity_sets, (select unnest(list_value{TYPES} || ['all']) as kind),
            (select unnest(['rain', 'dry', 'all']) as weather)
    )
    select severities, kind as incident_type, weather, count(incident_id) as incidents,
        {MEDIAN}, {P90}, {_GOLDEN_HOUR}, count(distinct town) as towns
    from settings left join {FACT} fact on list_contains(split(severities, '+'), severity)
        and kind in ('all', fact.incident_type)
        and weather in ('all', if(is_raining, 'rain', 'dry'))
    group by severities, kind, weather"""

TOWN_PROFILE = f"""
    select town, count(*) as incidents, {MEDIAN}, {P90},
        {rounded("list_sort(list(minutes_to_scene))[1 + ceil(9 * (count(*) - 1) / 10)::int]")}
            as p90_discrete_min,
        if(median_response_min > 20, 'degraded', 'ok') as band,
        median_response_min > 15 as over_target
    from {_SHOWN} group by town"""

HOURLY_PROFILE = f"""
    select call_hour, count(incident_id) as incidents,
        {rounded("avg(minutes_to_scene)")} as avg_response_min
    from range(24) clock (call_hour) left join {_SHOWN} using (call_hour) group by all"""

TYPE_COUNTS = f"""
    select incident_type, replace(incident_type, '_', ' ') as label,
        row_number() over (order by incident_type) as list_position,
        count(incident_id) as incidents, {MEDIAN}
    from (select distinct incident_type from incident_records where incident_type is not null)
    left join {_SHOWN} using (incident_type) group by incident_type"""

SEVERITY_MIX = f"""
    select severity, list_position, count(incident_id) as incidents,
        100 * count(incident_id) / nullif(sum(count(incident_id)) over (), 0) as share_pct
    from (select unnest(list_value{SEVERITIES}) as severity, unnest(range(1, 5)) as list_position)
    left join incident_records using (severity) group by severity, list_position"""

_HOUR_COLUMNS = ", ".join(
    f"count(*) filter (call_hour = {h}) as h{h:02}" for h in range(24)
)

STATION_HEATMAP = f"select station, {_HOUR_COLUMNS} from {_SHOWN} group by station"

TOWN_RESPONSE_MAP = f"""
    select town, towns.lat, towns.lon, count(incident_id) as incidents, {MEDIAN},
        case when incidents = 0 then 'no_data' when median_response_min > 20 then 'degraded'
            else 'ok' end as band
    from towns left join {FACT} using (town) group by town, towns.lat, towns.lon"""
