"""DuckDB SQL reference queries for the final state of each live table."""

from sirenlake.plans.common_sql import (
    BREACHED,
    EVENT_FIELDS,
    EVENTS,
    FACT,
    MEDIAN,
    OVER_TARGET,
    STAGE_TIME_COLUMNS,
    seconds,
)
from sirenlake.plans.incidents_sql import REJECTION_REASON, STITCHED_INCIDENTS

DISTINCT_EVENTS = f"select distinct {EVENT_FIELDS} from {EVENTS}"

INCIDENT_BOARD = f"""
    select incident_id, {STAGE_TIME_COLUMNS},
        case when reason is null then 'clean' when starts_with(reason, 'no_') then 'open'
            else 'rejected' end as status
    from (select *, {REJECTION_REASON} as reason from ({STITCHED_INCIDENTS}))"""

CALL_WINDOWS = f"""
    with calls as (
        select town, incident_id, event_ts, bool_or(severity = 'critical') as critical
        from {EVENTS} where event_type = 'call_received'
            and event_ts is not null and incident_id is not null and town is not null
        group by all
    ), windowed as (
        select *, time_bucket(interval 15 minute, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            as window_start
        from calls
    )
    select town, window_start, window_start + interval 1 hour as window_end, count(*) as calls,
        count(*) filter (critical) as critical_calls
    from windowed group by town, window_start"""

RESPONSE_BREACHES = f"""
    select incident_id, if(ts_scene is null, 'no_arrival', 'late') as breach, ts_call, ts_scene,
        {seconds("ts_call", "ts_scene")} as response_seconds
    from ({STITCHED_INCIDENTS})
    where {seconds("ts_call", f"coalesce(ts_scene, (select max(event_ts) from {EVENTS}))")} > 900"""

FLEET_BOARD = f"""
    select ambulance_id, event_type as last_event, event_ts as last_ts, incident_id, station,
        event_type = 'ambulance_available' as available
    from {EVENTS} join (
        values ('ambulance_available', 1), ('ambulance_dispatched', 2), ('arrived_on_scene', 3),
            ('departed_scene', 4), ('arrived_hospital', 5)
    ) steps (event_type, step) using (event_type)
    where event_ts is not null and ambulance_id <> ''
    qualify row_number() over (partition by ambulance_id
        order by event_ts desc, step desc, incident_id desc nulls last, station desc nulls last
    ) = 1"""

TOWN_DAY_ALERTS = f"""
    select town, event_date as call_date, count(*) as incidents, {MEDIAN}, {OVER_TARGET},
        {BREACHED} as alert
    from {FACT} group by town, event_date"""
