"""DuckDB SQL reference implementations of the incident queries."""

from sirenlake.plans.common_sql import (
    ATTRIBUTES,
    BREACHED,
    EVENTS,
    IN_SERVICE_AREA,
    STAGE_TIME_COLUMNS,
    coverage,
    format_each,
    in_utc,
    km,
    seconds,
    with_durations,
)
from sirenlake.plans.ingestion_sql import RAW_EVENTS

REJECTION_REASON = f"""case
    when ts_call is null then 'no_call'
    when ts_dispatch is null then 'no_dispatch'
    when ts_scene is null then 'no_scene'
    when ts_depart is null then 'no_depart'
    when ts_hospital is null then 'no_hospital'
    when {seconds("ts_call", "ts_dispatch")} < 0 then 'dispatch_before_call'
    when {seconds("ts_call", "ts_scene")} <= 0 then 'scene_not_after_call'
    when {seconds("ts_scene", "ts_depart")} < 0 then 'depart_before_scene'
    when {seconds("ts_depart", "ts_hospital")} < 0 then 'hospital_before_depart' end"""


def stitch_sql(events: str) -> str:
    first_value = (
        "first({0} order by event_ts nulls last, {0}) filter ({0} is not null) as {0}"
    )
    return f"""
    select incident_id, {format_each(first_value, ATTRIBUTES)},
        min(event_ts) filter (event_type = 'call_received') as ts_call,
        min(event_ts) filter (event_type = 'ambulance_dispatched') as ts_dispatch,
        min(event_ts) filter (event_type = 'arrived_on_scene') as ts_scene,
        min(event_ts) filter (event_type = 'departed_scene') as ts_depart,
        min(event_ts) filter (event_type = 'arrived_hospital') as ts_hospital
    from {events} where incident_id is not null group by incident_id"""


def clean(events: str) -> str:
    return with_durations(
        f"(from ({stitch_sql(events)}) where {REJECTION_REASON} is null)"
    )


_TABLE_ON_APRIL_FIRST = clean(f"(from {EVENTS} where kafka_ts < date '2025-04-01')")

STITCHED_INCIDENTS = stitch_sql(EVENTS)

CLEAN_INCIDENTS = f"select * from {clean(EVENTS)}"

COVERAGE_OF_MESSAGES = (
    f"select *, {BREACHED} as alert from {coverage(clean(f'({RAW_EVENTS})'))}"
)

RECONCILED_COUNTS = f"""
    select (select count(*) from dispatch_events) as events,
        (select count(*) from dispatch_events where event_type = 'call_received') as calls,
        (select count(*) from dispatch_events where incident_id is null) as without_incident,
        count(*) as incidents_in,
        count(*) filter ({REJECTION_REASON} is null) as clean,
        count({REJECTION_REASON}) as dropped
    from ({STITCHED_INCIDENTS})"""

REJECTED_INCIDENTS = f"""
    select incident_id, {REJECTION_REASON} as reason, {STAGE_TIME_COLUMNS}
    from ({STITCHED_INCIDENTS}) where reason is not null"""

INCIDENT_CHANGES = f"""
    with earlier as (select incident_id, t as content from {_TABLE_ON_APRIL_FIRST} t),
    later as (select *, t as content from {clean(EVENTS)} t)
    select coalesce(earlier.incident_id, later.incident_id) as incident_id,
        case when earlier.incident_id is null then 'inserted'
            when later.incident_id is null then 'deleted'
            when earlier.content is not distinct from later.content then 'unchanged'
            else 'updated' end as change,
        severity, hospital, ts_call, minutes_to_scene, total_minutes, event_date
    from earlier full join later on earlier.incident_id = later.incident_id"""

TOTALS_AFTER_BACKFILL = f"""
    with both_builds as (
        select *, false as rebuilt from {_TABLE_ON_APRIL_FIRST}
        union all
        select *, true from {clean(EVENTS)}
    )
    select event_date, rebuilt, count(*) as incidents,
        sum(minutes_to_scene) as response_minutes, sum(total_minutes) as total_minutes
    from both_builds where rebuilt = (event_date between '2025-03-18' and '2025-03-31')
    group by all"""

NUMBERED_CALLS = f"""
    select call_id, call_date, seq_no,
        printf('INC-%s-%04d', strftime(call_date, '%Y%m%d'), seq_no) as incident_id
    from (
        select call_id, call_ts::date as call_date,
            row_number() over (partition by call_ts::date order by call_ts, call_id) as seq_no
        from {in_utc("waiting_calls", "call_ts")})"""

EMERGENCIES = f"""
    with recursive calls as (
        select incident_id, ts_call, lat, lon from {in_utc("incident_records", "ts_call")}
    ), placed as (
        from calls where {IN_SERVICE_AREA}
    ), links as (
        select a.incident_id, b.incident_id as other from placed a join placed b
        on b.ts_call between a.ts_call - interval 10 minute and a.ts_call + interval 10 minute
        where {km("a", "b")} <= 0.2
    ), reached as (
        select incident_id, incident_id as other from calls
        union
        select reached.incident_id, links.other
        from reached join links on links.incident_id = reached.other
    )
    select reached.incident_id, first(other order by ts_call, other) as emergency_id,
        count(*) as calls, min(ts_call) as first_call_ts, max(ts_call) as last_call_ts,
        count(*) >= 5 as is_mass
    from reached join calls on calls.incident_id = other group by reached.incident_id"""
