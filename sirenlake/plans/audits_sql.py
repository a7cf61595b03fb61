"""DuckDB reference SQL for the audit queries."""

from sirenlake.plans.common_sql import (
    ATTRIBUTES,
    EVENT_TYPES,
    EVENTS,
    IN_SERVICE_AREA,
    SEVERITIES,
    TYPES,
    format_each,
)

REOPENED_INCIDENTS = """
    select incident_id, count(*) as occurrences, count(distinct event_ts) as distinct_times
    from dispatch_events where event_type = 'call_received' and incident_id is not null
    group by all having count(*) > 1"""

NULL_COUNTS = format_each(
    """select event_type, '{0}' as column_name, count(*) as events,
        count(*) - count({0}) as null_rows
    from dispatch_events group by event_type""",
    f"event_ts, incident_id, {ATTRIBUTES}",
    " union all ",
)

UNACCEPTED_VALUES = " union all ".join(
    f"""select '{column}' as column_name, {column} as bad_value, count(*) as events
    from dispatch_events where {column} not in {accepted} group by {column}"""
    for column, accepted in [
        ("event_type", EVENT_TYPES),
        ("incident_type", TYPES),
        ("severity", SEVERITIES),
    ]
)

INVALID_CALLS = f"""
    select incident_id, event_ts,
        (incident_type in {TYPES}) is not true as bad_type,
        (severity in {SEVERITIES}) is not true as bad_severity,
        coalesce(call_text, '') = '' as no_text,
        coalesce(town, '') = '' as no_town,
        ({IN_SERVICE_AREA}) is not true as bad_position
    from {EVENTS} where event_type = 'call_received'
        and (bad_type or bad_severity or no_text or no_town or bad_position)"""

LIFECYCLE_VIOLATIONS = f"""
    with staged as (
        select incident_id, event_ts,
            nullif(list_position(list_value{EVENT_TYPES}[:5], event_type), 0) as stage
        from dispatch_events where incident_id <> ''
    ), disordered as (
        select incident_id from staged a join staged b using (incident_id)
        where a.stage < b.stage and a.event_ts > b.event_ts
    )
    select * from (
        select incident_id, count(*) as events, 5 - count(distinct stage) as missing_stages,
            count(distinct stage) filter (copies > 1) as repeated_stages,
            count(*) - count(stage) as other_events, count(*) - count(event_ts) as untimed_events,
            incident_id in (from disordered) as out_of_order
        from (select *, count(*) over (partition by incident_id, stage) as copies from staged)
        group by incident_id)
    where out_of_order or missing_stages + repeated_stages + other_events + untimed_events > 0"""

ATTRIBUTE_CONFLICTS = format_each(
    """select incident_id, '{0}' as attribute, count(distinct {0}) as distinct_values,
        count({0}) as events
    from dispatch_events where incident_id is not null
    group by incident_id having distinct_values > 1""",
    ATTRIBUTES,
    " union all ",
)

ARRIVAL_LAG = f"""
    select arrival_date, count(*) as events, count(*) - count(event_date) as undated,
        count(*) filter (event_date < arrival_date) as late_events,
        count(distinct event_date) filter (event_date < arrival_date) as dates_reopened,
        median(lag_s) as median_lag_s, max(lag_s) as max_lag_s
    from (
        select kafka_ts::date as arrival_date, event_ts::date as event_date,
            (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 as lag_s
        from {EVENTS})
    group by all"""

_NORMALIZE_TEMPLATE = (
    r"strip_accents(lower(regexp_replace({}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))"
)

TOWN_SPELLING_REPAIRS = f"""
    with unlisted as (
        select town as spelling, count(*) as incidents from incident_records
        where town is not null and town not in (select town from towns) group by all
    ), nearest as (
        select spelling, town,
            levenshtein({_NORMALIZE_TEMPLATE.format("spelling")}, {_NORMALIZE_TEMPLATE.format("town")}) as edits
        from unlisted, towns where edits <= 1
        qualify edits = min(edits) over (partition by spelling)
    )
    select spelling, incidents, town as suggestion, edits
    from unlisted left join (from nearest qualify count(*) over (partition by spelling) = 1)
        using (spelling)"""
