"""DuckDB SQL equivalents of the warehouse queries."""

from sirenlake.plans.common_sql import (
    BREACHED,
    EVENTS,
    FACT,
    MEDIAN,
    P90,
    SEVERITIES,
    TYPES,
    coverage,
    format_each,
    minutes,
    rounded,
)
from sirenlake.plans.incidents_sql import STITCHED_INCIDENTS, clean

FACT_INCIDENTS = f"""
    select incident_id, town, incident_type, severity, is_raining, ambulance_id, station, hospital,
        ts_call, call_hour, call_day, call_month, columns('minutes'), event_date
    from {FACT}"""

RESPONSE_TIMES_BY_TOWN = f"""
    select town, call_month, count(*) as incidents, {MEDIAN}, {P90},
        {rounded("avg(minutes_to_scene)")} as avg_response_min
    from {FACT} group by all"""

GOLDEN_HOUR = f"""
    select call_month, count(total) as critical_incidents,
        {rounded("100 * avg((total <= 60)::int)")} as golden_hour_pct,
        {rounded("median(total)")} as median_critical_total_min
    from (select call_month, if(severity = 'critical', total_minutes, null) as total from {FACT})
    group by all"""

STATION_HOURLY = f"""
    select station, call_hour, count(*) as dispatches,
        {rounded("avg(minutes_to_scene)")} as avg_response_min,
        {rounded("avg(total_minutes)")} as avg_total_min
    from {FACT} group by all"""

COVERAGE_GAPS = f"select * from {coverage(FACT)}"

SLOWEST_TOWN_BY_MONTH = f"""
    select call_month, town, incidents, median_response_min
    from ({RESPONSE_TIMES_BY_TOWN}) where town is not null and incidents >= 5
    qualify median_response_min = max(median_response_min) over (partition by call_month)"""

STAGE_BREAKDOWN = f"""
    select severity, stage, count(*) as incidents, {rounded("median(took)")} as median_min,
        {rounded("quantile_cont(took, 0.9)")} as p90_min
    from (unpivot {FACT} on columns('minutes') into name stage value took)
    where severity in {SEVERITIES} group by all"""

RESPONSE_ALERTS = f"""
    select town, median_response_min, pct_over_15min from {coverage(FACT)} where {BREACHED}"""

ALERT_DIGEST = f"""
    select count(*) as towns, 'degraded response times detected' || string_agg(
        chr(10) || printf('- %s: median %.1f min, %.1f%% over 15 min',
            coalesce(town, 'None'), median_response_min, pct_over_15min),
        '' order by median_response_min desc, town nulls last) as message
    from ({RESPONSE_ALERTS}) having count(*) > 0"""

BASELINE_ALERTS = f"""
    with daily as (
        select town, event_date as call_date, count(*) as incidents,
            median(minutes_to_scene) as median_response_min
        from {FACT} where town is not null group by all
    ), compared as (
        select today.*, avg(past.median_response_min) as baseline_min, count(*) as baseline_days
        from daily today join daily past on past.town = today.town
            and past.call_date between today.call_date - 30 and today.call_date - 1
        group by all
    )
    select *, median_response_min / baseline_min as ratio
    from compared where baseline_min > 0 and ratio - 1.4 > 1e-9"""

_MODEL_SPECS = {
    "staging_incidents": (f"from {FACT}", 22, "minutes_to_scene"),
    "fact_incidents": (FACT_INCIDENTS, 18, "total_minutes"),
    "response_by_town": (RESPONSE_TIMES_BY_TOWN, 6, "median_response_min"),
    "golden_hour": (GOLDEN_HOUR, 4, "golden_hour_pct"),
    "station_hourly": (STATION_HOURLY, 5, "avg_response_min"),
    "coverage_gaps": (COVERAGE_GAPS, 6, "worst_rank"),
}

CONTROL_TOTALS = " union all ".join(
    f"""select '{model}' as model, count(*) as row_count, {column_count}::bigint as column_count,
        coalesce(sum({control_column}), 0)::double as control_total from ({query})"""
    for model, (query, column_count, control_column) in _MODEL_SPECS.items()
)

_ID_CHECKS_TEMPLATE = """
    select '{0}', 'incident_id', 'unique',
        (select count(*)
            from (select 1 from fact group by incident_id having count(incident_id) > 1))
    union all select '{0}', 'incident_id', 'not_null', count(*) - count(incident_id) from fact"""
_NULL_CHECK_TEMPLATE = (
    "select 'fact_incidents', '{0}', 'not_null', count(*) - count({0}) from fact"
)

CHECK_RESULTS = f"""
    with fact as {FACT}, results (model, column_name, check_name, failures) as (
        {format_each(_ID_CHECKS_TEMPLATE, "staging_incidents, fact_incidents", " union all ")}
        union all
        {format_each(_NULL_CHECK_TEMPLATE, "severity, incident_type, minutes_to_scene, town", " union all ")}
        union all
        select 'fact_incidents', 'severity', 'accepted_values', count(distinct severity)
        from fact where severity not in {SEVERITIES}
        union all
        select 'fact_incidents', 'incident_type', 'accepted_values', count(distinct incident_type)
        from fact where incident_type not in {TYPES}
        union all
        select 'response_by_town', 'median_response_min', 'not_null', count(*)
        from ({RESPONSE_TIMES_BY_TOWN}) where median_response_min is null
    )
    select *, failures = 0 as passed from results"""

_RESPONSE_CHECK_TEMPLATE = """
    select '{}' as model, count(*) as incidents, count(*) - count(response) as unmeasured,
        count(*) filter (response <= 0) as failures,
        count(*) filter (response < 0) as negative_responses,
        min(response) as least_response_min, failures = 0 as passed
    from (select {} as response from ({}))"""

POSITIVE_RESPONSE_CHECKS = " union all ".join(
    _RESPONSE_CHECK_TEMPLATE.format(model, minutes("ts_call", "ts_scene"), query)
    for model, query in [
        ("fact_incidents", FACT),
        ("stitched_incidents", STITCHED_INCIDENTS),
    ]
)


def _monthly_metrics_sql(events_sql: str) -> str:
    return f"""(
        select town, date_trunc('month', ts_call)::timestamp as call_month, count(*) as incidents,
            {MEDIAN}, {P90}, {rounded("avg(minutes_to_scene)")} as avg_response_min
        from {clean(events_sql)} group by all)"""


RESTATED_METRICS = f"""
    with a as {_monthly_metrics_sql(f"(from {EVENTS} where kafka_ts < date '2025-06-01')")},
        b as {_monthly_metrics_sql(EVENTS)}
    select coalesce(a.town, b.town) as town, coalesce(a.call_month, b.call_month) as call_month,
        case when a.incidents is null then 'added' when b.incidents is null then 'removed'
            when a is not distinct from b then 'unchanged' else 'restated' end as change,
        a.incidents as incidents_before, a.median_response_min as median_before_min,
        b.* exclude (town, call_month)
    from a full join b on a.town is not distinct from b.town and a.call_month = b.call_month"""
