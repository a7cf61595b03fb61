"""Shared DuckDB SQL fragments. Times are naive UTC timestamps."""

EVENT_TYPES = """('call_received', 'ambulance_dispatched', 'arrived_on_scene', 'departed_scene',
    'arrived_hospital', 'ambulance_available')"""
TYPES = """('road_accident', 'cardiac', 'heat_stroke', 'violence', 'fall', 'respiratory',
    'maternity', 'other')"""
SEVERITIES = "('critical', 'serious', 'moderate', 'minor')"

ATTRIBUTES = (
    "town, lat, lon, incident_type, severity, call_text, is_raining, ambulance_id, station, "
    "hospital"
)
EVENT_FIELDS = f"event_type, event_ts, incident_id, {ATTRIBUTES}"
STAGE_TIME_COLUMNS = "ts_call, ts_dispatch, ts_scene, ts_depart, ts_hospital"
IN_SERVICE_AREA = "lat > 24.7 and lat < 25.2 and lon > 66.8 and lon < 67.4"


def format_each(template: str, names: str, separator: str = ", ") -> str:
    """Format the template with each comma-separated name and join the results."""
    return separator.join(template.format(name) for name in names.split(", "))


def in_utc(table: str, time_columns: str) -> str:
    replacements = format_each("make_timestamp(epoch_us({0})) as {0}", time_columns)
    return f"(select * replace ({replacements}) from {table})"


def rounded(expr: str, scale: int = 1) -> str:
    return f"round(({expr})::decimal(30, 9), {scale})::double"


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def minutes(start: str, end: str) -> str:
    return rounded(f"{seconds(start, end)} / 60", 2)


def km(a: str, b: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(abs(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""


def speed(ts: str) -> str:
    return f"""(case when hour({ts}) between 8 and 11 or hour({ts}) between 17 and 21 then 16
        when hour({ts}) = 23 or hour({ts}) <= 5 then 34 else 24 end
        * if(is_raining, 0.65, 1)::double)"""


def with_durations(incidents: str) -> str:
    return f"""(select incident_id, {ATTRIBUTES}, {STAGE_TIME_COLUMNS},
        {minutes("ts_call", "ts_dispatch")} as minutes_to_dispatch,
        {minutes("ts_call", "ts_scene")} as minutes_to_scene,
        {minutes("ts_scene", "ts_depart")} as minutes_on_scene,
        {minutes("ts_depart", "ts_hospital")} as minutes_to_hospital,
        {minutes("ts_call", "ts_hospital")} as total_minutes,
        ts_call::date as event_date
    from {incidents})"""


def coverage(incidents: str) -> str:
    return f"""(select town, count(*) as incidents, {MEDIAN}, {P90}, {OVER_TARGET},
        rank() over (order by {rounded("median(minutes_to_scene)")} desc) as worst_rank
    from {incidents} group by town having count(*) >= 5)"""


EVENTS = in_utc("dispatch_events", "event_ts, kafka_ts")
INCIDENTS = with_durations(in_utc("incident_records", STAGE_TIME_COLUMNS))
FACT = f"""(select *, hour(ts_call) as call_hour, dayname(ts_call) as call_day,
    date_trunc('month', ts_call)::timestamp as call_month from {INCIDENTS})"""

MEDIAN = f"{rounded('median(minutes_to_scene)')} as median_response_min"
P90 = f"{rounded('quantile_cont(minutes_to_scene, 0.9)')} as p90_response_min"
OVER_TARGET = f"{rounded('100 * avg((minutes_to_scene > 15)::int)')} as pct_over_15min"
BREACHED = "(incidents >= 5 and (median_response_min > 20 or pct_over_15min > 80))"
