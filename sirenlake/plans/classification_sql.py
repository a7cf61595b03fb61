"""DuckDB reference SQL for the classification queries."""

from sirenlake.plans.common_sql import FACT, SEVERITIES, rounded
from sirenlake.vocabulary import SEVERITY_SYNONYMS, TYPE_SYNONYMS


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _map_synonyms(expr: str, synonyms: dict) -> str:
    branches = [
        f"when '{name}' then '{label}'"
        for label, aliases in synonyms.items()
        for name in (label, *aliases)
    ]
    return f"case {expr} {' '.join(branches)} end"


def _type_label(expr: str) -> str:
    return _map_synonyms(
        f"regexp_replace(lower({_strip_whitespace(expr)}), '[ -]', '_', 'g')",
        TYPE_SYNONYMS,
    )


def _severity_label(expr: str) -> str:
    return _map_synonyms(f"lower({_strip_whitespace(expr)})", SEVERITY_SYNONYMS)


NORMALIZED_LABELS = f"""
    select incident_id, {_type_label("incident_type")} as type_label,
        {_severity_label("severity")} as severity_label
    from incident_records"""

PARSED_REPLIES = f"""
    select reply_id, {_type_label("answer ->> '$.incident_type'")} as pred_type,
        {_severity_label("answer ->> '$.severity'")} as pred_severity
    from (
        select reply_id, try_cast(regexp_replace(regexp_replace(regexp_replace(
            {_strip_whitespace("reply_text")}, '^```json', ''), '^```', ''), '```$', '') as json) as answer
        from model_replies where http_status = 200)"""

CALL_OUTCOMES = f"""
    with recursive logged as (
        select *, http_status = 429 or http_status >= 500 as goes_on,
            case when http_status = 429 then least(coalesce(retry_after, 2 ^ attempt), 30)
                when http_status >= 500 then 2 ^ attempt else 0 end as pause
        from model_replies
        qualify reply_id = min(reply_id) over (partition by incident_id, attempt)
    ), steps as (
        select incident_id, null::varchar as outcome, 0::bigint as attempts,
            0::double as wait_seconds, null::bigint as reply_id
        from incident_records
        union all
        select steps.incident_id,
            case when http_status is null then 'no_reply' when http_status = 200 then 'answered'
                when not goes_on then 'error' when attempt = 4 then 'exhausted' end,
            attempts + (http_status is not null)::int, wait_seconds + coalesce(pause, 0),
            logged.reply_id
        from steps left join logged on logged.incident_id = steps.incident_id and attempt = attempts
        where outcome is null
    )
    select incident_id, call_text, incident_type, severity, town, pred_type, pred_severity,
        outcome, attempts, wait_seconds
    from incident_records join steps using (incident_id)
    left join ({PARSED_REPLIES}) using (reply_id)
    where outcome is not null"""

_CONTENT = "try_cast(response_body as json), '$.choices[0].message.content'"

# Apply the same retry policy to recorded exchanges. A missing exchange counts as a network error.
REPLAYED_OUTCOMES = f"""
    with recorded as (
        from model_exchanges
        qualify exchange_id = min(exchange_id) over (partition by text_sha256, attempt)
    ), model_replies as materialized (
        select row_number() over () as reply_id, incident_id, attempt,
            coalesce(http_status, 599) as http_status, retry_after,
            case when json_type({_CONTENT}) = 'VARCHAR' then json_extract_string({_CONTENT}) end
                as reply_text
        from (select incident_id, sha256(coalesce(call_text, '')) as text_sha256,
            unnest(range(5)) as attempt from incident_records)
        left join recorded using (text_sha256, attempt)
    )
    from ({CALL_OUTCOMES})"""

PREDICTIONS_AFTER_THREE_RUNS = f"""
    select incident_id, outcome, pred_type, pred_severity,
        if(ts_hospital < date '2025-04-01', 1, 2)::bigint as first_run,
        if(outcome = 'answered', first_run, 3) as last_run,
        last_run - first_run + 1 as submissions
    from ({CALL_OUTCOMES}) join {FACT} using (incident_id)"""

ACCURACY = f"""
    select count(*) as calls, count(*) - count(pred_type) as parse_fails,
        avg(if(pred_type = incident_type, 1, 0)) as type_accuracy,
        avg(if(pred_severity = severity, 1, 0)) as severity_accuracy
    from ({CALL_OUTCOMES})"""

ACCURACY_PER_TYPE = f"""
    select incident_type, count(*) as calls, count(*) filter (pred_type = incident_type) as correct,
        correct / calls as accuracy
    from ({CALL_OUTCOMES}) where incident_type is not null group by incident_type"""

TOP_CONFUSIONS = f"""
    select row_number() over (order by count(*) desc, incident_type, pred_type) as place,
        incident_type as truth, pred_type as predicted, count(*) as calls
    from ({CALL_OUTCOMES}) where incident_type <> pred_type
    group by incident_type, pred_type qualify place <= 5"""

TRIAGE_ERRORS = f"""
    select severity, count(*) as calls, count(*) filter (milder = 0) as correct,
        count(*) filter (milder > 0) as under_triaged, count(*) filter (milder < 0) as over_triaged,
        count(*) - count(milder) as unrated,
        {rounded("100 * under_triaged / calls")} as under_triaged_pct
    from (
        select severity, list_position(list_value{SEVERITIES}, pred_severity)
            - list_position(list_value{SEVERITIES}, severity) as milder
        from ({CALL_OUTCOMES}) where severity in {SEVERITIES})
    group by severity"""

_IN_TIME_PCT = "100 * avg((date_diff('second', ts_call, ts_hospital) <= 3600)::int)"

GOLDEN_HOUR_BY_LABEL = f"""
    select call_month, count(*) filter (severity = 'critical') as true_critical,
        count(*) filter (pred_severity = 'critical') as predicted_critical,
        count(*) filter (severity = 'critical' and pred_severity = 'critical') as both_critical,
        {rounded(_IN_TIME_PCT + " filter (severity = 'critical')")} as true_pct,
        {rounded(_IN_TIME_PCT + " filter (pred_severity = 'critical')")} as predicted_pct
    from {FACT} join (select incident_id, pred_severity from ({CALL_OUTCOMES})) using (incident_id)
    group by call_month"""
