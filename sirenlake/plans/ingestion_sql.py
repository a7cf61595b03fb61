"""DuckDB SQL reference implementations of the ingestion queries."""

from sirenlake.plans.common_sql import (
    EVENT_FIELDS,
    EVENT_TYPES,
    SEVERITIES,
    TYPES,
    format_each,
    in_utc,
)

FIELD_NAMES = f"""[{format_each("'{0}'", EVENT_FIELDS)}]"""

PAYLOADS = rf"""(
    select *, case when regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)?')
        then make_timestamp(epoch_us(try_cast(
            if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), stamp, stamp || 'Z') as timestamptz)))
        end as event_ts
    from (
        select *, payload ->> 'event_ts' as stamp
        from (
            select *, case when json_valid(raw_json) and regexp_matches(raw_json, '^\s*\{{')
                then raw_json end::json as payload
            from (select msg_offset, kafka_ts, decode(msg_value) as raw_json
                from {in_utc("dispatch_messages", "kafka_ts")}))))"""

_TEXT_FIELD_TEMPLATE = "payload ->> '{0}' as {0}"
_NUMBER_FIELD_TEMPLATE = """case when json_type(payload, '$.{0}') in ('DOUBLE', 'BIGINT', 'UBIGINT')
    then (payload ->> '{0}')::double end as {0}"""

RAW_EVENTS = f"""
    select payload ->> 'event_type' as event_type, event_ts, {format_each(_TEXT_FIELD_TEMPLATE, "incident_id, town")},
        {format_each(_NUMBER_FIELD_TEMPLATE, "lat, lon")}, {format_each(_TEXT_FIELD_TEMPLATE, "incident_type, severity, call_text")},
        case when json_type(payload, '$.is_raining') = 'BOOLEAN'
            then (payload ->> 'is_raining')::boolean end as is_raining,
        {format_each(_TEXT_FIELD_TEMPLATE, "ambulance_id, station, hospital")},
        raw_json, kafka_ts, event_ts::date as event_date
    from {PAYLOADS}"""

MESSAGES_PER_DATE_AND_TYPE = f"""
    select event_date, event_type, count(*) as messages,
        min(kafka_ts) as first_kafka_ts, max(kafka_ts) as last_kafka_ts
    from ({RAW_EVENTS}) group by all"""

ROWS_AFTER_EACH_RUN = f"""
    select event_date, count(*) filter (kafka_ts < date '2025-04-01') as rows_run1,
        count(*) as rows_run2, count(*) as rows_run3
    from ({RAW_EVENTS}) group by all"""

ROWS_AFTER_EACH_ARCHIVING = f"""
    select event_date, count(*) filter (kafka_ts < date '2025-04-01') as rows_pass1,
        count(*) as rows_pass2, count(*) as rows_pass3,
        coalesce(sum(strlen(raw_json)), 0)::bigint as payload_bytes,
        max(kafka_ts) as last_kafka_ts, 1::bigint as files
    from ({RAW_EVENTS}) group by event_date"""

MESSAGES_PER_CREW_SIZE = f"""
    select event_ts::date as event_date,
        case when json_type(payload, '$.crew_size') in ('BIGINT', 'UBIGINT')
            then try_cast(payload ->> 'crew_size' as bigint) end as crew_size,
        count(*) as messages, count(*) filter (kafka_ts < date '2025-05-01') as migrated,
        count(distinct payload ->> 'incident_id') as incidents
    from {PAYLOADS} group by all"""

PAYLOAD_VIOLATIONS = f"""
    with fields as (
        select *, unnest(list_distinct(json_keys(payload) || ['event_type', 'event_ts'])) as field
        from {PAYLOADS} where payload is not null
    ), typed as (
        select *, coalesce(json_type(payload, '$."' || field || '"'), 'NULL') as kind,
            json_extract_string(payload, '$."' || field || '"') as content
        from fields
    ), judged as (
        select msg_offset, field, case
            when not list_contains({FIELD_NAMES}, field) then 'unknown_key'
            when kind = 'NULL' then if(field in ('event_type', 'event_ts'), 'missing', null)
            when field in ('lat', 'lon')
                then if(kind in ('DOUBLE', 'BIGINT', 'UBIGINT'), null, 'wrong_type')
            when field = 'is_raining' then if(kind = 'BOOLEAN', null, 'wrong_type')
            when kind <> 'VARCHAR' or (field = 'event_ts' and event_ts is null) then 'wrong_type'
            when (field = 'event_type' and content not in {EVENT_TYPES})
                or (field = 'incident_type' and content not in {TYPES})
                or (field = 'severity' and content not in {SEVERITIES}) then 'bad_value'
            end as problem
        from typed
    )
    select * from judged where problem is not null
    union all
    select msg_offset, '', 'unparseable' from {PAYLOADS} where payload is null"""

KEYS_PER_DATE = f"""
    with objects as (
        select event_ts::date as event_date, payload from {PAYLOADS} where payload is not null
    ), sightings as (
        select event_date, unnest(list_distinct(json_keys(payload))) as json_key, 1 as seen
        from objects
        union all
        select distinct event_date, unnest({FIELD_NAMES}), 0 from objects
    )
    select event_date, json_key,
        case when not list_contains({FIELD_NAMES}, json_key) then 'unknown'
            when sum(seen) > 0 then 'known' else 'absent' end as status,
        sum(seen)::bigint as messages
    from sightings group by event_date, json_key"""
