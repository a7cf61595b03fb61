"""DuckDB SQL reference implementations of the demand queries."""

from sirenlake.operators.demand import HOUR_FACTORS
from sirenlake.plans.common_sql import FACT

RAIN_FLAGS = f"""
    select incident_id, event_date as call_date, fact.is_raining as reported_rain,
        sky.is_raining as day_rain, reported_rain = day_rain as agrees
    from {FACT} fact left join daily_weather sky on weather_date = event_date"""

TYPE_MIX_BY_REGIME = f"""
    select *, 100 * incidents / sum(incidents) over (
        partition by heat_season, heat_peak, weekend_night) as share_pct
    from (
        select month(ts_call) between 4 and 9 as heat_season,
            month(ts_call) between 4 and 9 and call_hour between 11 and 17 as heat_peak,
            call_day in ('Friday', 'Saturday') and call_hour not between 3 and 19 as weekend_night,
            incident_type, count(*) as incidents
        from {FACT} group by all)"""

DEMAND_VS_EXPECTED = f"""
    with fact as {FACT}, calendar as (
        select unnest(generate_series(min(event_date), max(event_date), interval 1 day))::date
            as call_date
        from fact
    ), compared as (
        select call_date, clock.call_hour, count(incident_id) as observed,
            10 * {list(HOUR_FACTORS)}[clock.call_hour + 1]::double
                * if(sky.is_raining, 1.5, 1) as expected
        from calendar join range(24) clock (call_hour) on true
        left join daily_weather sky on weather_date = call_date
        left join fact on event_date = call_date and fact.call_hour = clock.call_hour
        group by all
    )
    select *, expected * sum(observed) over () / sum(expected) over () as expected_scaled
    from compared"""

RAIN_IMPACT = f"""
    with fact as {FACT}, known as (
        select weather_date, is_raining as wet from daily_weather
        where wet is not null and weather_date
            between (select min(event_date) from fact) and (select max(event_date) from fact)
    )
    select town,
        count(*) filter (wet) / (select nullif(count(*), 0) from known where wet)
            as rain_calls_per_day,
        count(*) filter (not wet) / (select nullif(count(*), 0) from known where not wet)
            as dry_calls_per_day,
        median(minutes_to_scene) filter (wet) as rain_median_min,
        median(minutes_to_scene) filter (not wet) as dry_median_min
    from fact join known on weather_date = event_date group by town"""
