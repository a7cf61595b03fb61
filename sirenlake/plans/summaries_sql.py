"""DuckDB SQL equivalents of the summary queries that return exact results."""

from sirenlake.plans.common_sql import IN_SERVICE_AREA

CALL_HOTSPOTS = f"""
    select floor(10000 * lat)::bigint as spot_y, floor(10000 * lon)::bigint as spot_x,
        count(*) as incidents, (sum(count(*)) over ())::bigint as all_incidents
    from incident_records where {IN_SERVICE_AREA}
    group by spot_y, spot_x qualify 500 * count(*) >= all_incidents"""
