"""Strict parsing and lossless serialization of strings containing a single JSON object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

STRICT_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_strict_json_object(
    text: Column, schema_ddl: str, sentinel_key: str
) -> Column:
    """Parse the text as ``schema_ddl``; return null unless it is exactly one strict JSON object.

    Spark's JSON readers stop at the end of the first object and ignore trailing content. To detect
    this, the text is wrapped in an array and followed by a sentinel object containing its hash.
    The parser reaches the sentinel only if the text is a single complete value.

    ``schema_ddl`` describes a struct or map, and ``sentinel_key`` is any key it reads as a string.
    A type mismatch nulls only the affected field.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{sentinel_key}":"'), sentinel, lit('"}]')
    )

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (size(items) == 2) & (
            get(items, 1)[sentinel_key].cast("string") == sentinel
        )
        return when(is_valid, get(items, 0))

    # Bind the parsed array to a lambda variable to avoid reparsing it on every reference.
    return transform(
        array(from_json(wrapped, f"array<{schema_ddl}>", STRICT_PARSE_OPTIONS)),
        unwrap_if_valid,
    )[0]


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset; return null for other input.

    A plain cast would also accept a bare year or time, and would apply the session time zone.
    """
    utc = concat(text, lit("Z"))
    with_seconds = regexp_replace(
        utc, f"^({_DATE_HOUR_MINUTE_PATTERN})({_TIMEZONE_PATTERN}).*", "$1:00$2"
    )
    with_timezone = (
        when(text.rlike(rf"^{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"), utc)
        .when(
            text.rlike(
                rf"^{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"^{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}?\z"),
            with_seconds,
        )
    )
    return with_timezone.try_cast("timestamp")


def to_json_line(*columns: Column | str) -> Column:
    """Serialize non-null columns as single-line JSON, with microsecond UTC timestamps."""
    return to_json(struct(*columns), LOSSLESS_WRITE_OPTIONS)
