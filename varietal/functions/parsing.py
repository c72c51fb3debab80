"""Strict string parsers that return null for malformed input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

_SECONDS_PER_DAY = 86_400
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# ISO 8601 extended or basic format: date, hour, minute, second, fraction and UTC offset.
_TIMESTAMP_PATTERN = (
    r"([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]([0-9]{2}):?([0-9]{2})"
    r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(?:Z|([+-][0-9]{2}(?::?[0-9]{2})?))?"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the regex, otherwise null."""
    return when(matches(text, pattern), text)


def is_non_empty(text: Column) -> Column:
    """Return whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def epoch_day(seconds: Column) -> Column:
    """Parse epoch seconds (1 to 10 digits) as a UTC date, regardless of the session time zone."""
    epoch_seconds = null_unless_matches(seconds, "[0-9]{1,10}").try_cast("bigint")
    return date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def number(text: Column) -> Column:
    """Parse a double with optional sign, fraction and exponent; 'NaN' and '2,000' become null."""
    return null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer of the given type, such as '12' or '12.0'; '12.5' and overflows are null."""
    decimal_value = null_unless_matches(text, _NUMBER_PATTERN).try_cast(
        "decimal(38,18)"
    )
    return when(decimal_value == floor(decimal_value), decimal_value).try_cast(
        data_type
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    normalized = regexp_replace(
        null_unless_matches(text, _TIMESTAMP_PATTERN),
        _TIMESTAMP_PATTERN,
        "$1-$2-$3T$4:$5:$6.$7 UTC$8",
    )
    return replace(normalized, lit(":."), lit(":00.")).try_cast("timestamp_ltz")


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse exactly one complete JSON value of the given type, or return null.

    ``from_json`` ignores anything after the first value. Wrapping the input in an envelope exposes
    trailing content as a syntax error, a second value, or a prematurely closed envelope.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"ended":true}'))
    schema = f"values array<{data_type}>, ended boolean, damage string"

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed["damage"].isNull() & parsed["ended"] & (size(parsed["values"]) == 1)
        )
        return when(is_valid, parsed["values"][0])

    # Bind the envelope to a lambda variable so it is parsed once, however often it is referenced.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_single_value
    )[0]
