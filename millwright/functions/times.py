"""Device timestamp and date parsing, and UTC time arithmetic.

All expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from millwright.functions.sql import full_match, literal

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The formats that gateways normally send.
DEFAULT_DATE_FORMAT = "dd/MM/yyyy"
DEFAULT_TIME_FORMAT = "dd/MM/yyyy HH:mm"

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DAY_FIRST_DATE = rf"\d\d/\d\d/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_MINUTES = rf"{_ISO_DATE}[ T]\d\d:\d\d"
_ISO_SECONDS = rf"{_ISO_MINUTES}:\d\d(?:\.\d{{1,6}})?"

# Accepted timestamp formats, most common first. Spark's cast is far more lenient: it parses "2025"
# as January 1 and "11:59" as a time today, so input must match one of these before it is cast.
TIME_FORMS = {
    "day_first": rf"{_DAY_FIRST_DATE} \d\d:\d\d",
    "iso_seconds": _ISO_SECONDS,
    "iso_minutes": _ISO_MINUTES,
    "iso_zoned": rf"{_ISO_SECONDS}(?:Z|[+-]\d\d:\d\d)",
    "iso_date": _ISO_DATE,
}
ALL_TIME_FORMS = tuple(TIME_FORMS)


def _day_first_to_iso(text: str) -> str:
    return f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"


def _utc_fast_path_branches(text: str) -> dict[str, str]:
    """Return CASE branches, keyed by format, that parse whole-second UTC timestamps arithmetically.

    This covers most timestamps and is faster than a cast that resolves a time zone for each row.
    """

    def build_branch(length: int, pattern: str, date_expr: str) -> str:
        seconds_per_unit = {
            pos: unit for pos, unit in ((12, 3600), (15, 60), (18, 1)) if pos < length
        }
        time_terms = (
            f"try_cast(substr({text}, {pos}, 2) AS int) * {unit}"
            for pos, unit in seconds_per_unit.items()
        )
        epoch_seconds = " + ".join(
            (f"unix_date(try_cast({date_expr} AS date)) * 86400L", *time_terms)
        )
        matches_format = (
            f"octet_length({text}) = {length} AND {full_match(text, pattern)}"
        )
        return f"WHEN {matches_format} THEN timestamp_seconds({epoch_seconds})"

    return {
        "day_first": build_branch(
            16, f"{_DAY_FIRST_DATE} {_HOUR_MINUTE}", _day_first_to_iso(text)
        ),
        "iso_seconds": build_branch(
            19, rf"{_ISO_DATE}[ T]{_HOUR_MINUTE}:[0-5]\d", text
        ),
        "iso_minutes": build_branch(16, f"{_ISO_DATE}[ T]{_HOUR_MINUTE}", text),
    }


def parse_time(
    text: str,
    time_zone: str = "UTC",
    usual_format: str = DEFAULT_TIME_FORMAT,
    formats: Sequence[str] = ALL_TIME_FORMS,
) -> str:
    """Parse `text` as a timestamp; null if invalid. `time_zone` applies to input without an offset.

    A non-default `usual_format` replaces the day-first format.
    """
    zone_suffix = "Z" if time_zone == "UTC" else f" {time_zone}"
    concat_args = {
        "day_first": f"{_day_first_to_iso(text)}, substr({text}, 11), {literal(':00' + zone_suffix)}",
        "iso_seconds": f"{text}, {literal(zone_suffix)}",
        "iso_minutes": f"{text}, {literal(':00' + zone_suffix)}",
        "iso_zoned": text,
        "iso_date": f"{text}, {literal(' 00:00:00' + zone_suffix)}",
    }
    is_default_format = usual_format == DEFAULT_TIME_FORMAT
    formats = [fmt for fmt in formats if is_default_format or fmt != "day_first"]
    branches = " ".join(
        f"WHEN {full_match(text, TIME_FORMS[fmt])} THEN concat({concat_args[fmt]})"
        for fmt in formats
    )
    parse_expr = f"try_cast(CASE {branches} END AS timestamp)"
    fast_paths = " ".join(
        sql for fmt, sql in _utc_fast_path_branches(text).items() if fmt in formats
    )
    if time_zone == "UTC" and fast_paths:
        parse_expr = f"CASE {fast_paths} ELSE {parse_expr} END"
    if is_default_format:
        return parse_expr
    zoned_text = f"concat({text}, {literal(' ' + time_zone)})"
    return f"coalesce(try_to_timestamp({zoned_text}, {literal(usual_format + ' VV')}), {parse_expr})"


def detect_time_form(text: str, parsed_ts: str) -> str:
    """Return the name of the timestamp format that `text` matches, or 'missing' or 'unparsed'."""
    branches = " ".join(
        f"WHEN {full_match(text, pattern)} THEN '{fmt}'"
        for fmt, pattern in TIME_FORMS.items()
    )
    return f"CASE WHEN {text} IS NULL THEN 'missing' WHEN {parsed_ts} IS NULL THEN 'unparsed' {branches} END"


def parse_date(text: str, usual_format: str = DEFAULT_DATE_FORMAT) -> str:
    """Parse a date in `usual_format` or ISO format (ignoring a trailing time); null otherwise."""
    is_iso = full_match(text, rf"(?s){_ISO_DATE}(?:[ T].*)?")
    if usual_format == DEFAULT_DATE_FORMAT:
        is_day_first = full_match(text, _DAY_FIRST_DATE)
        parse_expr = (
            f"IF({is_day_first}, try_cast({_day_first_to_iso(text)} AS date), NULL)"
        )
    else:
        parse_expr = f"try_to_date({text}, {literal(usual_format)})"
    return f"IF({is_iso}, try_cast(substr({text}, 1, 10) AS date), {parse_expr})"


def parse_folder_date(text: str) -> str:
    """Parse a `yyyyMMdd` landing directory name as a date; null if invalid."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    matches_format = full_match(text, rf"{_YEAR}\d{{4}}")
    return f"IF({matches_format}, try_cast({iso_date} AS date), NULL)"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: str, bucket_size: timedelta) -> str:
    """Round `timestamp` down to the start of its bucket, with buckets aligned to UTC midnight."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(bucket_size)}))"


def shift_time(timestamp: str, duration: timedelta) -> str:
    """Add a fixed `duration` to `timestamp`, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def day_start(day: str) -> str:
    """Return the timestamp of UTC midnight at the start of `day`."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def utc_days_between(start: str, end: str) -> str:
    """Build an array of the UTC dates from timestamp `start` to `end`, inclusive."""
    start_day, end_day = (
        f"unix_date({utc_day(timestamp)})" for timestamp in (start, end)
    )
    return (
        f"transform(sequence({start_day}, {end_day}), day -> date_from_unix_date(day))"
    )


def micros_between(start: str, end: str) -> str:
    """Return the exact elapsed microseconds; negative if `end` is before `start`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed(start: str, end: str, unit: timedelta = MINUTE) -> str:
    """Return the elapsed time in multiples of `unit`, including the fractional part."""
    return f"({micros_between(start, end)} / {to_micros(unit)})"
