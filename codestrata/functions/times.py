"""Parsing and formatting for the timestamp formats used by git, the issue tracker and the extracts.

Spark's built-in formatting uses the session time zone, in which some wall-clock times do not exist. These
expressions use ``TIMESTAMP_NTZ`` values and explicit offsets instead. Offsets are in seconds *west* of UTC.
Every parser returns null unless its input is a valid time in exactly the expected format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,9})?"


def to_local_timestamp(
    instant: Column | str, seconds_west: Column | None = None
) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` with second precision at the given offset (UTC by default)."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    seconds = F.unix_seconds(instant)
    return F.timestamp_add(
        "SECOND", seconds if seconds_west is None else seconds - seconds_west, epoch
    )


def to_local_date(instant: Column | str, seconds_west: Column | None = None) -> Column:
    """Return the date of ``instant`` at the given offset (UTC by default)."""
    return to_local_timestamp(instant, seconds_west).cast("date")


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the UTC week that contains ``instant``."""
    return F.trunc(to_local_date(instant), "week")


def format_commit_time(instant: Column | str, seconds_west: Column) -> Column:
    """Format a commit timestamp in local time, like ``03/27/2021 14:30:00``."""
    iso_text = to_local_timestamp(instant, seconds_west).cast("string")
    return F.regexp_replace(iso_text, r"\A\+?(\d+)-(\d\d)-(\d\d)", "$2/$3/$1")


def format_instant(instant: Column | str) -> Column:
    """Format a timestamp in UTC, like ``2021-03-27 13:30:00+00:00``."""
    return F.concat(to_local_timestamp(instant).cast("string"), F.lit("+00:00"))


def _parse_with_layout(
    text: Column | str, pattern: str, iso_replacement: str, data_type: str
) -> Column:
    """Cast text that fully matches ``pattern``, first reordering its groups with ``iso_replacement`` if given."""
    matched = F.regexp_substr(text, F.lit(rf"\A{pattern}\z"))
    return (
        F.regexp_replace(matched, pattern, iso_replacement)
        if iso_replacement
        else matched
    ).try_cast(data_type)


def parse_commit_time(text: Column | str, seconds_west: Column) -> Column:
    """Parse a local time like ``03/27/2021 14:30:00`` at the given offset into a timestamp."""
    as_utc = _parse_with_layout(
        text, rf"(\d\d)/(\d\d)/(\d{{4}}) ({_TIME})", "$3-$1-$2 $4Z", "timestamp"
    )
    return F.timestamp_seconds(F.unix_seconds(as_utc) + seconds_west)


def parse_tag_time(text: Column | str) -> Column:
    """The instant of a git log date like ``2020-01-10 12:00:00 -0500``."""
    return _parse_with_layout(
        text, rf"({_DATE} {_TIME}) ([+-]\d\d)(\d\d)", "$1$2:$3", "timestamp"
    )


def parse_instant(text: Column | str) -> Column:
    """The instant of an ISO time with an offset, like ``2024-02-12T18:43:08+01:00``."""
    return _parse_with_layout(
        text, rf"{_DATE}[T ]{_TIME}{_FRACTION}(?:Z|[+-]\d\d:\d\d)", "", "timestamp"
    )


def parse_wall_clock(text: Column | str) -> Column:
    """Parse text like ``2021-03-27 14:30:00`` into a ``TIMESTAMP_NTZ``."""
    return _parse_with_layout(text, rf"{_DATE} {_TIME}{_FRACTION}", "", "timestamp_ntz")


def parse_extract_stamp(text: Column | str) -> Column:
    """Parse a file name timestamp like ``2022-03-07_16-27-25`` into a ``TIMESTAMP_NTZ``."""
    return _parse_with_layout(
        text, rf"(?!0000)({_DATE})_(\d\d)-(\d\d)-(\d\d)", "$1 $2:$3:$4", "timestamp_ntz"
    )


def parse_tracker_time(text: Column | str) -> Column:
    """Parse ``05/Mar/21 14:30`` or ``05/Mar/21`` into a ``TIMESTAMP_NTZ``. Years 69 to 99 map to the 1900s."""
    matched = F.regexp_substr(
        text, F.lit(r"\A\d\d?/[A-Za-z]{3}/\d\d(?: (?!24)\d\d?:\d\d)?\z")
    )
    with_1900s = F.regexp_replace(matched, r"/(69|[7-9]\d)\b", "/19$1")
    with_century = F.regexp_replace(with_1900s, r"/(\d\d)\b", "/20$1")
    return to_local_timestamp(
        F.try_to_timestamp(
            F.concat(with_century, F.lit("Z")), F.lit("d/MMM/yyyy[ H:mm]X")
        )
    )
