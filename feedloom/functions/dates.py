"""Date parsing for tweets and news sites. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring,
    timestamp_seconds,
    try_make_timestamp,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
    zeroifnull,
)

from feedloom.functions.arrays import constant_lookup, let
from feedloom.functions.text import strip

MONTHS = "january february march april may june july august september october november december".split()

# Time zone abbreviations that may follow a news date, ordered from west to east.
ZONES = """
hst akst akdt pst pdt pt mst mdt mt cst cdt ct est edt et ast adt nst ndt brt art utc gmt wet west bst wat cet cest
eet eest sast msk eat gst pkt ist npt ict wib hkt sgt awst jst kst acst acdt aest aedt nzst nzdt
""".split()

_MONTH_NUMBERS = {
    alias: number
    for number, name in enumerate(MONTHS, start=1)
    for alias in (name, name[:3], f"{number:02}")
}

_TWEET_DATE_PATTERN = r"(?i)^(mon|tue|wed|thu|fri|sat|sun) [a-z]{3} \d\d \d\d:\d\d:[0-5]\d [+-]([01]\d|2[0-3])[0-5]\d \d{4}\z"

# Map each lowercase news date pattern to a replacement that reorders its capture groups
# as "year month day hour minute second am/pm". Time zones are matched but discarded.
_TIME_PATTERN = r"(\d\d?):(\d\d)(?::([0-5]\d))?"
_OFFSET_PATTERN = r"[+-](?:0\d|1[0-4]):?[0-5]\d"
_ISO_DATE_PATTERN = r"(\d{4})-(\d\d)-(\d\d)"
NEWS_DATE_FORMS = {
    rf"{_ISO_DATE_PATTERN}(?: (?=\d\d){_TIME_PATTERN})?": "$1 $2 $3 $4 $5 $6 ",
    rf"{_ISO_DATE_PATTERN}t(?=\d\d){_TIME_PATTERN}(?:z|{_OFFSET_PATTERN})?": "$1 $2 $3 $4 $5 $6 ",
    rf"([a-z]+) (\d\d?), (\d{{4}}) {_TIME_PATTERN} ([ap]m)": "$3 $1 $2 $4 $5 $6 $7",
    rf"([a-z]+) (\d\d?), (\d{{4}}),? {_TIME_PATTERN} (?:{'|'.join(ZONES)})": "$3 $1 $2 $4 $5 $6 ",
    rf"(\d\d?)(?:st|nd|rd|th) ([a-z]+) (\d{{4}}) {_TIME_PATTERN} ([ap]m)": "$3 $2 $1 $4 $5 $6 $7",
    r"(\d\d?) ([a-z]+) (\d{4})": "$3 $2 $1 0 0 0 ",
}


def _month_number(month_str: Column) -> Column:
    return constant_lookup(_MONTH_NUMBERS, "int")(lower(month_str))


def tweet_time(created_at: Column) -> Column:
    """The instant of a date like ``Sun Mar 03 15:13:20 +0000 2024``; null for anything else."""

    def parse_int(position: int, length: int = 2) -> Column:
        return substring(created_at, position, length).try_cast("int")

    year = nullif(parse_int(27, 4), lit(0))
    month = _month_number(substring(created_at, 5, 3))
    local_ts = try_make_timestamp(
        year,
        month,
        parse_int(9),
        parse_int(12),
        parse_int(15),
        parse_int(18),
        lit("UTC"),
    )
    sign = when(substring(created_at, 21, 1) == "-", -1).otherwise(1)
    offset_seconds = sign * (parse_int(22) * 3600 + parse_int(24) * 60)
    return when(
        created_at.rlike(_TWEET_DATE_PATTERN),
        timestamp_seconds(unix_seconds(local_ts) - offset_seconds),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def normalize_date(written: Column) -> Column:
    """Normalize a news date string to ``yyyy-MM-dd HH:mm:ss`` in the site's local time.

    Nulls are preserved. Invalid dates and unrecognized formats return an empty string.
    """

    def parse_fields(text: Column) -> Column:
        candidates = [
            when(
                text.rlike(rf"^{pattern}\z"),
                regexp_replace(text, rf"^{pattern}\z", replacement),
            )
            for pattern, replacement in NEWS_DATE_FORMS.items()
        ]
        return split(coalesce(*candidates), " ")

    def format_timestamp(fields: Column) -> Column:
        year, day, hour, minute, second = (
            zeroifnull(fields[index].try_cast("int")) for index in (0, 2, 3, 4, 5)
        )
        pm_offset = when(fields[6] == "pm", 12).otherwise(0)
        hour_of_day = when(fields[6] == "", hour).when(
            hour.between(1, 12), hour % 12 + pm_offset
        )
        local_ts = try_make_timestamp_ntz(
            year, _month_number(fields[1]), day, hour_of_day, minute, second
        )
        return when(year > 0, local_ts.cast("string"))

    normalized = let(let(lower(strip(written)), parse_fields), format_timestamp)
    return when(written.isNotNull(), coalesce(normalized, lit("")))
