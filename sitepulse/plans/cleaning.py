"""Validation and parsing of the three raw logs into the cleaned tables.

Every line gets a reject reason naming the first rule it fails, or NULL when
it is accepted; ingestion keeps the accepted lines, so accepted plus rejected
always equals the input. A malformed number rejects its own line instead of
failing the whole load. Lines keep their repeats, and a line belongs to the
day named in its file.

Rules shared by all kinds (the "common checks"): after dropping trailing
empty fields the line has the kind's field count; the last space-separated
token of field 0 (the epoch timestamp) has 13 characters; the user agent in
field 1 has at least three versioned tokens, and the third one gives the
browser type and version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.constants import FIELD_COUNTS, LOGIN_KIND, ACTION_KIND, TIMEOUT_KIND, TIMESTAMP_LENGTH, UNKNOWN_CITY
from sitepulse.functions import fields as fx
from sitepulse.operators.filters import keep_computed, unwrap_accepted
from sitepulse.operators.range_lookup import range_lookup

# Columns of the cleaned tables, in stored order (the partition column last).
LOGIN_COLUMNS = [
    "timestamp", "process_timestamp", "browser_type", "browser_version", "ip", "city", "user_name",
    "site_id", "channel", "site_domain", "site_create_name", "login_method", "page_num", "backup_num",
    "theme", "load_time", "day",
]
ACTION_COLUMNS = [
    "timestamp", "process_timestamp", "browser_type", "browser_version", "ip", "user_name", "site_id",
    "channel", "site_domain", "site_create_name", "method_name", "method_params", "method_time", "day",
]
ERROR_COLUMNS = [
    "timestamp", "process_timestamp", "browser_type", "browser_version", "ip", "user_name", "site_id",
    "channel", "site_domain", "site_create_name", "page_link", "error_info", "day",
]
VALIDATION_COLUMNS = ["file_name", "line", "day", "accepted", "reason"]

_COMMON_NAMES = ["ip", "user_name", "site_id", "channel", "site_domain", "site_create_name"]


def processing_time(value: str | None = None) -> Column:
    """The processing time stamped on cleaned rows, as epoch-millisecond text.

    Pass a fixed value to make a run reproducible; otherwise the query's
    start time is used (one value for the whole query).
    """
    if value is not None:
        return F.lit(str(value))
    return F.unix_millis(F.current_timestamp()).cast("string")


def _split(lines: DataFrame, kind: str) -> DataFrame:
    """Split once; later expressions read the ``_f`` array, the ``_ts`` token and the kind's numbers."""
    return lines.select(
        "file_name",
        "line",
        fx.file_day(F.col("file_name")).alias("day"),
        fx.split_fields(F.col("line")).alias("_f"),
    ).select(
        "*",
        fx.timestamp_token(F.get(F.col("_f"), 0)).alias("_ts"),
        fx.agent_tokens(F.get(F.col("_f"), 1)).alias("_tokens"),
        *[number.alias(name) for name, number in _NUMBERS[kind]().items()],
    )


def _f(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _common_reason(kind: str) -> Column:
    return (
        F.when(F.size("_f") != FIELD_COUNTS[kind], F.lit("field count"))
        .when(F.length("_ts") != TIMESTAMP_LENGTH, F.lit("timestamp length"))
        .when(F.size("_tokens") < 3, F.lit("user agent without three versioned tokens"))
    )


def _common_columns(process_time: Column) -> list[Column]:
    return [
        F.col("_ts").alias("timestamp"),
        process_time.alias("process_timestamp"),
        fx.browser_type(F.col("_tokens")).alias("browser_type"),
        fx.browser_version(F.col("_tokens")).alias("browser_version"),
    ] + [_f(i).alias(name) for i, name in zip((2, 3, 4, 5, 6, 7), _COMMON_NAMES)]


def _login_numbers() -> dict[str, Column]:
    """Numbers that both the checks and the columns need; NULL where the text is not one."""
    duration = _f(12)
    return {
        "_pages": fx.as_integer(fx.second_piece(_f(9)), "int"),
        "_backups": fx.as_integer(fx.second_piece(_f(10)), "int"),
        "_load_time": F.when(F.length(duration) > 3, fx.as_integer(fx.without_last_two(duration))).otherwise(F.lit(0).cast("bigint")),
    }


def _login_reason() -> Column:
    theme, duration = _f(11), _f(12)
    return (
        _common_reason(LOGIN_KIND)
        .when(~fx.ip_is_valid(_f(2)), F.lit("ip is not four integer parts"))
        .when(_f(4) == "null", F.lit("site_id is the text null"))
        .when(_f(6) == "null", F.lit("site_domain is the text null"))
        .when(F.col("_pages").isNull(), F.lit("page count is not an integer"))
        .when(F.col("_backups").isNull(), F.lit("backup count is not an integer"))
        .when(theme.rlike("^=+$"), F.lit("theme field has no value"))
        .when(F.length(duration) < 2, F.lit("load time too short"))
        .when(F.col("_load_time").isNull(), F.lit("load time is not an integer"))
    )


def _login_fields() -> list[Column]:
    return [
        _f(8).alias("login_method"),
        F.col("_pages").alias("page_num"),
        F.col("_backups").alias("backup_num"),
        F.coalesce(fx.second_piece(_f(11)), F.lit("")).alias("theme"),
        F.col("_load_time").alias("load_time"),
    ]


def _action_numbers() -> dict[str, Column]:
    return {"_method_time": fx.as_integer(fx.without_last_two(_f(10)))}


def _action_reason() -> Column:
    return (
        _common_reason(ACTION_KIND)
        .when(F.length(_f(8)) < 3, F.lit("method name shorter than 3 characters"))
        .when(F.col("_method_time").isNull() | (F.length(_f(10)) < 2), F.lit("method time is not an integer"))
    )


def _action_fields() -> list[Column]:
    return [
        _f(8).alias("method_name"),
        _f(9).alias("method_params"),
        F.col("_method_time").alias("method_time"),
    ]


def _timeout_reason() -> Column:
    return _common_reason(TIMEOUT_KIND).when(_f(6) == "null", F.lit("site_domain is the text null"))


def _timeout_fields() -> list[Column]:
    return [_f(8).alias("page_link"), _f(9).alias("error_info")]


_NUMBERS = {LOGIN_KIND: _login_numbers, ACTION_KIND: _action_numbers, TIMEOUT_KIND: dict}
_RULES = {
    LOGIN_KIND: (_login_reason, _login_fields),
    ACTION_KIND: (_action_reason, _action_fields),
    TIMEOUT_KIND: (_timeout_reason, _timeout_fields),
}


def _parse(lines: DataFrame, kind: str, process_time: Column | None) -> DataFrame:
    reason, fields = _RULES[kind]
    process_time = processing_time() if process_time is None else process_time
    return _split(lines, kind).select("file_name", "line", "day", reason().alias("reason"), *_common_columns(process_time), *fields())


def accepted_lines(lines: DataFrame, kind: str, process_time: Column | None = None) -> DataFrame:
    """Parsed fields and day of the accepted lines of one log.

    Only the split pieces pass through the accept filter. The day stays beside
    them and the columns are computed afterwards, so filters on the day reach
    the scan's side of the plan and columns that nobody reads are never computed.
    """
    reason, fields = _RULES[kind]
    process_time = processing_time() if process_time is None else process_time
    marked = _split(lines, kind).select("day", "_f", "_ts", "_tokens", *_NUMBERS[kind](), reason().alias("reason"))
    return unwrap_accepted(marked, ["day"]).select("day", *_common_columns(process_time), *fields())


def parse_login_lines(lines: DataFrame, process_time: Column | None = None) -> DataFrame:
    """Login lines with their reject reason and parsed fields (city not yet set)."""
    return _parse(lines, LOGIN_KIND, process_time)


def parse_action_lines(lines: DataFrame, process_time: Column | None = None) -> DataFrame:
    """Editor action lines with their reject reason and parsed fields."""
    return _parse(lines, ACTION_KIND, process_time)


def parse_timeout_lines(lines: DataFrame, process_time: Column | None = None) -> DataFrame:
    """Page-timeout lines with their reject reason and parsed fields."""
    return _parse(lines, TIMEOUT_KIND, process_time)


def validation(parsed: DataFrame) -> DataFrame:
    """``(file_name, line, day, accepted, reason)`` for every parsed line."""
    return parsed.select("file_name", "line", "day", F.col("reason").isNull().alias("accepted"), "reason")


def validate_login_lines(lines: DataFrame) -> DataFrame:
    return validation(parse_login_lines(lines))


def validate_action_lines(lines: DataFrame) -> DataFrame:
    return validation(parse_action_lines(lines))


def validate_timeout_lines(lines: DataFrame) -> DataFrame:
    return validation(parse_timeout_lines(lines))


def geolocate(logins: DataFrame, ranges: DataFrame, validate: bool = True) -> DataFrame:
    """Add ``city`` from the range containing the login's IP, or the unknown city."""
    flag = "bad" if "bad" in ranges.columns else None
    located = range_lookup(logins, fx.ip_value(F.col("ip")), ranges, ["city"], validate=validate, malformed_flag=flag)
    return located.withColumn("city", F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)))


def ingest_logins(lines: DataFrame, ranges: DataFrame, process_time: Column | None = None) -> DataFrame:
    """Cleaned logins: accepted lines, parsed and located, in stored column order."""
    return geolocate(accepted_lines(lines, LOGIN_KIND, process_time), ranges).select(*LOGIN_COLUMNS)


def ingest_actions(lines: DataFrame, process_time: Column | None = None) -> DataFrame:
    return accepted_lines(lines, ACTION_KIND, process_time).select(*ACTION_COLUMNS)


def ingest_timeouts(lines: DataFrame, process_time: Column | None = None) -> DataFrame:
    return accepted_lines(lines, TIMEOUT_KIND, process_time).select(*ERROR_COLUMNS)


def rejected_lines(parsed: DataFrame, kind: str) -> DataFrame:
    """Side output of rejected lines with their reason, for inspection."""
    # Only these columns pass the filter, so no line is parsed further than its reason needs.
    rejected = keep_computed(parsed.select("file_name", "line", "reason"), lambda row: row["reason"].isNotNull())
    return rejected.select(F.lit(kind).alias("kind"), fx.file_day(F.col("file_name")).alias("day"), "file_name", "line", "reason")
