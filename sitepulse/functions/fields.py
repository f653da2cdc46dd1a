"""Column expressions that take the raw log formats apart.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.constants import AGENT_TOKEN_PATTERN

# An optionally signed decimal integer, as a JVM integer parser accepts it.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# An address as nearly all logs write it. Its parts can be cut out without splitting, and their value cannot overflow.
PLAIN_IP = r"^[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"

# A token's name is a whole run of letters; a search that starts inside one would only fail again.
WHOLE_WORD = "(?<![A-Za-z])"

# A line with trailing delimiters ends in one, or in a line end behind it.
_LINE_ENDS = ["|", "\n", "\r", "\u0085", "\u2028", "\u2029"]

_EPOCH_NTZ = "1970-01-01 00:00:00"


def split_fields(line: Column) -> Column:
    """Split a line at '|' and drop trailing empty fields.

    Trailing delimiters are removed before splitting, so ``a|b||`` has two
    fields while an empty field inside the line is kept.
    """
    trimmed = F.when(F.right(line, F.lit(1)).isin(_LINE_ENDS), F.regexp_replace(line, r"\|+$", "")).otherwise(line)
    return F.split(trimmed, r"\|", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; NULL when the line is shorter."""
    return F.get(fields, index)


def file_day(file_name: Column) -> Column:
    """The yyyy-MM-dd date at the end of a log file name, as yyyyMMdd."""
    # Every line has a file name, so only its end is looked at; a line end may stand behind it.
    end = F.right(file_name, F.lit(16))
    date = F.regexp_extract(end, r"(\d{4}-\d{2}-\d{2})\.log$", 1)
    return F.nullif(F.translate(date, "-", ""), F.lit(""))


def file_kind(file_name: Column) -> Column:
    """The log kind named in a file name, such as ``login``."""
    kind = F.regexp_extract(file_name, r"\.([^.]+)\.\d{4}-\d{2}-\d{2}\.log$", 1)
    return F.nullif(kind, F.lit(""))


def timestamp_token(first_field: Column) -> Column:
    """The last space-separated token of the first field (the epoch time)."""
    return F.substring_index(F.rtrim(first_field), " ", -1)


def agent_tokens(agent: Column) -> Column:
    """All versioned tokens of a user agent, left to right."""
    return F.regexp_extract_all(F.coalesce(agent, F.lit("")), F.lit(WHOLE_WORD + AGENT_TOKEN_PATTERN), 0)


def browser_type(tokens: Column) -> Column:
    return F.substring_index(F.get(tokens, 2), "/", 1)


def browser_version(tokens: Column) -> Column:
    return F.substring_index(F.get(tokens, 2), "/", -1)


def is_integer(text: Column, type_name: str = "bigint") -> Column:
    """True when the text is an integer that fits the given type."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast(type_name).isNotNull(), F.lit(False))


def as_integer(text: Column, type_name: str = "bigint") -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def ip_parts(ip: Column) -> Column:
    """The dot-separated parts of an IPv4 text; one trailing '.' is ignored."""
    return F.split(F.regexp_replace(ip, r"\.$", ""), r"\.", -1)


def ip_is_valid(ip: Column) -> Column:
    """Four integer parts (each non-empty)."""
    parts = ip_parts(ip)
    valid = F.coalesce((F.size(parts) == 4) & F.forall(parts, lambda part: is_integer(part)), F.lit(False))
    return F.when(ip.rlike(PLAIN_IP), F.lit(True)).otherwise(valid)


def ip_value(ip: Column) -> Column:
    """Base-256 value of the four parts; parts are not range-checked."""
    parts = ip_parts(ip)
    p = [as_integer(F.get(parts, i)) for i in range(4)]
    total = F.try_add(
        F.try_add(F.try_multiply(p[0], F.lit(16777216)), F.try_multiply(p[1], F.lit(65536))),
        F.try_add(F.try_multiply(p[2], F.lit(256)), p[3]),
    )
    plain = F.lit(0).cast("bigint")
    for i in range(1, 5):
        plain = plain * 256 + F.substring_index(F.substring_index(ip, ".", i), ".", -1).try_cast("bigint")
    return F.when(ip.rlike(PLAIN_IP), plain).when(F.size(parts) == 4, total)


def second_piece(text: Column, sep: str = "=") -> Column:
    """Second piece of ``key<sep>value``; the key itself is ignored."""
    return F.get(F.split(text, sep, -1), 1)


def without_last_two(text: Column) -> Column:
    """The text without its last two characters (a unit such as ``ms``)."""
    return F.left(text, F.greatest(F.length(text) - 2, F.lit(0)))


def seconds_from_epoch_text(ts: Column) -> Column:
    """The first ten characters of an epoch-millisecond text as seconds."""
    return as_integer(F.substring(ts, 1, 10), "bigint")


def display_time(ts: Column, fmt: str) -> Column:
    """Format the epoch seconds at the start of ``ts`` in UTC.

    The arithmetic is done on a zone-less timestamp, so the result does not
    depend on the session time zone. NULL when the text is not an integer.
    """
    seconds = seconds_from_epoch_text(ts)
    wall = F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def epoch_millis(ts: Column) -> Column:
    """The whole timestamp text as epoch milliseconds, NULL if not an integer."""
    return as_integer(ts, "bigint")


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    days = F.floor(ms / F.lit(86400000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour_of_millis(ms: Column) -> Column:
    return F.floor(F.pmod(ms, F.lit(86400000)) / F.lit(3600000)).cast("int")


def day_to_date(day: Column) -> Column:
    """A yyyyMMdd text as a date."""
    return F.to_date(day, "yyyyMMdd")


def date_to_day(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd")


def month_of_day(day: Column) -> Column:
    """A yyyyMMdd day's month as yyyyMM."""
    return F.substring(day, 1, 6)


def page_name(params: Column) -> Column:
    """Page name of deletion parameters: the value of the second ``k=v`` piece.

    Both splits keep empty pieces, so ``id=1,name=`` gives ``''`` and
    ``id=1,name=a=b`` gives ``a``; a missing piece gives NULL.
    """
    return F.get(F.split(F.get(F.split(params, ",", -1), 1), "=", -1), 1)


def nulls_last(col: Column) -> list[Column]:
    """Sort key pieces that order NULLs after every value inside a struct."""
    return [col.isNull(), col]


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing but white space around it."""
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & single, F.lit(False))
