"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM. They behave the same with ANSI mode on or off: bad input becomes NULL through
the ``try_`` forms instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# One integer part of a clock time, surrounding white space allowed.
INT_PART_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round by scaling, rounding half to even and unscaling, the way array rounding does it.

    ``F.round`` rounds half up on the decimal form and ``F.bround`` on the shortest decimal
    representation; both disagree with scale-then-rint on values such as 1.015 (which is
    101.49999999999999 after scaling). Adding 0.0 clears negative zero.
    """
    scale = float(10**places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b with floating-point rules: x / 0 is signed infinity, 0 / 0 and NULLs are NULL."""
    a, b = col(a), col(b)
    return (
        F.when((b == 0) & (a > 0), F.lit(INF))
        .when((b == 0) & (a < 0), F.lit(-INF))
        .otherwise(F.try_divide(a, b))
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that comparisons and aggregates skip it (Spark orders NaN above all)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def number_from_text(c: str | Column) -> Column:
    """Text that reads as a finite decimal number, else NULL. Java suffixes like ``1d`` fail.

    The pattern admits surrounding white space, which the cast itself trims.
    """
    c = col(c)
    v = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) != F.lit(INF), v)


def is_true(c: str | Column) -> Column:
    """A feature flag is true only for text that reads as a number equal to 1; never NULL.

    The usual spellings are compared as text; only others are parsed.
    """
    c = col(c)
    parsed = F.coalesce(F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double") == F.lit(1.0)), F.lit(False))
    return F.when(c.isin("1.0", "1"), F.lit(True)).when(c.isin("0.0", "0"), F.lit(False)).otherwise(parsed)


def _plain_ranks(text: Column) -> tuple[Column, Column, Column]:
    """Whether a text is just 'rank/total' without leading zeros, and both numbers. Most are, and need no pattern search."""
    rank, total = (F.substring_index(text, "/", i).try_cast("int") for i in (1, -1))
    plain = (F.concat(rank.cast("string"), F.lit("/"), total.cast("string")) == text) & (rank >= 0) & (total >= 0)
    return plain, rank, total


def srp_rank(c: str | Column) -> Column:
    """The first run of digits directly followed by '/', anywhere in the text."""
    plain, rank, _ = _plain_ranks(col(c))
    return F.when(plain, rank).otherwise(F.regexp_extract(col(c), r"([0-9]+)/", 1).try_cast("int"))


def rank_and_total(c: str | Column) -> tuple[Column, Column]:
    """Both numbers of the first 'digits/digits'; both NULL when either does not parse."""
    text = col(c)
    rank = F.regexp_extract(text, r"([0-9]+)/([0-9]+)", 1).try_cast("int")
    total = F.regexp_extract(text, r"([0-9]+)/([0-9]+)", 2).try_cast("int")
    ok = rank.isNotNull() & total.isNotNull()
    plain, plain_rank, plain_total = _plain_ranks(text)
    return F.when(plain, plain_rank).when(ok, rank), F.when(plain, plain_total).when(ok, total)


def departure_minutes(c: str | Column, strict: bool = False) -> Column:
    """Minutes after midnight: hour * 60 + minute of the first two ':'-parts of the trimmed text.

    Seconds are ignored and no range is checked ('24:10' is 1450). With ``strict`` the text must
    have exactly two parts, so 'HH:MM:SS' fails. The pattern admits white space around each part,
    which the integer cast trims.
    """
    parts = F.split(F.trim(col(c)), ":")
    return departure_minutes_from_parts(parts, strict)


def departure_minutes_from_parts(parts: Column, strict: bool = False) -> Column:
    hour, minute = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    ok = hour.rlike(INT_PART_PATTERN) & minute.rlike(INT_PART_PATTERN)
    if strict:
        ok = ok & (F.size(parts) == 2)
    total = F.try_add(F.try_multiply(hour.try_cast("long"), F.lit(60)), minute.try_cast("long"))
    return F.when(ok, total.try_cast("int"))


def type_category(seater: Column, sleeper: Column) -> Column:
    return (
        F.when(seater & sleeper, F.lit("Mixed"))
        .when(sleeper, F.lit("Sleeper"))
        .when(seater, F.lit("Seater"))
        .otherwise(F.lit("Unknown"))
    )


def product_key(ac: Column, category: Column) -> Column:
    return F.concat(F.when(ac, F.lit("AC")).otherwise(F.lit("NonAC")), F.lit("_"), category)


def time_key(c: str | Column) -> Column:
    """The 'HH:MM' join key of a departure time: its first five characters."""
    return F.substring(col(c), 1, 5)


def load_factor(total: str | Column, available: str | Column) -> Column:
    """(total - available) / total, unclamped."""
    return safe_div(col(total) - col(available), col(total))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def display_date(d: str | Column) -> Column:
    """'25 Mar 2026': two-digit day, English three-letter month, four-digit year."""
    return F.date_format(col(d), "dd MMM yyyy")


def format_fixed(c: str | Column, places: int) -> Column:
    """Fixed-point text of the exact binary value, ties to even (516.5 prints as 516).

    Infinities and NaN print as 'inf', '-inf' and 'nan'.
    """
    c = col(c)
    pattern = "0" if places == 0 else "0." + "0" * places
    text = F.call_function("format_number", c, F.lit(pattern))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(INF), F.lit("inf"))
        .when(c == F.lit(-INF), F.lit("-inf"))
        .otherwise(text)
    )


def round_exact(c: str | Column, places: int) -> Column:
    """Round the exact binary value to ``places`` decimals, ties to even; infinities pass through."""
    c = col(c)
    return F.when(is_finite(c), format_fixed(c, places).cast("double")).otherwise(c)


def match_form(c: str | Column) -> Column:
    """A name's match form: white-space runs made one space, trimmed, lower-cased (accents kept)."""
    return F.lower(F.trim(F.regexp_replace(col(c), r"(?U)\s+", " ")))


def side(operator: str | Column, focal: str) -> Column:
    """'focal' for the focal operator's exact name, 'competitor' otherwise (NULL included)."""
    return F.when(col(operator) == F.lit(focal), F.lit("focal")).otherwise(F.lit("competitor"))


def text_or_none(c: str | Column) -> Column:
    """Text of a value, or 'None' when it is NULL, as the brief prints missing fields."""
    return F.coalesce(col(c).cast("string"), F.lit("None"))


# Spreadsheet day serials count days from this date (serial 46106 is 2026-03-25).
SPREADSHEET_EPOCH = "1899-12-30"
# The largest serial that is still a valid date (9999-12-31).
MAX_DAY_SERIAL = 2_958_465


def route_from_text(c: str | Column) -> Column:
    """A route key from feed text: trimmed, an integer or an integer followed by '.0'."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0)?$"), F.regexp_replace(t, r"\.0$", "").try_cast("long"))


def date_from_text(c: str | Column) -> Column:
    """A departure date from feed text.

    'YYYY-MM-DD', optionally followed by ' 00:00:00', gives that date when it exists in the
    calendar; a plain whole number n gives 1899-12-30 plus n days; anything else is NULL.
    """
    t = col(c)
    iso = F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )
    serial = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
    serial_date = F.when(
        serial <= F.lit(MAX_DAY_SERIAL),
        F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), serial.cast("int")),
    )
    return F.coalesce(iso, serial_date)


def utc_timestamp_from_text(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as a UTC instant, whatever the session time zone."""
    t = col(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def feed_number(c: str | Column) -> Column:
    """A feed number: trimmed, thousands commas removed, a finite decimal; else NULL."""
    return number_from_text(F.replace(F.trim(col(c)), F.lit(","), F.lit("")))
