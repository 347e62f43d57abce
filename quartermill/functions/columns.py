"""Column expressions for handling text, numbers, quarters and fetch results.

All jobs must apply these rules consistently. The expressions never raise on malformed input and are
independent of the session time zone.
"""

import datetime as dt
import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# SQL trim only strips U+0020; scraped text is also padded with tabs and non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}++"
# The lookbehind anchors each attempt to the start of a whitespace run, so long interior runs take linear time.
TRAILING_SPACE = rf"(?<!\p{{IsWhite_Space}}){WHITE_SPACE}\z"
OUTER_SPACE = rf"\A{WHITE_SPACE}|{TRAILING_SPACE}"

# Spark's cast alone would also accept padding, "inf", "1.5d" and hexadecimal numbers.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Nearly all values use this format, which unlike "1e999" cannot overflow.
PLAIN_NUMBER = r"\A-?[0-9]{1,18}\.?[0-9]{0,18}\z"

# Quarter format in the history table, and fiscal quarter format in listings (the quote is U+2018).
QUARTER_PATTERN = r"\A[0-9]{4}Q[1-4]\z"
FISCAL_LABEL_PATTERN = r"\AFQ[1-4] ‘[0-9]{2}\z"

CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF. A trailing newline adds no element, and empty text yields an empty array."""
    normalised_text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    return F.regexp_extract_all(normalised_text, F.lit(r"(?!\z)([^\n]*+)\n?"), 1)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, or return null if its quoting is malformed.

    An unquoted empty field becomes null, and ``""`` becomes an empty string.
    """
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),"), 1),
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    return F.transform(fields, unquote)


def parse_number(token: Column | str) -> Column:
    """Parse a decimal number with optional comma thousands separators, or return null if invalid."""
    text = F.replace(token, F.lit(","))
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_NUMBER), number).when(
        text.rlike(DECIMAL_NUMBER), finite_or_null(number)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, treating them as missing. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def effective_time() -> Column:
    """Return a history row's effective timestamp. Landed loads have none and fall back to ``loaded_at``."""
    return F.coalesce("effective_at", "loaded_at")


def compute_effective_at(loaded_at: Column, max_effective_at: Column) -> Column:
    """Compute an ``effective_at`` that makes a new row supersede stored rows, even in a run for a past date."""
    return F.greatest(loaded_at, max_effective_at + dt.timedelta(microseconds=1))


def precedence() -> Column:
    """Return the canonical ordering of a key's history rows. The latest row wins, including its nulls."""
    return F.struct(effective_time(), "loaded_at", "load_id")


def newest(*columns: Column | str) -> Column:
    """Aggregate loads into a struct of ``columns`` from the row with the highest precedence."""
    return F.max_by(F.struct(*columns), precedence())


def latest_metric_value(metric: str, source: str) -> Column:
    """Aggregate loads to the ``metric`` value in the latest row for ``source``, even if that value is missing.

    Using one expression per source deduplicates and pivots in a single aggregation, so frequently
    reloaded tickers are partially aggregated before the shuffle.
    """
    sort_key = F.when(F.col("source") == source, precedence())
    return finite_or_null(F.max_by(metric, sort_key))


def latest_metric_values(source: str) -> Column:
    """Like ``latest_metric_value``, but return a struct of ``eps`` and ``revenue`` using a single aggregate."""
    sort_key = F.when(F.col("source") == source, precedence())
    metrics = F.struct(
        finite_or_null(F.col("eps")).alias("eps"),
        finite_or_null(F.col("revenue")).alias("revenue"),
    )
    return F.max_by(metrics, sort_key)


def quarter_index(text: Column | str) -> Column:
    """Convert a label like ``2024Q1`` to ``year * 4 + quarter - 1`` for quarter arithmetic; null if invalid."""
    year = F.substring(text, 1, 4).try_cast("int")
    quarter = F.substring(text, 6, 1).try_cast("int")
    return F.when(F.regexp_like(text, F.lit(QUARTER_PATTERN)), year * 4 + quarter - 1)


def fiscal_label_to_index(label: Column | str) -> Column:
    """Convert a label like ``FQ1 ‘24`` to a quarter index, assuming a 20xx year; null if invalid."""
    year = F.substring(label, 6, 2).try_cast("int")
    quarter = F.substring(label, 3, 1).try_cast("int")
    return F.when(
        F.regexp_like(label, F.lit(FISCAL_LABEL_PATTERN)),
        (2000 + year) * 4 + quarter - 1,
    )


def format_quarter(index: Column | str) -> Column:
    """Format a quarter index as a label like ``2024Q1``, preserving nulls."""
    return F.concat(
        F.format_string("%04dQ", F.shiftright(index, 2)),
        (F.pmod(index, 4) + 1).cast("string"),
    )


def fiscal_quarter_offset(label: Column | str, day: Column | str) -> Column:
    """Return how many quarters a company's fiscal year leads the calendar year; null for an invalid label.

    Companies report on the calendar quarter before the one containing ``day``, and ``label`` is the
    company's fiscal label for that reported quarter.
    """
    reported_quarter = F.year(day) * 4 + F.quarter(day) - 2
    return fiscal_label_to_index(label) - reported_quarter


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the bucket index of a timezone-naive timestamp, using buckets of width ``seconds``.

    ``date_trunc`` would convert through the session time zone and misorder timestamps at DST transitions.
    """
    elapsed = F.col(timestamp_col) - F.lit(dt.date.min.isoformat()).cast(
        "timestamp_ntz"
    )
    return F.floor(elapsed.cast("long") / seconds)


def is_usable_fetch(content_col: str) -> Column:
    """Check that a fetch succeeded and ``content_col`` is not null. Never returns null, even after a timeout."""
    status = F.col("http_status")
    return status.isNotNull() & (status < 400) & F.col(content_col).isNotNull()


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per key for a salted join.

    Each extra bucket shrinks a hot key's tasks but replicates the other side once more. These costs balance near
    the square root of the shuffle partition count, and adaptive execution splits any bucket that is still too large.
    """
    return math.ceil(2 * math.sqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))))
