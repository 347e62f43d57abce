"""Validate metric table text and parse it into long-format numeric rows.

In the example below, as in every table, the second and last lines are not data rows::

    EPS FQ3 '23 FQ4 '23
    You - -
    Wall St. 1.10 1.25
    High 1.30 -
    YoY Growth 5% 6%

Except for ``get_latest_cell_candidates``, all functions operate row by row on the ``table_text`` column and need no
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import parse_number

# Maps history column names to the metric names used in table headers.
METRIC_HEADERS = {"eps": "EPS", "revenue": "Revenue"}

# Match a fiscal quarter label, and a header containing only such labels from its first " F" onward.
_QUARTER_LABEL_PATTERN = r" F(Q[1-4] '[0-9]{2})"
_HEADER_PATTERN = rf"(?s)\A(?:(?! F).)*+(?:{_QUARTER_LABEL_PATTERN})++\z"
# Captures the data lines, between the second line and the last.
_BODY_PATTERN = r"(?s)\A[^\n]*+\n[^\n]*+\n(.*)\n."
# Matches the newline before a source line. Mean, High and Low are detail lines of the preceding source.
_NEXT_SOURCE_PATTERN = r"\n(?!(?:Mean|High|Low)(?:[ \n]|\z))"
# Matches a line's label (group 1) and its values.
_VALUES_PATTERN = r"(\n(?:Wall St\.|[^ \n])*+ )[^\n]*+"


def _normalised_table_text() -> Column:
    """Convert CRLF to LF and replace the space in ``Wall St.``, the only one that is not a cell delimiter."""
    text = F.replace("table_text", F.lit("Wall St."), F.lit("Wall_St."))
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def validate_table() -> Column:
    """Return ``ok`` or the first validation failure for a page's table.

    ``bad_header``: quarter labels are missing or malformed. ``no_rows``: there are no data lines.
    ``too_wide``: a line has more cells than the header. ``too_narrow``: all lines have fewer.
    """
    text = _normalised_table_text()
    header = F.substring_index(text, "\n", 1)
    n_quarters = F.regexp_count(header, F.lit(_QUARTER_LABEL_PATTERN))
    # The number of values in a line equals its number of spaces.
    widths = F.transform(
        F.split(F.regexp_extract(text, _BODY_PATTERN, 1), "\n"),
        lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))),
    )
    return (
        F.when(~header.rlike(_HEADER_PATTERN), "bad_header")
        .when(F.array_max(widths) == n_quarters, "ok")
        .when(~text.rlike(_BODY_PATTERN), "no_rows")
        .when(F.array_max(widths) > n_quarters, "too_wide")
        .otherwise("too_narrow")
    )


def explode_table_lines(pages: DataFrame) -> DataFrame:
    """Explode validated ``pages`` into one row per data line, dropping ``table_text``.

    Adds the header's ``metric`` and ``quarters``, and the line's ``line_no``, ``tokens`` and ``source``.
    Detail lines are prefixed with their source's initial: ``High`` below ``Wall_St.`` becomes ``W_high``.
    """
    header = F.substring_index("text", "\n", 1)
    quarters = F.transform(
        F.regexp_extract_all(header, F.lit(_QUARTER_LABEL_PATTERN), 1),
        lambda label: F.concat(
            F.lit("20"), F.substring(label, 5, 2), F.substring(label, 1, 2)
        ),
    )

    def split_source_block(block: Column) -> Column:
        initial = F.translate(F.substring(block, 1, 1), " \n", "")
        return F.transform(
            F.split(block, "\n"),
            lambda line, i: F.struct(
                line.alias("text"), F.when(i > 0, initial).alias("initial")
            ),
        )

    blocks = F.split(F.regexp_extract("text", _BODY_PATTERN, 1), _NEXT_SOURCE_PATTERN)
    line_label = F.col("tokens")[0]
    detail_label = F.concat("line.initial", F.lit("_"), F.lower(line_label))
    return (
        pages.withColumn("text", _normalised_table_text())
        .withColumns(
            {"metric": F.substring_index(header, " ", 1), "quarters": quarters}
        )
        .select(
            "*",
            F.posexplode(F.flatten(F.transform(blocks, split_source_block))).alias(
                "pos", "line"
            ),
        )
        .withColumn("tokens", F.split("line.text", " "))
        .withColumns(
            {
                "line_no": F.col("pos") + 3,
                "source": F.coalesce(detail_label, line_label),
            }
        )
        .drop("table_text", "text", "pos", "line")
    )


def explode_table_cells(pages: DataFrame) -> DataFrame:
    """Explode validated ``pages`` into one row per data line and quarter, dropping ``table_text``.

    Adds ``metric``, ``line_no``, ``source``, ``col_no``, the fiscal quarter ``qrt``, the raw ``token``
    (null past the end of a short line), its parsed ``value``, and ``position``, a row-major sort key.
    ``position`` is below ``2 ** 59``: a text has under ``2 ** 31`` characters and each quarter label takes eight.
    """
    # Validated pages always have quarters. posexplode_outer stops Spark from re-parsing to check for empty arrays.
    cells = explode_table_lines(pages).select(
        "*", F.posexplode_outer("quarters").alias("pos", "qrt")
    )
    col_no = F.col("pos") + 1
    token = F.get("tokens", col_no)
    return cells.withColumns(
        {
            "col_no": col_no,
            "token": token,
            "value": parse_number(token),
            "position": F.shiftleft(F.col("line_no").cast("long"), 28) + col_no,
        }
    ).drop("quarters", "tokens", "pos")


def get_latest_cell_candidates(
    pages: DataFrame, n_partitions: int, *group_columns: str
) -> DataFrame:
    """Return the ``explode_table_cells`` rows that may be the latest per ticker and ``group_columns``.

    Adds ``precedence``, which is lowest for the first cell of the page with the greatest ``(fetched_at, fetch_id)``.
    It is a single number, so a hash aggregation can select cells without sorting. The result is partitioned by
    ticker into ``n_partitions`` partitions, so that aggregation needs no shuffle either.
    """
    # Pages that differ only in their values cover the same cells, so keep only the latest of them.
    # This avoids parsing most pages of a frequently polled ticker.
    layout = F.regexp_replace("table_text", _VALUES_PATTERN, "$1")
    newest_first = Window.partitionBy("tic").orderBy(
        F.desc("fetched_at"), F.desc("fetch_id"), F.desc("table_text")
    )
    newer_pages_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    n_lines = (
        F.octet_length("table_text")
        - F.octet_length(F.replace("table_text", F.lit("\n")))
        + 1
    )
    candidate_pages = (
        pages.groupBy("tic", *group_columns, layout)
        .agg(F.max(F.struct("fetched_at", "fetch_id", "table_text")).alias("page"))
        .select("tic", *group_columns, "page.*")
        .repartition(n_partitions, "tic")
        .withColumn(
            "lines_before",
            F.coalesce(F.sum(n_lines).over(newer_pages_window), F.lit(0)),
        )
    )
    precedence = F.shiftleft("lines_before", 28) + F.col("position")
    return (
        explode_table_cells(candidate_pages)
        .withColumn("precedence", precedence)
        .drop("lines_before")
    )
