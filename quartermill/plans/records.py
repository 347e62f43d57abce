"""Generic scraping jobs: extract HTML fields, run custom parsers, and filter, cast and count scraped records.

A scraped record is semi-structured: a ``record_id`` and ``fields``, a list of name-value pairs in parse order.
Names are matched exactly, and the last entry is used if a name repeats. The input may contain duplicate records.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quartermill.functions.columns import OUTER_SPACE, is_usable_fetch, parse_number
from quartermill.functions.html import Find, extract_html
from quartermill.functions.listings import LISTING_FIELDS, listing_records
from quartermill.operators.parsers import Parser, parse_records
from quartermill.sources import schemas
from quartermill.sources.schemas import CSV_OPTIONS
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path

PAGE_FIELDS = {
    "title": Find(("title",)),
    "ad_text": Find(("div",), token="ad"),
    "list_text": Find(("div",), token="itemsList"),
    "links": Find(
        ("nav",),
        take=Find(("a",), every=True, nested=True, take={"href": "href", "text": None}),
    ),
}
WANTED_FIELDS = ("tic", "sector", "eps", "rating")
DECLARED_FIELDS = {
    "tic": str,
    "company": str,
    "sector": str,
    "quarter": str,
    "eps": float,
    "revenue": float,
}
TEXT_FIELDS = ("company", "sector", "note")
LISTING_TABLES = ("sector_pages", "peak_sector_pages")


def html_field_extract(
    spark: SparkSession, landing: str, fields: Mapping[str, Find] = PAGE_FIELDS
) -> DataFrame:
    """Extract ``fields`` from every page, one column each. A missing field is null, or empty if it is an array."""
    pages = spark.read.schema(schemas.PAGES).parquet(f"{landing}/pages.parquet")

    extracted = extract_html(pages.select("page_id", "html"), fields).select(
        "page_id", "found.*"
    )
    array_columns = [
        field.name
        for field in extracted.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return extracted.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


def custom_record_parser(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    parser: Parser = listing_records,
    fields: str = LISTING_FIELDS,
    tables: Sequence[str] = LISTING_TABLES,
    text_column: str = "html",
) -> DataFrame:
    """Run ``parser`` on the ``text_column`` of every usable fetch in ``tables``, and write the parsed records.

    See ``parsers.parse_records`` for the format of ``fields``. A page that fails to parse is quarantined with its
    ID and the error, without affecting other pages. Returns the written records, plus a ``failed`` row for each
    quarantined page. Fetches are deduplicated after parsing to avoid shuffling page content.
    """
    store = store or new_store_path(spark)
    reader = spark.read.schema(
        f"fetch_id bigint, http_status int, `{text_column}` string"
    )
    fetches = [
        reader.parquet(f"{landing}/{table}.parquet").withColumn(
            "page_table", F.lit(table)
        )
        for table in tables
    ]
    page_key = ["page_table", "fetch_id"]
    texts = (
        reduce(DataFrame.union, fetches)
        .filter(is_usable_fetch(text_column))
        .select(*page_key, text_column)
    )

    ensure_checkpoint_dir(spark)
    parsed = (
        parse_records(texts, text_column, parser, fields)
        .dropDuplicates([*page_key, "record_no"])
        .checkpoint()
    )
    records = parsed.filter(F.col("error").isNull()).select(
        *page_key, "record_no", "record.*"
    )
    failures = parsed.filter(F.col("error").isNotNull()).select(*page_key, "error")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{store}/{name}.parquet")
        return spark.read.schema(df.schema).parquet(f"{store}/{name}.parquet")

    return (
        write_and_reload(records, "parsed_records")
        .unionByName(
            write_and_reload(failures, "quarantine/parser_inputs").select(page_key),
            allowMissingColumns=True,
        )
        .withColumn("failed", F.col("record_no").isNull())
    )


def record_field_filter(
    spark: SparkSession, landing: str, field_names: Collection[str] = WANTED_FIELDS
) -> DataFrame:
    """Deduplicate records and keep only the fields in ``field_names``, sorted by name. Missing ones are not added."""
    records = spark.read.schema(schemas.SCRAPED_RECORDS).parquet(
        f"{landing}/scraped_records.parquet"
    )

    last_entries = F.transform(
        F.lit(sorted(set(field_names))).cast("array<string>"),
        lambda name: F.try_element_at(
            F.filter("fields", lambda entry: entry["name"] == name), F.lit(-1)
        ),
    )
    return records.withColumn("fields", F.array_compact(last_entries)).dropDuplicates(
        ["record_id"]
    )


def records_to_table(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    field_types: Mapping[str, type] = DECLARED_FIELDS,
) -> DataFrame:
    """Export the records to CSV with one ``str`` or ``float`` column per entry in ``field_types``.

    Values are trimmed, and missing, empty or unparseable ones become null. Returns the table read back from CSV.
    """
    records = record_field_filter(spark, landing, field_types)

    columns = []
    for name, field_type in field_types.items():
        text = F.regexp_replace(F.col("values")[name], OUTER_SPACE, "")
        columns.append(
            (
                parse_number(text) if field_type is float else F.nullif(text, F.lit(""))
            ).alias(name)
        )
    table = records.withColumn("values", F.map_from_entries("fields")).select(
        "record_id", *columns
    )

    path = f"{store or new_store_path(spark)}/exports/records"
    table.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(table.schema).options(**CSV_OPTIONS).csv(path)


def frequent_words(
    spark: SparkSession,
    landing: str,
    fields: Collection[str] = TEXT_FIELDS,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` most frequent words in each text field, with occurrence and record counts.

    A word is a sequence of letters, lowercased. Spark applies the rank limit within each task before the shuffle.
    """
    records = record_field_filter(spark, landing, fields)

    frequency_window = Window.partitionBy("field_name").orderBy(
        F.desc("n_occurrences"), "word"
    )
    return (
        records.select("record_id", F.inline("fields").alias("field_name", "text"))
        .withColumn(
            "word", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
        )
        .groupBy("record_id", "field_name", F.lower("word").alias("word"))
        .count()
        .groupBy("field_name", "word")
        .agg(F.sum("count").alias("n_occurrences"), F.count("*").alias("n_records"))
        .withColumn("word_rank", F.row_number().over(frequency_window))
        .filter(F.col("word_rank") <= top)
        .select("field_name", "word_rank", "word", "n_occurrences", "n_records")
    )
