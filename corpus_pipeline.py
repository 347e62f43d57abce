"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Each output is written to shared storage and read back, so losing an executor
recomputes at most part of one stage, and an interrupted run can be resumed.

Edge cases: the first stage drops documents with null or empty text. The second drops those with a null ``doc_id``,
deduplicates on ``doc_id``, and breaks ties between duplicates by smallest id. Texts are never truncated before
evaluation. Nulls in other columns and any extra columns are passed through, but the mixing stage overwrites
``shard``, ``epoch`` and ``n_tokens``. An empty input produces an empty mix.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.decontamination import find_benchmark_matches
from quartermill.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from quartermill.llm.minhash import SimilarityConfig, drop_near_duplicates
from quartermill.llm.mixing import apply_mix_plan, plan_mix
from quartermill.llm.repeats import PASSAGE_BYTES, remove_repeats
from quartermill.sources import folders
from quartermill.sources.scratch import new_store_path

PROGRESS_SCHEMA = "step int, stage string, input string, output string, n_rows long"


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    identifier: LanguageIdentifier | None = None,
) -> DataFrame:
    """Drop documents that do not match any known language.

    If ``identifier`` is omitted, one is trained on the ``language_samples`` table ``(lang, text)`` if it exists in
    ``sf_dir``, otherwise on the labelled documents. Labels are not validated: mislabelled text becomes training
    data for that language. Raises ``ValueError`` if there is text to classify but no known language.
    """
    if identifier is None:
        samples_path = f"{sf_dir}/language_samples.parquet"
        identifier = fit_language_identifier(
            spark.read.parquet(samples_path)
            if folders.exists(spark, samples_path)
            else docs
        )
    if (
        not identifier.models.languages
        and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "no text names its language, so all would be dropped; label some, or add language_samples"
        )
    classified_df = identify_languages(
        docs.select("text", F.struct("*").alias("document")), identifier
    )
    return classified_df.filter(~F.col("rejected")).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated substrings and drop documents that end up blank."""
    other_columns = F.struct("*").dropFields("text").alias("rest")
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", other_columns), PASSAGE_BYTES
    )
    text = F.col("remainder").cast("string")
    updated_columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return deduplicated_df.filter(text.rlike(r"\S")).select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated_df = find_benchmark_matches(docs, benchmark_df).select("doc_id")
    return docs.join(
        contaminated_df, docs["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document per epoch, with ``shard``, ``epoch`` and ``n_tokens``."""
    plan = plan_mix(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)
    return apply_mix_plan(docs, plan).withColumn(
        "n_chars", F.length("text").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Completed stages are recorded in the ``progress`` table under ``store``. A rerun with the same store
    skips them, so use a new store when the input tables change. Each attempt writes to a unique
    directory, so partial output from an interrupted attempt is never read.
    """
    store = store or new_store_path(spark)
    spark.createDataFrame([], PROGRESS_SCHEMA).limit(0).write.mode("ignore").parquet(
        f"{store}/progress"
    )
    completed = {
        (row.stage, row.input): row.output
        for row in spark.read.parquet(f"{store}/progress").collect()
    }

    current_path = f"{sf_dir}/documents.parquet"
    for step, (name, stage) in enumerate(STAGES, start=1):
        output_path = completed.get((name, current_path))
        if output_path is None:
            output_path = f"{store}/{name}-{uuid.uuid4().hex}"
            stage(spark, spark.read.parquet(current_path), sf_dir).write.parquet(
                output_path
            )
            progress_df = spark.read.parquet(output_path).agg(
                F.lit(step).alias("step"),
                F.lit(name).alias("stage"),
                F.lit(current_path).alias("input"),
                F.lit(output_path).alias("output"),
                F.count("*").alias("n_rows"),
            )
            progress_df.write.mode("append").parquet(f"{store}/progress")
        current_path = output_path
    return spark.read.parquet(current_path)


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "store", help="the shared folder for the results; name it again to resume"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.tables, args.store)
    spark.read.parquet(f"{args.store}/progress").drop("input").orderBy("step").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
