"""Detect license notices in documents by diagonal voting, tolerating inserted, substituted or deleted words.

Each document's word n-grams are hashed and joined to the template n-grams. A hit at document position ``d``
and template position ``t`` votes for the diagonal ``d - t``. A verbatim copy puts all its votes on one
diagonal, while an insertion or deletion shifts the remaining votes to a nearby one. Nearby diagonals are
therefore merged into a span, which is then verified: its hits must match the template's words exactly, and
the hits that appear in template order must reach the minimum coverage and include the required words that
distinguish this license from similar ones.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.batches import spread
from quartermill.sources.scratch import ensure_checkpoint_dir

WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

TEMPLATES_SCHEMA = "label string, text string, min_coverage double, required string"

# Phrases that identify a license wherever they appear verbatim.
BASE_PHRASES = [
    ("cc-by", "cc by", 1.0, ""),
    ("gpl", "general public license", 1.0, ""),
    ("reserved", "all rights reserved", 1.0, ""),
]
# Standard notices and opening sentences of public licenses, each with its required words.
LICENSE_NOTICES = [
    ("agpl", "GNU Affero General Public License", 0.9, "Affero"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", 0.6, "Apache 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        0.7,
        "redistribution permitted",
    ),
    (
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        0.7,
        "Creative Commons Attribution",
    ),
    ("cc-by-nc", "CC BY-NC 4.0", 0.6, "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", 0.9, "NonCommercial"),
    ("cc-by-sa", "CC BY-SA 4.0", 0.6, "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0.9, "ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication", 0.55, "CC0"),
    ("gpl-3.0", "GNU General Public License, version 3", 0.9, "GNU 3"),
    ("lgpl", "GNU Lesser General Public License", 0.9, "Lesser"),
    ("mit", "under the MIT License", 0.9, "MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
        "granted without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.75,
        "Mozilla 2.0",
    ),
]


def _tokenize(col_name: str) -> Column:
    return F.regexp_extract_all(
        F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _explode_word_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``text`` into one row per word, with its ``position``, ``n_words`` and the ``gram`` starting there."""
    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in range(ngram_size)
    ]
    return (
        df.withColumn("words", _tokenize("text"))
        .withColumn("n_words", F.size("words"))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
        )
        .drop("text", "words")
    )


def _find_diagonal_hits(
    texts: DataFrame, templates: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Collect the ``hits`` per ``document``, ``template`` and ``diagonal``, excluding hash collisions."""
    ensure_checkpoint_dir(texts.sparkSession)
    # A template shorter than ngram_size is a single shorter n-gram, so truncate n-grams to each length in use.
    words = [
        F.when(F.col("length") > i, F.col(f"gram.word_{i}")) for i in range(ngram_size)
    ]
    gram_hash = F.xxhash64("length", *words).alias("gram_hash")
    template = F.struct(
        "label", "template_hash", "n_words", "min_coverage", "required", "length"
    ).alias("template")
    positions = F.transform(
        _tokenize("text"),
        lambda word, i: F.when(F.array_contains(_tokenize("required"), word), i),
    )
    required_positions = (
        F.array_compact(positions)
        if "required" in templates.columns
        else F.array().cast("array<int>")
    )
    templates = templates.select(
        "label",
        "text",
        "min_coverage",
        required_positions.alias("required"),
        F.xxhash64("text").alias("template_hash"),
    )
    template_ngrams = (
        _explode_word_ngrams(templates.dropna().distinct(), ngram_size)
        .withColumn("length", F.least("n_words", F.lit(ngram_size)))
        .where(F.col("position") + F.col("length") <= F.col("n_words"))
        .select(
            template,
            gram_hash,
            F.concat_ws(" ", *words).alias("wanted"),
            F.col("position").alias("place"),
        )
        .checkpoint()
    )
    size_estimate = F.sum(
        F.octet_length("wanted") + F.octet_length("template.label") + 128
    )
    lengths, n_bytes = template_ngrams.agg(
        F.collect_set("template.length"), size_estimate
    ).first()
    if (n_bytes or 0) <= max_broadcast_bytes:
        template_ngrams = F.broadcast(template_ngrams)

    return (
        _explode_word_ngrams(texts, ngram_size)
        .withColumn("length", F.explode(F.lit(lengths or [ngram_size])))
        .select("document", "position", "gram", "length", gram_hash)
        .join(template_ngrams, "gram_hash")
        .groupBy(
            "document",
            "template",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.collect_set(
                F.when(
                    F.concat_ws(" ", *words) == F.col("wanted"),
                    F.struct("position", "place"),
                )
            )
        )
        .toDF("document", "template", "diagonal", "hits")
    )


def _verified_spans(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans, keeping those with enough in-order coverage and all required words."""
    # Exact-match templates allow no drift, so each occurrence is a separate span.
    allowed_drift = F.when(F.col("template.min_coverage") < 1, max_drift).otherwise(0)
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    starts_new_span = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > allowed_drift
    )
    spans = (
        diagonals.withColumn("is_far", starts_new_span)
        .withColumn("span", F.count_if("is_far").over(diagonal_window))
        .groupBy("document", "template", "span")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )

    length = F.col("template.length")
    n_words = F.col("template.n_words")

    def build_chain_state(hit: Column, covered: Column, missing: Column) -> Column:
        still_missing = F.filter(
            missing, lambda pos: ~pos.between(hit["place"], hit["place"] + length - 1)
        )
        return hit.withField("covered", covered).withField("missing", still_missing)

    def extend_chain(chain: Column, hit: Column) -> Column:
        """Add a hit to the chain if it advances in both the document and the template."""
        gain = F.least(
            hit["position"] - chain["position"], hit["place"] - chain["place"], length
        )
        return F.when(
            gain > 0, build_chain_state(hit, chain["covered"] + gain, chain["missing"])
        ).otherwise(chain)

    first_hit = F.get("hits", 0)
    return (
        spans.where(F.size("hits") * length / n_words >= F.col("template.min_coverage"))
        .withColumn(
            "chain",
            F.aggregate(
                "hits",
                build_chain_state(first_hit, length, F.col("template.required")),
                extend_chain,
            ),
        )
        .withColumn("coverage", F.col("chain.covered") / n_words)
        .where(
            (F.col("coverage") >= F.col("template.min_coverage"))
            & (F.size("chain.missing") == 0)
        )
        .select(
            "document",
            "template.label",
            (F.col("template.min_coverage") == 1).alias("is_phrase"),
            first_hit["position"].cast("long").alias("first_word"),
            (F.col("chain.position") + length).cast("long").alias("end_word"),
            F.size("hits").alias("votes"),
            "coverage",
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    ngram_size: int = 3,
    max_drift: int = 3,
    max_broadcast_bytes: int = 1 << 26,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched license ``spans`` for each document ``(doc_id, text)``.

    ``templates`` follows ``TEMPLATES_SCHEMA``. The optional ``required`` column lists words, such as the license
    name and version, that a span must match wherever they occur in the template. Each span has ``first_word``
    and ``end_word`` (zero-based, end exclusive), the template's ``label``, its word ``coverage``, the number of
    ``votes``, and ``is_phrase``, which marks exact-match templates. Up to ``max_drift`` words may be inserted
    or deleted at any one position.
    Template n-grams are broadcast if they fit in ``max_broadcast_bytes``; otherwise a shuffle join is used.

    Each input row is scanned in full and produces one output row, even if its ``doc_id`` is null or duplicated.
    Null or empty text has no words and no spans. Templates with a null field or no words are ignored, and
    duplicate templates count once. Other columns are ignored, and empty input produces empty output.
    """
    document_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    texts = spread(documents.select(document_key, "text"))
    span = F.struct("first_word", "end_word", "label", "coverage", "votes", "is_phrase")
    document_spans = (
        _verified_spans(
            _find_diagonal_hits(texts, templates, ngram_size, max_broadcast_bytes),
            max_drift,
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return (
        texts.select("document", n_words.alias("n_words"))
        .join(document_spans, "document", "left")
        .select(
            "document.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
        )
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match positions, license labels and highest coverage as ``score``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    templates = spark.createDataFrame(
        pd.DataFrame(BASE_PHRASES + LICENSE_NOTICES), TEMPLATES_SCHEMA
    )
    return (
        scan_licenses(documents, templates)
        .withColumn("base", F.filter("spans", lambda span: span["is_phrase"]))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            F.array_join(F.array_sort(F.array_distinct("spans.label")), ",").alias(
                "labels"
            ),
            F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
        )
    )
