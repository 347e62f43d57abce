"""Test the pipeline on a synthetic corpus with a targeted case for each stage, plus edge-case rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import assert_same, create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected string, kept int"
PASSAGE = generate_text(1000, 55)
ITEM = generate_text(1001, 25)


def write_tables(spark, data_dir, texts):
    languages = {3: None, 100: None}
    sources = {4: None}
    rows = [
        (
            doc_id,
            text,
            languages.get(doc_id, "aa"),
            sources.get(doc_id, "web"),
            len(text or ""),
            "no",
            None,
        )
        for doc_id, text in texts
    ]
    create_df(spark, rows, CORPUS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 40_000 if doc_id == 9 else 200)
        for doc_id in range(60)
    }
    dirty_texts = {
        100: "Съешь же ещё этих мягких булок " * 9,
        101: None,
        102: "",
        110: clean_texts[0],
        111: f"{clean_texts[1]} theron",
        120: f"{generate_text(120, 90)}<{PASSAGE}>",
        121: f"[{PASSAGE}]{generate_text(121, 90)}",
        122: PASSAGE,
        130: f"{generate_text(130, 90)} {ITEM[:50]}{ITEM[53:].upper()}",
    }
    documents_df = write_tables(
        spark,
        tmp_path,
        [
            *clean_texts.items(),
            *dirty_texts.items(),
            (2, clean_texts[2]),
            (None, generate_text(99, 90)),
        ],
    )
    schema = documents_df.schema
    remaining_ids = {None, *clean_texts, *dirty_texts}

    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {None, 110, 111}, {122}, {130}]
    ):
        stage(spark, documents_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        documents_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - removed_ids,
        )
        assert (
            documents_df.schema == schema
            and {row.doc_id for row in documents_df.collect()} == remaining_ids
        )

    expected = clean_texts | {
        doc_id: dirty_texts[doc_id].replace(PASSAGE, "") for doc_id in (120, 121)
    }
    assert sorted((row.doc_id, row.text) for row in documents_df.collect()) == sorted(
        expected.items()
    )
    mix_rows = corpus_pipeline.mix_sources(spark, documents_df, str(tmp_path)).collect()
    assert all(
        row.n_chars == len(row.text) and row.rejected == "no"
        for row in documents_df.collect() + mix_rows
    )
    n_words = sum(len(text.split()) for text in expected.values())
    assert abs(sum(len(row.text.split()) for row in mix_rows) - 1.5 * n_words) <= 16


def test_unlabelled_corpus_requires_language_samples_or_identifier(spark, tmp_path):
    labelled_df = write_tables(
        spark, tmp_path, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(10)]
    )
    unlabelled_df = labelled_df.withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="no text names its language"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path))
    labelled_df.write.parquet(f"{tmp_path}/language_samples.parquet")
    assert (
        corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, str(tmp_path)
        ).count()
        == 10
    )


def test_mix_overwrites_conflicting_columns(spark, tmp_path):
    documents_df = write_tables(spark, tmp_path, [(1, generate_text(1, 160_000))])
    conflicting_df = documents_df.withColumns(
        dict.fromkeys(["shard", "epoch", "n_tokens"], F.lit("clash"))
    )
    mix_df = corpus_pipeline.mix_sources(spark, conflicting_df, str(tmp_path))
    assert mix_df.columns == [*documents_df.columns, "shard", "epoch", "n_tokens"]
    assert_same(mix_df.groupBy("shard").agg(F.sum("n_tokens")), [(0, 240_000)])


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    write_tables(
        spark, tmp_path, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(4)]
    )
    checkpoint_dir = f"{tmp_path}/store"
    stage_calls = []

    def drop_first(spark, df, sf_dir):
        stage_calls.append("first")
        return df.filter(F.col("doc_id") > 0)

    def fail_once_while_writing(spark, df, sf_dir):
        stage_calls.append("second")
        last_row_expr = (
            F.raise_error("stopped for the test")
            if stage_calls.count("second") == 1
            else F.lit(False)
        )
        return df.filter(F.when(F.col("doc_id") == 3, last_row_expr).otherwise(True))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first), ("second", fail_once_while_writing)],
    )
    with pytest.raises(PySparkException, match="stopped for the test"):
        corpus_pipeline.run(spark, str(tmp_path), checkpoint_dir)
    assert_same(
        corpus_pipeline.run(spark, str(tmp_path), checkpoint_dir).select("doc_id"),
        [(1,), (2,)],
    )
    corpus_pipeline.main([str(tmp_path), checkpoint_dir])

    assert stage_calls == ["first", "second", "second"]
    assert_same(
        spark.read.parquet(f"{checkpoint_dir}/progress").select("stage", "n_rows"),
        [("first", 3), ("second", 2)],
    )
    assert f"{checkpoint_dir}/second-" in capsys.readouterr().out
