"""Test that heavily duplicated rows are pre-aggregated before their text is shuffled, and that planning shuffles no text."""

import itertools

import pytest

from quartermill.llm.batches import spread
from quartermill.llm.minhash import drop_near_duplicates
from quartermill.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_documents_df, generate_text
from tests.support import assert_same, create_df

# Each document fills exactly one mix block, so none is split.
WORDS_PER_DOCUMENT = 32
DISTINCT_ROWS = [
    (doc_id, generate_text(doc_id, WORDS_PER_DOCUMENT), "web" if doc_id % 2 else None)
    for doc_id in range(20)
]


@pytest.fixture
def skewed(spark, tmp_path):
    """Yield a table dominated by one duplicated row, with auto-broadcast disabled so joins shuffle as they do at scale."""
    rows = DISTINCT_ROWS + DISTINCT_ROWS[:1] * 200
    create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, source string").write.parquet(
        f"{tmp_path}/documents"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.read.parquet(f"{tmp_path}/documents")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_plan_before_text_shuffle(df, capsys):
    """Return the lowercased physical plan from the scan of the text column up to its first shuffle."""
    df.explain()
    lines_bottom_up = reversed(capsys.readouterr().out.splitlines())
    lines_from_scan = itertools.dropwhile(
        lambda line: not ("FileScan" in line and "text#" in line), lines_bottom_up
    )
    return "\n".join(
        itertools.takewhile(lambda line: "Exchange" not in line, lines_from_scan)
    ).lower()


def test_dedup_preaggregates_duplicate_rows_before_shuffle(skewed, capsys):
    deduped_df = drop_near_duplicates(skewed)
    assert "partial" in get_plan_before_text_shuffle(deduped_df, capsys)
    assert_same(deduped_df, DISTINCT_ROWS)


def test_mix_preaggregates_duplicate_rows_before_shuffle(skewed, capsys):
    mix_df = apply_mix_plan(
        skewed, plan_mix(skewed, weights=[1], volume=1, block_tokens=WORDS_PER_DOCUMENT)
    )
    assert "partial" in get_plan_before_text_shuffle(mix_df, capsys)
    assert_same(mix_df.select("doc_id", "text", "source"), DISTINCT_ROWS)


def test_mix_selects_planned_row_among_duplicate_ids(spark):
    text = generate_text(0, WORDS_PER_DOCUMENT)
    rows = [
        (1, text, None),
        (1, text, "books"),
        (1, text, "web"),
        (1, "shorter", "wiki"),
        (1, None, "web"),
    ]
    documents_df = create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, source string")
    mix_df = apply_mix_plan(
        documents_df, plan_mix(documents_df, volume=1, block_tokens=WORDS_PER_DOCUMENT)
    )
    assert_same(mix_df.select("doc_id", "text", "source"), [(1, text, "web")])


@pytest.mark.parametrize("languages", [("aa", "bb"), ("bb", "aa")])
def test_tie_breaking_is_independent_of_row_order(spark, languages):
    rows = [
        (1, generate_text(0, WORDS_PER_DOCUMENT), "web", lang, {"seen": lang})
        for lang in languages
    ]
    documents_df = create_df(
        spark,
        rows,
        f"{DOCUMENTS_SCHEMA}, source string, lang string, row map<string,string>",
    ).coalesce(1)
    mix_df = apply_mix_plan(
        documents_df, plan_mix(documents_df, volume=1, block_tokens=WORDS_PER_DOCUMENT)
    )
    assert_same(mix_df.select("lang", "row.seen"), [("aa", "aa")])
    assert_same(
        drop_near_duplicates(documents_df).select("lang", "row.seen"), [("aa", "aa")]
    )


def test_spread_triggers_no_job_for_corpus_with_many_files(spark, tmp_path):
    sc = spark.sparkContext
    documents_df = create_documents_df(
        spark, [generate_text(i, 5) for i in range(sc.defaultParallelism)]
    )
    documents_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/documents")
    shuffled_df = spark.read.parquet(f"{tmp_path}/documents").distinct()

    sc.setLocalProperty("spark.jobGroup.id", "spreading")
    spread(shuffled_df)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("spreading")
