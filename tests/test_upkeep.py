"""Tests for store maintenance: consistent history across readers, compaction, and interrupted writes."""

import logging
import re
import shutil

import pytest
from quartermill.plans.load_log import log_history_reconciliation
from quartermill.sources.tables import (
    read_current_history,
    read_loads,
    read_snapshots,
    get_snapshot_table,
)
from tests.installation import MAY_7, MAY_8, MAY_9
from tests.support import assert_same, at, create_df, collect_sorted_rows

QUARTERS = [
    f"{year}Q{quarter}" for year in range(2014, 2024) for quarter in range(1, 5)
]


def build_load_rows(load_id, n_tickers=40, quarters=QUARTERS):
    loaded_at = at(f"2024-04-{load_id:02}")
    return [
        (load_id, loaded_at, f"T{n}", q, "Actual", q, float(load_id), None)
        for n in range(n_tickers)
        for q in quarters
    ]


def figures(spark, store):
    return dict(
        read_current_history(spark, str(store)).groupBy("eps").count().collect()
    )


@pytest.mark.parametrize("options", [[], ["--keep-superseded"]])
def test_cycle_rerun_is_idempotent(spark, site, options):
    store = str(site.store)
    site.command("cycle", "--days", MAY_8, *options)
    initial_rows = collect_sorted_rows(read_loads(spark, store))
    assert len(initial_rows) == (4 if options else 3)

    site.command("cycle", "--days", MAY_8, "--keep-superseded")
    assert_same(read_loads(spark, store), initial_rows)
    assert log_history_reconciliation(spark, store).isEmpty()


def lines(spark, *listings):
    rows = [
        (line_id, date, tic, None, None, "energy", None)
        for line_id, (date, tic) in enumerate(listings)
    ]
    return create_df(spark, rows, "ticker_snapshots")


def test_interrupted_overwrite_preserves_existing_partitions(
    spark, tmp_path, stop_before_publishing
):
    def read_listings():
        return read_snapshots(spark, str(tmp_path)).select("snapshot_date", "tic")

    table = get_snapshot_table(spark, str(tmp_path))
    table.publish(lines(spark, (MAY_7, "A"), (MAY_8, "B")))
    stop_before_publishing(
        lambda: table.publish(lines(spark, (MAY_7, "C"), (MAY_9, "D")), [MAY_8])
    )
    assert_same(read_listings(), [(MAY_7, "A"), (MAY_8, "B")])
    with pytest.raises(FileNotFoundError):
        table.read(MAY_9)

    table.publish(lines(spark, (MAY_9, "E")), [MAY_8])
    assert len(table.retired()) == 4
    for obsolete_dir in table.retired():
        shutil.rmtree(obsolete_dir)
    assert_same(read_listings(), [(MAY_7, "A"), (MAY_9, "E")])
    assert table.days() == [MAY_7, MAY_8, MAY_9] and table.read(MAY_8).isEmpty()


def test_interrupted_ticker_stage_rerun_keeps_snapshot_readable(
    site, stop_before_publishing
):
    site.command("tickers", date=MAY_8)
    stop_before_publishing(lambda: site.command("tickers", date=MAY_8))
    assert_same(
        site.command("history", "--today", MAY_8, date=MAY_8), [("G0", "OK", None)]
    )


def test_falls_back_to_unpartitioned_table_for_dates_not_overwritten(spark, tmp_path):
    lines(spark, (MAY_7, "A"), (MAY_8, "B")).write.parquet(
        f"{tmp_path}/ticker_snapshots.parquet"
    )
    table = get_snapshot_table(spark, str(tmp_path))
    table.publish(lines(spark, (MAY_8, "C")))
    assert_same(
        table.read().select("snapshot_date", "tic"), [(MAY_7, "A"), (MAY_8, "C")]
    )
    assert_same(table.read(MAY_7).select("tic"), [("A",)])


def test_reads_and_updates_existing_spark_partitioned_table(spark, tmp_path):
    lines(spark, (MAY_7, "A"), (MAY_8, "B")).write.partitionBy("snapshot_date").parquet(
        f"{tmp_path}/ticker_snapshots"
    )
    table = get_snapshot_table(spark, str(tmp_path))
    table.create()
    assert_same(
        table.read().select("snapshot_date", "tic"), [(MAY_7, "A"), (MAY_8, "B")]
    )
    table.publish(lines(spark, (MAY_8, "C")))
    assert_same(
        table.read().select("snapshot_date", "tic"), [(MAY_7, "A"), (MAY_8, "C")]
    )
    assert_same(table.read(MAY_7).select("tic"), [("A",)])


def test_rejects_null_snapshot_date_and_leaves_table_unchanged(spark, tmp_path):
    table = get_snapshot_table(spark, str(tmp_path))
    table.publish(lines(spark, (MAY_7, "A")))
    with pytest.raises(ValueError, match="without a snapshot_date"):
        table.publish(lines(spark, (MAY_7, "B"), (None, "C")))
    assert_same(table.read().select("snapshot_date", "tic"), [(MAY_7, "A")])
