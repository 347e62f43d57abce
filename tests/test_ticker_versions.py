"""Check that incrementally merging daily snapshots produces the same table as a full rebuild."""

from pyspark.sql import functions as F

from quartermill.plans.snapshots import merge_versions, read_versions
from tests.support import (
    SQL_QUERIES,
    assert_matches_sql,
    assert_same,
    get_data_file_mtimes,
    day,
    create_df,
)


def read_ticker_versions(spark, store):
    return read_versions(spark, str(store))


def test_late_and_duplicate_snapshots_match_full_rebuild(
    spark, awkward_tables, tmp_path
):
    batches = [
        ["2024-03-29", "2024-04-30", "2024-05-06"],
        ["2024-05-08"],
        ["2024-03-28", "2024-04-25", "2024-05-02"],
        ["2024-04-01", "2024-04-30"],
        ["2024-05-02"],
    ]
    snapshots_df = spark.read.parquet(f"{awkward_tables}/ticker_snapshots.parquet")
    for dates in batches:
        merge_versions(
            snapshots_df.filter(F.col("snapshot_date").isin(*map(day, dates))),
            str(tmp_path),
        )
    assert_matches_sql(
        read_ticker_versions(spark, tmp_path),
        awkward_tables,
        SQL_QUERIES["ticker_versions"],
    )


def test_corrected_snapshot_closes_validity_gap(spark, tmp_path):
    may_1, may_2, may_3 = (day(f"2024-05-0{n}") for n in (1, 2, 3))

    def merge_and_read(*listings):
        rows = [(1, date, tic, None, None, "energy", None) for date, tic in listings]
        merge_versions(create_df(spark, rows, "ticker_snapshots"), str(tmp_path))
        return read_ticker_versions(spark, tmp_path).select(
            "tic", "valid_from", "valid_to", "n_snapshots"
        )

    assert_same(merge_and_read((may_1, "A"), (may_3, "A")), [("A", may_1, None, 2)])
    assert_same(
        merge_and_read((may_2, None)), [("A", may_1, may_2, 1), ("A", may_3, None, 1)]
    )
    assert_same(merge_and_read((may_2, "A")), [("A", may_1, None, 3)])


def test_new_snapshot_does_not_rewrite_earlier_month_partitions(spark, tmp_path):
    def merge(*dates):
        rows = [
            (1, day(date), "A", None, None, f"sector of {date}", None) for date in dates
        ]
        merge_versions(create_df(spark, rows, "ticker_snapshots"), str(tmp_path))
        return get_data_file_mtimes(tmp_path)

    mtimes_before = merge("2024-03-01", "2024-03-02", "2024-04-01")
    mtimes_after = merge("2024-05-01")
    assert {file.parent.name for file, _ in mtimes_before ^ mtimes_after} == {
        "closed_in=2024-05",
        "closed_in=open",
    }
    assert read_ticker_versions(spark, tmp_path).count() == 4


def test_interrupted_merge_does_not_lose_or_duplicate_versions(
    spark, tmp_path, stop_before_publishing
):
    april_30 = day("2024-04-30")
    may_1 = day("2024-05-01")

    def merge(date, sector):
        merge_versions(
            create_df(
                spark, [(1, date, "A", None, None, sector, None)], "ticker_snapshots"
            ),
            str(tmp_path),
        )

    def read_stored_versions():
        return read_ticker_versions(spark, tmp_path).select(
            "sector", "valid_from", "valid_to"
        )

    merge(april_30, "energy")
    initial_df = read_stored_versions()
    stop_before_publishing(lambda: merge(may_1, "mining"))
    assert_same(read_stored_versions(), [("energy", april_30, None)])

    merge(may_1, "utilities")
    assert_same(
        read_stored_versions(),
        [("energy", april_30, may_1), ("utilities", may_1, None)],
    )
    assert_same(initial_df, [("energy", april_30, None)])
