"""Compare sketch estimates with exact distinct counts, including cardinalities too high for an exact result."""

import pytest
from pyspark.sql import functions as F

from quartermill.plans import sketches
from tests.support import (
    assert_same,
    at,
    get_data_file_mtimes,
    day,
    append_landing_tables,
    collect_sorted_rows,
    run_sql,
)


def test_small_coverage_counts_are_exact(spark, landing):
    exact_sql = """SELECT source, calendar_qrt, count(DISTINCT tic) FROM estimate_history WHERE isfinite(eps)
        GROUP BY GROUPING SETS ((source, calendar_qrt), (source))"""
    assert_same(
        sketches.approx_coverage_counts(spark, landing), run_sql(landing, exact_sql)[1]
    )


def test_large_coverage_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    def estimate_counts(n_rows, n_files):
        spark.range(0, n_rows, 1, n_files).select(
            (F.col("id") % 200_000).cast("string").alias("tic"),
            (F.col("id") % 2).cast("string").alias("calendar_qrt"),
            F.lit("Crowd").alias("source"),
            F.lit(1.0).alias("eps"),
        ).write.parquet(f"{tmp_path}/{n_rows}/estimate_history.parquet")
        return collect_sorted_rows(
            sketches.approx_coverage_counts(spark, f"{tmp_path}/{n_rows}")
        )

    baseline = estimate_counts(200_000, 1)
    assert [count for *_, count in baseline] == pytest.approx(
        [100_000, 100_000, 200_000], rel=0.04
    )
    assert estimate_counts(500_000, 7) == baseline


def test_small_freshness_counts_are_exact(spark, landing):
    exact_sql = """WITH ok AS (SELECT DISTINCT func_nm, logged_at::DATE AS d, tic_name FROM load_log
            WHERE status = 'OK' AND tic_name IS NOT NULL)
        SELECT func_nm, w.d, count(*) FILTER (ok.d = w.d), count(DISTINCT tic_name)
        FROM (SELECT DISTINCT func_nm, d FROM ok) w JOIN ok USING (func_nm)
        WHERE ok.d BETWEEN w.d - 3 AND w.d GROUP BY func_nm, w.d"""
    assert_same(
        sketches.approx_fresh_tickers(spark, landing), run_sql(landing, exact_sql)[1]
    )


def test_daily_sketches_have_bounded_size_and_merge_late_entries(spark, tmp_path):
    def build_log_rows(start, stop, date):
        return [
            (at(date), "parse_logger", str(tic), "tic_load", "OK", None)
            for tic in range(start, stop)
        ]

    store = str(tmp_path / "store")
    initial_rows = build_log_rows(0, 60_000, "2024-05-01") + build_log_rows(
        50_000, 150_000, "2024-05-04"
    )
    sketches.approx_fresh_tickers(
        spark, append_landing_tables(tmp_path / "first", load_log=initial_rows), store
    )
    late_landing = append_landing_tables(
        tmp_path / "late", load_log=build_log_rows(40_000, 100_000, "2024-05-01")
    )
    assert {
        row.log_date: row[2:]
        for row in sketches.approx_fresh_tickers(spark, late_landing, store).collect()
    } == {
        day("2024-05-01"): pytest.approx((100_000, 100_000), rel=0.04),
        day("2024-05-04"): pytest.approx((100_000, 150_000), rel=0.04),
    }
    sizes = [
        len(row.sketch)
        for row in sketches.get_daily_sketch_table(spark, store).read().collect()
    ]
    assert len(sizes) == 2 and max(sizes) < 70_000


def test_sketch_merge_is_atomic_and_rewrites_only_affected_years(
    spark, tmp_path, stop_before_publishing
):
    def merge_day(date):
        landing = append_landing_tables(
            tmp_path / date,
            load_log=[(at(date), "parse_logger", date, "tic_load", "OK", None)],
        )
        return sketches.approx_fresh_tickers(
            spark, landing, str(tmp_path / "store")
        ).drop("func_nm")

    merge_day("2023-12-31")
    stop_before_publishing(lambda: merge_day("2023-12-30"))
    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    assert_same(
        merge_day("2024-01-01"), [(day("2023-12-31"), 1, 1), (day("2024-01-01"), 1, 2)]
    )
    assert {
        file.parent.name
        for file, _ in mtimes_before ^ get_data_file_mtimes(tmp_path / "store")
    } == {"year=2024"}
