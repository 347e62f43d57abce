"""Models trained on the history: earnings surprise effects, seasonality, and EPS and revenue forecasts.

All fitting runs on Spark. Each iteration collects only a few aggregates or one row per cluster to the driver,
never one per ticker. Predictive models train only on quarters before ``test_year``.
"""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import (
    latest_metric_value,
    quarter_index,
    format_quarter,
)
from quartermill.sources.schemas import ACTUAL, CROWD, SNAPSHOT_DATE, STREET
from quartermill.sources.scratch import ensure_checkpoint_dir
from quartermill.sources.tables import read_loads, read_snapshots

TEST_YEAR = 2023
MAX_BROADCAST_QUARTERS = 100_000
SHARE_COLUMNS = ["share_q1", "share_q2", "share_q3", "share_q4"]

# Pseudocount added to each company's beats and misses (additive smoothing).
PRIOR_QUARTERS = 2
# EPS is quoted in cents. These offsets stabilize ratios when the denominator is at or near zero.
MIN_GAP = 0.005
MIN_FORECAST = 0.05

# Revenue that deviates from the company's trend by this factor is treated as a unit error, not a real change.
UNIT_ERROR_FACTOR = 10


def surprise_effects(
    spark: SparkSession, landing: str, penalty: float = 5.0, tolerance: float = 1e-4
) -> DataFrame:
    """Decompose the direction of EPS surprises into ticker effects and market-wide quarter effects.

    The model is ``sign(actual - forecast) = mean + ticker effect + quarter effect`` with a ridge penalty.
    Given the quarter effects, each ticker effect has a closed-form solution over that ticker's rows. This leaves
    a linear system with one unknown per quarter, solved by preconditioned conjugate gradient with one
    aggregation per matrix-vector product. Each effect converges to within ``tolerance`` of the optimum.
    """
    ensure_checkpoint_dir(spark)
    loads = read_loads(spark, landing)

    samples = (
        loads.filter(F.col("source").isin(ACTUAL, STREET))
        .groupBy("tic", "calendar_qrt")
        .agg(
            F.signum(
                latest_metric_value("eps", ACTUAL) - latest_metric_value("eps", STREET)
            ).alias("y")
        )
        .dropna()
        .checkpoint()
    )
    mean, n_quarters = (
        samples.agg(F.avg("y"), F.count_distinct("calendar_qrt")).fillna(0).first()
    )
    ticker_window = Window.partitionBy("tic")
    surprise = F.col("y") - mean
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("n_cases") + penalty

    def subtract_ticker_effect(value: Column) -> Column:
        return value - F.sum(value).over(ticker_window) / (
            F.count("*").over(ticker_window) + penalty
        )

    def join_samples(state: DataFrame) -> DataFrame:
        return samples.join(
            F.broadcast(state) if n_quarters <= MAX_BROADCAST_QUARTERS else state,
            "calendar_qrt",
        )

    quarters = (
        samples.withColumn("unexplained", subtract_ticker_effect(surprise))
        .groupBy("calendar_qrt")
        .agg(F.count("*").alias("n_cases"), F.sum("unexplained").alias("residual"))
        .withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
        .checkpoint()
    )
    previous_rho = math.inf
    while True:
        rho, residual_norm_sq = quarters.agg(
            F.sum(residual**2 / diagonal), F.sum(residual**2)
        ).first()
        # All eigenvalues are at least the penalty, so the error is bounded by residual norm / penalty.
        if math.sqrt(residual_norm_sq or 0) <= tolerance * penalty:
            break
        quarters = quarters.withColumn(
            "direction", residual / diagonal + rho / previous_rho * direction
        )
        products = (
            join_samples(quarters)
            .withColumn("moved", subtract_ticker_effect(direction))
            .groupBy(*quarters.columns)
            .agg((F.sum("moved") + penalty * direction).alias("product"))
            .checkpoint()
        )
        step = rho / products.agg(F.sum(direction * F.col("product"))).first()[0]
        updates = {
            "effect": F.col("effect") + step * direction,
            "residual": residual - step * F.col("product"),
        }
        quarters = products.withColumns(updates).drop("product")
        previous_rho = rho

    ticker_effects = (
        join_samples(quarters.select("calendar_qrt", "effect"))
        .groupBy(F.lit("ticker").alias("effect_kind"), F.col("tic").alias("member"))
        .agg(
            F.count("*").alias("n_cases"),
            F.sum(surprise - F.col("effect")).alias("effect"),
        )
        .withColumn("effect", F.col("effect") / diagonal)
    )
    return ticker_effects.union(
        quarters.select(F.lit("quarter"), "calendar_qrt", "n_cases", "effect")
    )


def seasonality_clusters(
    spark: SparkSession, landing: str, min_years: int = 3
) -> DataFrame:
    """Cluster companies by revenue seasonality.

    The four features are each calendar quarter's median share of annual revenue over the company's complete years.
    """
    ensure_checkpoint_dir(spark)
    loads = read_loads(spark, landing)

    revenue = F.col("revenue")
    quarter = F.col("quarter")
    yearly_shares = [
        (F.sum(F.when(quarter % 4 == quarter_offset, revenue)) / F.sum(revenue)).alias(
            name
        )
        for quarter_offset, name in enumerate(SHARE_COLUMNS)
    ]
    shares = (
        loads.filter(F.col("source") == ACTUAL)
        .groupBy("tic", "calendar_qrt")
        .agg(latest_metric_value("revenue", ACTUAL).alias("revenue"))
        .filter(revenue > 0)
        .withColumn("quarter", quarter_index("calendar_qrt"))
        .repartition("tic")
        .groupBy("tic", F.floor(quarter / 4))
        .agg(*yearly_shares)
        .dropna(subset=SHARE_COLUMNS)
        .groupBy("tic")
        .agg(
            F.count("*").alias("n_years"),
            *[F.median(name).alias(name) for name in SHARE_COLUMNS],
        )
        .filter(F.col("n_years") >= min_years)
        .drop("n_years")
        .checkpoint()
    )
    return cluster_shares(shares)


def cluster_shares(shares: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Add ``cluster_id`` using k-means, stopping when the fraction of rows to reassign is at most ``tolerance``.

    Clusters are initialized by each row's peak quarter. Lloyd's iterations never increase the error, so the
    result is never worse than that baseline and needs no random seed. MLlib's k-means does not accept initial
    centroids, and random initialization can converge to a worse solution.
    """
    point = F.array(*SHARE_COLUMNS)

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(SHARE_COLUMNS)
        )

    cluster = (F.array_position(point, F.array_max(point)) - 1).cast("int")
    while centroids := dict(
        shares.groupBy(cluster).agg(F.array(*map(F.avg, SHARE_COLUMNS))).collect()
    ):
        # Reinitialize each empty cluster at the point farthest from its nearest centroid.
        for cluster_id in sorted(set(range(len(SHARE_COLUMNS))) - set(centroids)):
            min_distance = F.array_min(
                F.transform(F.lit(list(centroids.values())), squared_distance)
            )
            centroids[cluster_id] = shares.agg(
                F.max_by(point, F.struct(min_distance, point))
            ).first()[0]

        distances = F.transform(
            F.lit([centroids[i] for i in sorted(centroids)]), squared_distance
        )
        # Ignore improvements within floating-point error so the cost strictly decreases and the loop terminates.
        needs_reassignment = F.array_min(distances) < F.get(distances, cluster) - 1e-15
        if shares.agg(F.avg(needs_reassignment.cast("int"))).first()[0] <= tolerance:
            break
        cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return shares.withColumn("cluster_id", cluster)


def eps_blend_model(
    spark: SparkSession,
    landing: str,
    day: dt.date = SNAPSHOT_DATE,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Fit and evaluate a per-sector linear blend of analyst and crowd EPS forecasts.

    The model is ``actual = street + intercept + crowd_weight * (crowd - street)``. Least squares with one
    regressor is a built-in aggregate, so all sectors are fitted in one pass and scored in a second.
    """
    ensure_checkpoint_dir(spark)
    loads = read_loads(spark, landing)
    snapshots = read_snapshots(spark, landing)

    sectors = (
        snapshots.filter(F.col("snapshot_date") == day)
        .groupBy("tic")
        .agg(F.min_by("sector", "line_id").alias("sector"))
    )
    samples = (
        loads.filter(F.col("source").isin(ACTUAL, CROWD, STREET))
        .groupBy("tic", "calendar_qrt")
        .agg(
            (
                latest_metric_value("eps", CROWD) - latest_metric_value("eps", STREET)
            ).alias("gap"),
            (
                latest_metric_value("eps", ACTUAL) - latest_metric_value("eps", STREET)
            ).alias("miss"),
        )
        .dropna()
        .join(sectors, "tic", "left")
        .fillna({"sector": "unknown"})
        .checkpoint()
    )

    is_train = F.col("calendar_qrt") < f"{test_year}Q1"
    gap, surprise = F.col("gap"), F.col("miss")
    training_gap = F.when(is_train, gap)
    # The regression is degenerate if the gaps differ only by floating-point error.
    has_variance = F.max(training_gap) - F.min(training_gap) >= 1e-9
    sector_models = samples.groupBy("sector").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.when(has_variance, F.regr_intercept(surprise, training_gap)).alias(
            "intercept"
        ),
        F.when(has_variance, F.regr_slope(surprise, training_gap)).alias(
            "crowd_weight"
        ),
    )

    # Sector is a skewed, low-cardinality join key, so salt it to spread scoring across tasks.
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_values = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    test_metrics = (
        samples.filter(~is_train)
        .withColumn("salt", F.pmod(F.hash("tic"), n_salts))
        .join(sector_models.withColumn("salt", salt_values), ["sector", "salt"])
        .groupBy("sector")
        .agg(
            F.avg(
                F.abs(surprise - F.col("intercept") - F.col("crowd_weight") * gap)
            ).alias("blend_mae"),
            F.avg(F.abs(surprise)).alias("street_mae"),
        )
    )
    return sector_models.join(test_metrics, "sector", "left")


def beat_classifier(
    spark: SparkSession, landing: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Predict the probability that a company beats the analyst EPS forecast, for quarters from ``test_year`` on.

    The logistic regression features are the sign of the crowd-analyst gap, that gap relative to the company's
    mean absolute gap and to the forecast, and the company's historical log-odds of a beat. The log-odds use
    only earlier training quarters to avoid leaking a row's own label or any test label.
    """
    ensure_checkpoint_dir(spark)
    loads = read_loads(spark, landing)

    is_train = F.col("calendar_qrt") < f"{test_year}Q1"
    beat = F.col("beat")
    gap = F.col("crowd") - F.col("street")
    expanding_window = Window.partitionBy("tic").orderBy("calendar_qrt")
    preceding_window = expanding_window.rowsBetween(Window.unboundedPreceding, -1)
    n_beats = F.count_if(is_train & beat).over(preceding_window) + PRIOR_QUARTERS
    n_misses = F.count_if(is_train & ~beat).over(preceding_window) + PRIOR_QUARTERS
    features = F.array(
        F.signum(gap),
        F.tanh(gap / (F.avg(F.abs(gap)).over(expanding_window) + MIN_GAP) / 2),
        F.tanh(5 * gap / (F.abs("street") + MIN_FORECAST)),
        F.log(n_beats / n_misses),
    )
    samples = (
        loads.filter(F.col("source").isin(ACTUAL, CROWD, STREET))
        .groupBy("tic", "calendar_qrt")
        .agg(
            latest_metric_value("eps", CROWD).alias("crowd"),
            latest_metric_value("eps", STREET).alias("street"),
            (
                latest_metric_value("eps", ACTUAL) > latest_metric_value("eps", STREET)
            ).alias("beat"),
        )
        .dropna(subset=["crowd", "street"])
        .select("tic", "calendar_qrt", "beat", features.alias("features"))
        .checkpoint()
        .withColumn("features", array_to_vector(F.col("features")))
    )
    train_set = samples.filter(is_train & beat.isNotNull()).withColumn(
        "label", beat.cast("double")
    )
    test_set = samples.filter(~is_train)

    n_positive, n_labelled = train_set.agg(F.count_if(beat), F.count("*")).first()
    if 0 < n_positive < n_labelled:
        model = LogisticRegression(regParam=0.001, tol=1e-9).fit(train_set)
        test_set = model.transform(test_set)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # The classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((n_positive + 1) / (n_labelled + 2))
    return test_set.select(
        "tic", "calendar_qrt", "beat", probability.alias("beat_probability")
    )


def revenue_forecast(
    spark: SparkSession,
    landing: str,
    test_year: int = TEST_YEAR,
    growth_years: int = 4,
    level_years: int = 3,
) -> DataFrame:
    """Forecast quarterly revenue in ``test_year`` for companies that reported all eight preceding quarters.

    The model uses log revenue and medians for robustness to outliers. Growth is the median year-over-year
    change in the last ``growth_years``. A quarter's forecast is the median of its last ``level_years`` values,
    each projected at that growth rate. ``naive_revenue``, the same quarter's revenue a year earlier, is the
    seasonal naive baseline.
    """
    loads = read_loads(spark, landing)

    first_year = test_year - max(growth_years + 1, level_years)
    revenue = F.col("revenue")
    years_ago = F.col("age")
    level = F.col("level")
    ticker_window = Window.partitionBy("tic")
    prior_year_revenue = F.max(revenue).over(
        ticker_window.orderBy("quarter").rangeBetween(-4, -4)
    )
    yoy_change = F.when(
        years_ago.between(1, growth_years), F.log(revenue) - F.log(prior_year_revenue)
    )
    projected_level = F.when(
        years_ago.between(1, level_years), F.log(revenue) + years_ago * F.col("growth")
    )
    inlier_level = F.when(
        F.abs(level - F.col("usual")) < F.log(F.lit(UNIT_ERROR_FACTOR)), level
    )
    return (
        loads.filter(F.col("source") == ACTUAL)
        .filter(F.col("calendar_qrt").between(f"{first_year}Q1", f"{test_year}Q4"))
        .groupBy("tic", quarter_index("calendar_qrt").alias("quarter"))
        .agg(latest_metric_value("revenue", ACTUAL).alias("revenue"))
        .filter(F.col("quarter").isNotNull() & (revenue > 0))
        .withColumn("age", test_year - F.floor(F.col("quarter") / 4))
        .withColumns(
            {
                "change": yoy_change,
                "n_recent": F.count_if(years_ago.between(1, 2)).over(ticker_window),
            }
        )
        .filter(F.col("n_recent") == 8)
        .withColumn("growth", F.median("change").over(ticker_window))
        .withColumn("level", projected_level)
        .withColumn("usual", F.median(level).over(ticker_window))
        .groupBy(
            "tic",
            format_quarter(test_year * 4 + F.col("quarter") % 4).alias("calendar_qrt"),
        )
        .agg(
            F.max(F.when(years_ago == 0, revenue)).alias("actual_revenue"),
            F.max(F.when(years_ago == 1, revenue)).alias("naive_revenue"),
            F.exp(F.coalesce(F.median(inlier_level), F.max("usual"))).alias(
                "forecast_revenue"
            ),
        )
    )
