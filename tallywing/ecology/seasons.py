"""Species time series: monthly centroids, rolling counts and season dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.counts import birds, share
from tallywing.functions.geometry import is_valid_point
from tallywing.sources.tables import read_observations

_DATE_COLUMN = "observation_date"


def compute_monthly_centres(observations: DataFrame) -> DataFrame:
    """Compute each species' count-weighted centroid per calendar month, across all years."""
    weight = F.col("weight")
    centroid_cols = (
        F.try_divide(F.sum(F.col(axis) * weight), F.sum(weight)).alias(f"centre_{axis}")
        for axis in "xy"
    )
    return (
        _filter_has_name_and_date(observations.where(is_valid_point()))
        .withColumn("weight", F.greatest(birds(), F.lit(0)))
        .groupBy("common_name", F.month(_DATE_COLUMN).alias("month_of_year"))
        .agg(F.sum(weight).alias("birds"), *centroid_cols)
        .where(F.col("birds") > 0)
    )


def compute_rolling_totals(observations: DataFrame, window_days: int = 91) -> DataFrame:
    """Compute each species' daily count, rolling total and share of the all-species rolling total.

    The window runs over daily aggregates, so a partition has at most one row per calendar day
    regardless of how common the species is.
    """
    daily_counts = (
        _filter_has_name_and_date(observations)
        .groupBy("common_name", _DATE_COLUMN)
        .agg(F.sum(birds()).alias("day_birds"))
    )
    species_window = Window.partitionBy("common_name").orderBy("day_number")
    running_total, total_before_window = (
        F.sum("day_birds").over(
            species_window.rangeBetween(Window.unboundedPreceding, end_offset)
        )
        for end_offset in (0, -window_days)
    )
    # Explode each daily total to every date whose window includes it, to avoid a global sort.
    overall_totals = (
        daily_counts.groupBy(_DATE_COLUMN)
        .agg(F.sum("day_birds").alias("birds"))
        .withColumn(
            _DATE_COLUMN,
            F.explode(
                F.sequence(_DATE_COLUMN, F.date_add(_DATE_COLUMN, window_days - 1))
            ),
        )
        .groupBy(_DATE_COLUMN)
        .agg(F.sum("birds").alias("all_birds"))
    )
    window_share = share("window_birds", "all_birds").alias("window_share")
    return (
        daily_counts.withColumn("day_number", F.unix_date(_DATE_COLUMN))
        .withColumn(
            "window_birds", running_total - F.coalesce(total_before_window, F.lit(0))
        )
        .join(overall_totals, _DATE_COLUMN)
        .select("common_name", _DATE_COLUMN, "day_birds", "window_birds", window_share)
    )


def compute_season_dates(observations: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentile observation dates per species and year.

    Unlike the first and last dates, percentiles are robust to outliers and to more observers.
    """
    keys = ["common_name", "observation_year"]
    year_window = Window.partitionBy(*keys)
    running_count, total_count = (
        F.sum("count").over(w) for w in (year_window.orderBy(_DATE_COLUMN), year_window)
    )
    percentile_dates = (
        F.min(F.when(F.col("tenths") >= decile, F.col(_DATE_COLUMN))).alias(name)
        for name, decile in (("early_date", 1), ("median_date", 5), ("late_date", 9))
    )
    return (
        _filter_has_name_and_date(observations)
        .groupBy("common_name", _DATE_COLUMN)
        .count()
        .withColumn("observation_year", F.year(_DATE_COLUMN))
        .withColumn("tenths", F.floor(10 * running_count / total_count))
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), *percentile_dates)
    )


def _filter_has_name_and_date(observations: DataFrame) -> DataFrame:
    return observations.where(
        F.col("common_name").isNotNull() & F.col(_DATE_COLUMN).isNotNull()
    )


def species_monthly_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' monthly centroid to track its migration."""
    return compute_monthly_centres(read_observations(spark, data_dir))


def species_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' daily bird count and trailing 91-day total."""
    return compute_rolling_totals(read_observations(spark, data_dir))


def species_season_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' season dates per year to detect shifts in seasonal timing."""
    return compute_season_dates(read_observations(spark, data_dir))
