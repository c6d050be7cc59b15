"""Reports on a species' share of all birds counted, per ZIP code.

Each report is a single scan with a conditional aggregate. Sums are partially aggregated map-side,
so shuffle size depends on the number of ZIP codes and species, not on the number of observations.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.counts import bird_count, birds, is_species, share, sum_where
from tallywing.parameters import DEFAULT_DATES, DEFAULT_SPECIES, DateRange
from tallywing.sources.tables import read_observations


def filter_with_zipcode(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null ZIP code and add a ``birds`` column."""
    return observations.where(F.col("zipcode").isNotNull()).withColumn("birds", birds())


def compute_species_share(
    observations: DataFrame, species: str, *keys: Column | str
) -> DataFrame:
    """Compute ``row_count, total_birds, species_birds, ratio`` by ``keys`` (default: ZIP code)."""
    return (
        filter_with_zipcode(observations)
        .groupBy(*keys or ["zipcode"])
        .agg(
            F.count("*").alias("row_count"),
            F.sum("birds").alias("total_birds"),
            sum_where(is_species(species), F.col("birds")).alias("species_birds"),
        )
        .withColumn("ratio", share("species_birds", "total_birds"))
    )


def compute_zip_ratios(observations: DataFrame, species: str) -> DataFrame:
    """Return only ``zipcode, ratio``, for joining to a layer."""
    return compute_species_share(observations, species).select("zipcode", "ratio")


def sum_birds_by_zip_and_name(observations: DataFrame) -> DataFrame:
    """Sum ``birds`` by ZIP code and common name. Null names form their own group."""
    return (
        filter_with_zipcode(observations)
        .groupBy("zipcode", "common_name")
        .agg(F.sum("birds").alias("birds"))
    )


def compute_totals_by_zip(observations: DataFrame, species: str) -> DataFrame:
    """Compute overall and species totals per ZIP code, plus the number of unparseable counts."""
    parsed_count = F.col("bird_count")
    return (
        filter_with_zipcode(observations)
        .withColumn("bird_count", bird_count())
        .groupBy("zipcode")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(parsed_count.isNull()).alias("unreadable_rows"),
            F.sum(parsed_count).alias("total_observations"),
            sum_where(is_species(species), parsed_count).alias("species_observations"),
        )
    )


def compute_all_species_shares(observations: DataFrame) -> DataFrame:
    """Compute each species' share and rank within each ZIP code.

    Rows are aggregated first, so each window partition holds only one row per species.
    """
    zip_window = Window.partitionBy("zipcode")
    return (
        sum_birds_by_zip_and_name(observations)
        .withColumn("zip_birds", F.sum("birds").over(zip_window))
        .withColumn("ratio", share("birds", "zip_birds"))
        .withColumn("species_rank", F.rank().over(zip_window.orderBy(F.desc("birds"))))
    )


def compute_monthly_share(observations: DataFrame, species: str) -> DataFrame:
    """Compute a species' share per ZIP code and month, with its share exactly 12 months earlier."""
    dated_df = observations.where(F.col("observation_date").isNotNull())
    month = F.trunc("observation_date", "month").alias("month_start")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("zipcode").orderBy(month_index).rangeBetween(-12, -12)
    )
    monthly_df = compute_species_share(dated_df, species, "zipcode", month).drop(
        "row_count"
    )
    return monthly_df.withColumn(
        "ratio_year_before", F.max("ratio").over(prior_year_window)
    )


def compute_year_over_year_share(
    observations: DataFrame, species: str, dates: DateRange
) -> DataFrame:
    """Compare a species' share per ZIP code in ``dates`` with the same period a year earlier."""
    in_prior_period = dates.year_before().contains()
    in_current_period = dates.contains()

    def compute_ratio(in_range: Column) -> Column:
        species_birds = sum_where(in_range & is_species(species), F.col("birds"))
        return F.when(
            F.bool_or(in_range),
            share(species_birds, sum_where(in_range, F.col("birds"))),
        )

    return (
        filter_with_zipcode(observations.where(in_prior_period | in_current_period))
        .groupBy("zipcode")
        .agg(
            compute_ratio(in_prior_period).alias("earlier_ratio"),
            compute_ratio(in_current_period).alias("later_ratio"),
        )
        .withColumn("ratio_change", F.col("later_ratio") - F.col("earlier_ratio"))
    )


def zip_species_ratio(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Report a species' share of all birds counted in each ZIP code, as a plain table."""
    return compute_species_share(read_observations(spark, data_dir), species)


def zip_totals(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Report the totals behind the share map and the number of unparseable counts per ZIP code."""
    return compute_totals_by_zip(read_observations(spark, data_dir), species)


def all_species_zip_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all species within each ZIP code by their share of the birds counted."""
    return compute_all_species_shares(read_observations(spark, data_dir))


def zip_ratio_by_month(
    spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Report a species' monthly share per ZIP code, compared with the previous year."""
    return compute_monthly_share(read_observations(spark, data_dir), species)


def zip_ratio_change(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    dates: DateRange = DEFAULT_DATES,
) -> DataFrame:
    """Report the year-over-year change in a species' seasonal share per ZIP code."""
    return compute_year_over_year_share(
        read_observations(spark, data_dir), species, dates
    )
