"""Row filtering, dataset splitting and feature engineering for the classifier.

Features depend only on the two name columns, and the dataset has just a few thousand distinct name
pairs. They are therefore computed once per distinct pair and joined back to the rows when needed.
"""

from itertools import accumulate

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.sources.tables import IDENTIFIER, read_observations

# The classifier's target classes; rows in any other category are filtered out.
CATEGORIES = ("species", "form", "issf", "slash")
NAMES = ("common_name", "scientific_name")
BUCKETS_PER_NAME = 1024
SPLIT_PERCENT = {"fit": 64, "validation": 16, "test": 20}
_COPIES_PER_PIECE = 50_000


def filter_eligible(observations: DataFrame) -> DataFrame:
    """Return the rows whose category is one of the target classes."""
    return observations.where(F.col("category").isin(*CATEGORIES))


def split_name(*salt_cols: Column) -> Column:
    """Assign ``fit``, ``validation`` or ``test`` in the proportions given by ``SPLIT_PERCENT``.

    The split is based on a hash of the identifier, so duplicates land in the same split and the
    assignment is stable when the dataset grows, is reordered, or a task is retried. Pass
    ``salt_cols`` to spread duplicates across splits.
    """
    bucket = F.pmod(F.xxhash64(IDENTIFIER, *salt_cols), 100)
    cutoffs = accumulate(SPLIT_PERCENT.values())
    return F.coalesce(
        *(F.when(bucket < cutoff, name) for name, cutoff in zip(SPLIT_PERCENT, cutoffs))
    )


def assign_splits(observations: DataFrame) -> DataFrame:
    """Return the identifier, names, category and split (``part``) of each eligible row.

    The first of a set of duplicate rows is assigned by ``split_name`` on its identifier; the rest
    are salted with their duplicate index. This preserves the split proportions for any number of
    duplicates, and keeps a row's split independent of other observations and of the file layout.
    """
    key_cols = (IDENTIFIER, *NAMES, "category")
    counts_df = stage(filter_eligible(observations).groupBy(*key_cols).count()).frame
    chunk_starts = F.expr(f"sequence(1L, count - 1, {_COPIES_PER_PIECE}L)")
    chunks_df = counts_df.where("count > 1").withColumn(
        "start", F.explode(chunk_starts)
    )
    duplicate_indices = F.expr(
        f"sequence(start, least(start + {_COPIES_PER_PIECE}, count) - 1)"
    )
    duplicates_df = chunks_df.repartition(IDENTIFIER, "start").withColumn(
        "copy", F.explode(duplicate_indices)
    )
    salted_split = split_name(*map(F.col, (*key_cols, "copy")))
    return counts_df.select(*key_cols, split_name().alias("part")).union(
        duplicates_df.select(*key_cols, salted_split)
    )


def build_feature_stages() -> list[Transformer]:
    """Build the stages that hash the lowercased tokens of both names into ``features`` counts."""
    text_exprs = ", ".join(f"coalesce({name}, '') AS {name}_text" for name in NAMES)
    stages: list[Transformer] = [
        SQLTransformer(statement=f"SELECT *, {text_exprs} FROM __THIS__")
    ]
    for name in NAMES:
        words_col = f"{name}_words"
        counts_col = f"{name}_counts"
        stages += [
            Tokenizer(inputCol=f"{name}_text", outputCol=words_col),
            HashingTF(
                inputCol=words_col, outputCol=counts_col, numFeatures=BUCKETS_PER_NAME
            ),
        ]
    stages.append(
        VectorAssembler(inputCols=[f"{n}_counts" for n in NAMES], outputCol="features")
    )
    return stages


def featurize(names_df: DataFrame) -> DataFrame:
    """Add a ``features`` column to a DataFrame that has both name columns."""
    return PipelineModel(build_feature_stages()).transform(names_df)


def join_on_names(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``lookup_df`` on both names. Its other columns must depend only on the names."""
    lookup = stage(
        lookup_df.withColumns(_coalesce_name_columns()).drop(*NAMES).distinct()
    )
    return lookup_join(
        rows.withColumns(_coalesce_name_columns()),
        lookup,
        list(_coalesce_name_columns()),
        "left",
    ).drop(*_coalesce_name_columns())


def _coalesce_name_columns() -> dict[str, Column]:
    """Return both name columns with nulls replaced by empty strings."""
    return {f"{name}_text": F.coalesce(name, F.lit("")) for name in NAMES}


def count_tokens(observations: DataFrame) -> DataFrame:
    """Count each token's occurrences and the rows containing it, per name field and category."""
    text_by_field = F.map_from_arrays(
        F.lit(["common", "scientific"]), F.array(*_coalesce_name_columns().values())
    )
    texts_df = (
        filter_eligible(observations)
        .groupBy(*NAMES, "category")
        .agg(F.count("*").alias("rows"))
        .select(
            "category", "rows", F.explode(text_by_field).alias("name_field", "text")
        )
    )
    term_frequency = F.size("words") - F.size(F.array_remove("words", F.col("token")))
    return (
        Tokenizer(inputCol="text", outputCol="words")
        .transform(texts_df)
        .withColumn("token", F.explode(F.array_distinct("words")))
        .groupBy("name_field", "token", "category")
        .agg(
            F.sum(F.col("rows") * term_frequency).alias("occurrences"),
            F.sum("rows").alias("row_count"),
        )
    )


def build_sparse_features(observations: DataFrame) -> DataFrame:
    """Return each eligible row's sparse feature vector as arrays of indices and counts."""
    eligible_df = filter_eligible(observations)
    common, scientific = (F.unwrap_udt(f"{name}_counts") for name in NAMES)
    shifted_indices = F.transform(
        scientific["indices"], lambda bucket: bucket + BUCKETS_PER_NAME
    )
    vectors_df = featurize(eligible_df.select(*NAMES).distinct()).select(
        *NAMES,
        F.concat(common["indices"], shifted_indices).alias("feature_positions"),
        F.concat(common["values"], scientific["values"])
        .cast("array<int>")
        .alias("feature_counts"),
    )
    return join_on_names(
        eligible_df.select(IDENTIFIER, "category", *NAMES), vectors_df
    ).drop(*NAMES)


def build_label_index(observations: DataFrame) -> DataFrame:
    """Index the categories (at most four) by descending frequency, with their row counts."""
    counts_df = filter_eligible(observations).groupBy("category").count()
    entry = F.struct((-F.col("count")).alias("rarity"), "category", "count")
    return (
        counts_df.agg(
            F.sort_array(F.collect_list(entry)).alias("all"),
            F.sum("count").alias("total"),
        )
        .select("total", F.posexplode("all").alias("label", "entry"))
        .select(
            "entry.category",
            F.col("label").cast("double"),
            F.col("entry.count").alias("row_count"),
            (F.col("entry.count") / F.col("total")).alias("row_share"),
        )
    )


def name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of both names per category, using the classifier's tokenization."""
    return count_tokens(read_observations(spark, data_dir))


def hashed_name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's sparse vector of hashed name tokens for each observation."""
    return build_sparse_features(read_observations(spark, data_dir))


def category_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the target categories by descending frequency and report the class imbalance."""
    return build_label_index(read_observations(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible observation to the fit, validation or test split."""
    eligible_df = filter_eligible(read_observations(spark, data_dir))
    return eligible_df.select(IDENTIFIER, "category", split_name().alias("split_name"))
