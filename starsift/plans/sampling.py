"""Jobs that count, balance, split, shuffle and sample the training reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.functions.draws import SEED
from starsift.functions.labels import UNRATED, training_label
from starsift.operators import sampling
from starsift.plans.common import log, log_summary, save_table
from starsift.sources.exports import export_json
from starsift.sources.folders import Folder, VersionedOutput
from starsift.sources.tables import Tables


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews_df = Tables(spark, data_dir).read("training_reviews")
    return reviews_df.withColumn("sentiment", training_label(col("overall")))


def class_counts_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training class's review count and index, assigned by descending frequency."""
    return sampling.class_counts(_labelled(spark, data_dir))


def oversample_classes(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a class-balanced training set and return how many times each review appears in it."""
    rated_df = _labelled(spark, data_dir).where(col("sentiment") != UNRATED)
    class_sizes = sampling.class_sizes(rated_df)
    log.info("Class sizes before balancing: %s", class_sizes)
    balanced_df = save_table(
        sampling.oversample(rated_df, class_sizes, seed=seed), output, "balanced"
    )
    log.info("Class sizes after balancing: %s", sampling.class_sizes(balanced_df))

    sampled_df = balanced_df.select("row_id", "sentiment", lit(1).alias("copies"))
    zero_counts_df = rated_df.select("row_id", "sentiment", lit(0).alias("copies"))
    return (
        sampled_df.union(zero_counts_df)
        .groupBy("row_id", "sentiment")
        .agg(F.sum("copies").cast("int").alias("copies"))
    )


def split_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each review to train, validation or test, and write the full splits to ``output`` if provided."""
    split_df = sampling.with_split(_labelled(spark, data_dir), seed=seed)
    if output:
        VersionedOutput(Folder(spark, output)).replace(
            split_df.write.partitionBy("split_name").parquet
        )
    log_summary(
        "Train set", sampling.class_counts(split_df.where(col("split_name") == "train"))
    )
    return split_df.select("row_id", "split_name")


def shuffle_reviews(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each review's position in a reproducible random order."""
    return sampling.shuffle(
        Tables(spark, data_dir).read("training_reviews").select("row_id", "asin"),
        seed=seed,
    )


def holdout_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Export a random sample of reviews, with ratings removed, as JSON Lines input for the stream."""
    unrated_df = Tables(spark, data_dir).read("training_reviews").drop("overall")
    sampled_df = sampling.sample(unrated_df, fraction, seed=seed)
    return export_json(sampled_df, Folder.given_or_scratch(spark, output, "sample"))
