"""Predict a listing's category from the words in its title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, explode, struct

from tallyhouse.functions.text import tokenize_words
from tallyhouse.models.holdout import TRAIN, assign_split
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# Smoothing pseudocount of misses per word, so that a word seen once does not get full confidence.
_PRIOR_MISSES = 2


def predict_categories(listings_df: DataFrame) -> DataFrame:
    """Return each distinct id, title and category with its ``split`` and ``predicted_category``.

    The model is a decision list (Yarowsky, 1994): each word maps to its most frequent category,
    and a title takes the category of its highest-confidence word. Rules are stored as a table
    rather than a matrix, so the model scales to any number of words and categories. Titles with no
    known words fall back to the most frequent category overall.
    """
    dataset_df = checkpoint(
        listings_df.select("product_id", "title", "category")
        .distinct()
        .withColumn("split", assign_split(col("category")))
    )
    train_df = dataset_df.filter(col("split") == TRAIN)
    title_words = explode(array_distinct(tokenize_words(col("title")))).alias("word")
    top_category = F.min(struct(-col("count"), "category"))["category"]

    confidence = F.max("count") / (F.sum("count") + _PRIOR_MISSES)
    rules_df = (
        train_df.select(title_words, "category")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(struct(confidence, top_category.alias("category")).alias("rule"))
    )
    predictions_df = (
        Lookup(rules_df, ["word"])
        .join(dataset_df.select("title").distinct().select("title", title_words))
        .groupBy("title")
        .agg(F.max("rule")["category"].alias("guess"))
    )
    fallback_category = train_df.groupBy("category").count().agg(top_category).scalar()
    return (
        Lookup(predictions_df, ["title"])
        .join(dataset_df, "left")
        .select(
            *dataset_df.columns,
            coalesce("guess", fallback_category).alias("predicted_category")
        )
    )
