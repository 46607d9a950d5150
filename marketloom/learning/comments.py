"""Language-agnostic classification of low-score reviews from their comment text."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.functions.text import distinct_words
from marketloom.learning.holdout import is_held_out
from marketloom.learning.logistic import fit_probability
from marketloom.operators.reviews import HAS_LOW_SCORE, HAS_VALID_SCORE
from marketloom.sources.scratch import checkpoint
from marketloom.sources.tables import Tables

# Number of feature hashing buckets, which fixes the model size regardless of the vocabulary.
N_WORD_WEIGHTS = 1 << 16
N_WORD_FEATURES = 0.2


def label_comments(reviews_df: DataFrame) -> DataFrame:
    """Filter to reviews with a valid score and add ``is_low`` and the ``words`` of the full title and message."""
    return reviews_df.filter(HAS_VALID_SCORE).withColumns(
        {
            "is_low": F.expr(HAS_LOW_SCORE),
            "words": distinct_words("review_comment_title", "review_comment_message"),
        }
    )


def checkpoint_with_class_counts(
    comments_df: DataFrame, among: str = "true"
) -> tuple[DataFrame, int, int]:
    """Checkpoint the comments and count the low-score and other rows matching ``among`` in the same pass."""
    observation = Observation()
    low_count, other_count = (
        F.expr(f"count_if({condition} AND {among})")
        for condition in ("is_low", "NOT is_low")
    )
    comments_df = checkpoint(
        comments_df.observe(
            observation, low_count.alias("n_low"), other_count.alias("n_other")
        )
    )
    return comments_df, observation.get["n_low"], observation.get["n_other"]


def classify_review_comments(tables: Tables) -> DataFrame:
    """Return ``id, is_low, low_probability`` for held-out comments using bag-of-words logistic regression."""
    comments_df = tables.reviews.filter(
        "review_id IS NOT NULL AND review_comment_message <> ''"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=N_WORD_WEIGHTS, binary=True
    )
    # L2-normalize so that length alone does not make a comment's prediction more confident.
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    features_df, n_low, n_other = checkpoint_with_class_counts(
        normalizer.transform(hashing_tf.transform(label_comments(comments_df))).select(
            "id", "is_low", "features", is_held_out("review_id").alias("is_held_out")
        ),
        among="NOT is_held_out",
    )
    if n_low and n_other:
        train_df = features_df.filter("NOT is_held_out").selectExpr(
            "features", "double(is_low) AS label"
        )
        probability = fit_probability(
            train_df, N_WORD_FEATURES / (n_low + n_other), standardise=False
        )
    else:
        probability = F.lit((n_low + 1) / (n_low + n_other + 2))
    return features_df.filter("is_held_out").select(
        "id", "is_low", probability.alias("low_probability")
    )
