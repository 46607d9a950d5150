"""Language-agnostic topic modelling of complaints, with no preset number of topics.

1. Build a vocabulary of words that are significantly more frequent in low-score comments than in the others.
2. Cluster the words by label propagation on the bipartite complaint-word graph. After each iteration, a group
   merges into the neighbour with the highest modularity gain, provided that neighbour is larger.
3. A group whose words co-occur significantly becomes a topic. All remaining words form one general topic.

Words and groups stay in DataFrames throughout, so the number of either is unbounded. A complaint counts towards
every topic that contains one of its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.learning.comments import label_comments, checkpoint_with_class_counts
from marketloom.learning.communities import assign_communities, aggregate_edge_weights
from marketloom.operators.dimensions import UNKNOWN_CATEGORY, get_product_categories
from marketloom.scaling.ranking import number_rows
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables

N_KEYWORDS = 6

# Minimum odds ratios: of a low score given a complaint word, and of a topic word given another from the same topic.
MIN_ODDS_RATIO, MIN_THEME_ODDS_RATIO = 1.5, 3
# Minimum z-score that both effects must also reach.
MIN_SIGNIFICANCE = 2.5

# Total edge weight per complaint, split among its words. Integer weights make sums independent of row order.
_COMPLAINT_WEIGHT = 1_000_000
_ANY_TOPIC = _GENERAL = 0
_SCHEMA = (
    "topic int, keywords string, dimension string, label string, "
    "n_reviews bigint, n_complaints bigint, topic_share double, lift double"
)


def _select_complaint_words(comments: DataFrame, low_rate: float) -> DataFrame:
    """Return the words overrepresented in low-score comments, with their z-scores.

    Stop words are just as frequent in positive comments, so no stop word list is needed.
    """
    z_score = f"(count_if(is_low) - count(*) * {low_rate}D) / sqrt(count(*) * {low_rate * (1 - low_rate)}D)"
    min_odds = MIN_ODDS_RATIO * low_rate / (1 - low_rate)
    return (
        comments.select("is_low", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr(f"{z_score} AS surprise"), F.expr("avg(double(is_low)) AS low_share")
        )
        .filter(
            f"surprise >= {MIN_SIGNIFICANCE} AND low_share >= {min_odds / (1 + min_odds)}D"
        )
        .select("word", "surprise")
    )


def _links(complaints: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build one edge per vocabulary word occurrence, with weights normalised by complaint length."""
    edges = checkpoint(
        complaints.selectExpr("id", "explode(words) AS word")
        .join(vocabulary, "word", "left_semi")
        .withColumn("n_words", F.expr("count(*) OVER (PARTITION BY id)"))
        .withColumn("weight", F.expr(f"1 + {_COMPLAINT_WEIGHT} DIV n_words"))
    )
    word_weights = checkpoint(
        edges.groupBy("word").agg(F.sum("weight").alias("word_weight"))
    )
    return scratch_table(
        edges.join(word_weights, "word").withColumn(
            "id_weight", F.expr("weight * n_words")
        )
    )


def _merge_groups(groups: DataFrame, word_group_weights: DataFrame) -> DataFrame:
    """Merge each group into the neighbour with the highest positive modularity gain, unless that one is smaller."""
    group_edges = checkpoint(
        word_group_weights.join(groups.toDF("word", "own"), "word")
        .selectExpr("stack(2, own, group, group, own) AS (group, other)", "weight")
        .groupBy("group", "other")
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    sizes = checkpoint(group_edges.groupBy("group").agg(F.sum("weight").alias("size")))
    modularity_gain = (
        F.col("weight")
        - F.expr("size * other_size") / sizes.agg(F.sum("size")).scalar()
    )
    merges = (
        group_edges.join(sizes, "group")
        .join(sizes.toDF("other", "other_size"), "other")
        .withColumn("surplus", modularity_gain)
        .filter("group <> other AND surplus > 0")
        .groupBy("group", "size")
        .agg(F.expr("max(struct(surplus, other_size, other)) AS best"))
        .filter(
            "best.other_size > size OR (best.other_size = size AND best.other > group)"
        )
    )
    merged = groups.join(checkpoint(merges), "group", "left")
    # A checkpoint would preserve Spark's size estimate, whose digit count multiplies with every join in each iteration.
    return scratch_table(
        merged.selectExpr("word", "coalesce(best.other, group) AS group")
    )


def _cluster_words(edges: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Run label propagation until the number of groups stops decreasing, and return ``word, group``."""
    groups = vocabulary.selectExpr("word", "xxhash64(word) | 1 AS group")
    n_prev = None
    n_groups = vocabulary.count()
    while n_groups != n_prev:
        word_group_weights = aggregate_edge_weights(
            edges,
            assign_communities(aggregate_edge_weights(edges, groups, "id"), "id"),
            "word",
        )
        groups = _merge_groups(
            assign_communities(word_group_weights, "word"), word_group_weights
        )
        n_prev = n_groups
        n_groups = groups.select("group").distinct().count()
    return groups


def _select_topics(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``word, topic``, with topics numbered in descending order of word occurrences.

    A group becomes its own topic if, given one of its words, another word from the same complaint belongs to the
    group significantly more often than the group's share of all word occurrences predicts.
    """
    group_stats = checkpoint(
        edges.join(groups, "word")
        .groupBy("group", "id", "n_words")
        .count()
        .groupBy("group")
        .agg(
            F.expr("sum(count) AS n_uses"),
            F.expr("sum(count) FILTER (WHERE n_words > 1) AS n_picks"),
            F.expr("sum(try_divide(count * (count - 1), n_words - 1)) AS seen"),
        )
    )
    is_significant = f"""seen * (n_picks - expected) >= {MIN_THEME_ODDS_RATIO} * expected * (n_picks - seen)
        AND seen >= expected + {MIN_SIGNIFICANCE} * sqrt(expected)"""
    expected = (
        F.expr("double(n_picks) * n_uses") / group_stats.agg(F.sum("n_uses")).scalar()
    )
    topic_key = F.expr(f"if({is_significant}, group, {_GENERAL}) AS theme")
    group_topics = checkpoint(
        group_stats.withColumn("expected", expected).select(
            "group", "n_uses", topic_key
        )
    )
    topic_counts = group_topics.groupBy("theme").agg(F.sum("n_uses").alias("n_uses"))
    topics = number_rows(topic_counts, [F.desc("n_uses"), "theme"], "topic")
    return (
        groups.join(group_topics, "group")
        .join(topics, "theme")
        .selectExpr("word", "int(topic) AS topic")
    )


def _get_topic_keywords(word_topics: DataFrame) -> DataFrame:
    """Return ``topic, keywords``, listing the words with the highest z-scores in each topic."""
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("surprise"), "word")
    )
    return (
        word_topics.withColumn("place", rank)
        .filter(F.col("place") <= N_KEYWORDS)
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS keywords"
            )
        )
    )


def _count_mentions_per_order(
    complaints: DataFrame, edges: DataFrame, word_topics: DataFrame
) -> DataFrame:
    """Return ``order_id, topic, n_reviews``. Every complaint is also counted under ``_ANY_TOPIC``."""
    mentions = (
        edges.join(word_topics, "word")
        .select("id", "topic")
        .distinct()
        .join(complaints, "id")
    )
    return (
        mentions.select("order_id", "topic")
        .union(complaints.select("order_id", F.lit(_ANY_TOPIC)))
        .groupBy("order_id", "topic")
        .agg(F.count("*").alias("n_reviews"))
    )


def _get_order_dimensions(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return the distinct categories and sellers of each given order, as ``order_id, dimension, label``."""
    return (
        tables.items.join(orders, "order_id", "left_semi")
        .join(get_product_categories(tables), "product_id", "left")
        .fillna({"category": UNKNOWN_CATEGORY})
        .selectExpr(
            "order_id",
            "stack(2, 'category', category, 'seller', seller_id) AS (dimension, label)",
        )
        .distinct()
    )


def review_complaint_topics(tables: Tables) -> DataFrame:
    """Extract topics from low-score comments and break them down by category and seller.

    Returns ``topic, keywords, dimension, label, n_reviews, n_complaints, topic_share, lift``. The
    dimension is "category", "seller" or "all", which has a null label. Of the label's ``n_complaints``,
    ``n_reviews`` mention the topic; ``lift`` is that share divided by the topic's share of all complaints.
    """
    text_reviews = tables.reviews.filter(
        "review_comment_title <> '' OR review_comment_message <> ''"
    )
    comments, n_low, n_other = checkpoint_with_class_counts(
        label_comments(text_reviews).select("id", "order_id", "is_low", "words")
    )
    if not n_low:
        return create_literal_df(tables.spark, [], _SCHEMA)
    # With no positive comments to compare against, every recurring word is treated as a complaint word.
    vocabulary = scratch_table(
        _select_complaint_words(comments, n_low / (n_low + n_other) if n_other else 0.5)
    )

    complaints = comments.filter("is_low")
    edges = _links(complaints, vocabulary)
    word_topics = scratch_table(
        _select_topics(edges, _cluster_words(edges, vocabulary)).join(
            vocabulary, "word"
        )
    )
    mentions = scratch_table(_count_mentions_per_order(complaints, edges, word_topics))
    shares = checkpoint(
        mentions.join(_get_order_dimensions(tables, mentions), "order_id")
        .unionByName(
            mentions.selectExpr("*", "'all' AS dimension", "string(NULL) AS label")
        )
        .groupBy("topic", "dimension", "label")
        .agg(F.sum("n_reviews").alias("n_reviews"))
        .withColumn(
            "n_complaints",
            F.expr("max(n_reviews) OVER (PARTITION BY dimension, label)"),
        )
        .withColumn("topic_share", F.expr("n_reviews / n_complaints"))
        .filter(F.col("topic") != _ANY_TOPIC)
    )
    baseline_shares = shares.filter("dimension = 'all'").selectExpr(
        "topic", "topic_share AS usual_share"
    )
    return shares.join(
        scratch_table(baseline_shares.join(_get_topic_keywords(word_topics), "topic")),
        "topic",
    ).selectExpr(
        "topic", "keywords", *shares.columns[1:], "topic_share / usual_share AS lift"
    )
