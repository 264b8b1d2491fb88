"""Unsupervised topic discovery in story titles, with no preset number of topics.

A topic (``subject``) is a community of co-occurring words (see ``word_graph``). All words of all titles are used,
in any script. Stock phrases also form communities, but their words are frequent and strongly collocated, so they
get little weight when a title is assigned its topic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from storymill.functions.text import tokenize_title
from storymill.models.word_graph import detect_word_communities
from storymill.operators.curation import filter_titled_items
from storymill.operators.keyed import add_sequential_index, top_n_per_group
from storymill.operators.skew import HotKeys
from storymill.sources.scratch import delete_materialized, materialize_to_parquet

UNCLASSIFIED = "(no subject words)"
UNSURE = "unsure"

_NUM_KEYWORDS = 6


def summarise_topics(stories: DataFrame) -> DataFrame:
    """Return one row per topic, largest first: keywords, story count and share, mean score and top-scoring title.

    Titles with no word in any community are reported last, with a null topic.
    """
    assignments, word_weights = assign_subjects(stories)
    topic_stats = assignments.groupBy("subject").agg(
        count("*").alias("story_count"),
        avg("score").alias("avg_score"),
        F.max(struct("score", "id", "title"))["title"].alias("best_title"),
    )
    with_keywords = topic_stats.join(_extract_keywords(word_weights), "subject", "left")
    report = add_sequential_index(
        with_keywords, [isnull("subject"), desc("story_count"), "keywords"], "position"
    )
    total_stories = assignments.count()
    delete_materialized(assignments, word_weights)
    return report.orderBy("position").select(
        when(col("subject").isNotNull(), col("position") + 1)
        .cast("int")
        .alias("topic"),
        coalesce("keywords", lit(UNCLASSIFIED)).alias("keywords"),
        "story_count",
        (col("story_count") / total_stories).alias("share"),
        "avg_score",
        "best_title",
    )


def summarise_topic_labels(stories: DataFrame, subject_labels: DataFrame) -> DataFrame:
    """Return the keywords, most frequent rater ``label`` and that label's share for each topic with rated titles.

    Labels are not used in topic discovery. Null and ``unsure`` labels are ignored; duplicates are all counted.
    """
    assignments, word_weights = assign_subjects(stories)
    valid_labels = subject_labels.where(col("subject") != UNSURE)
    story_votes = valid_labels.groupBy(
        col("story_id").alias("id"), col("subject").alias("label")
    ).count()
    topic_votes = (
        assignments.join(story_votes, "id")
        .groupBy("subject", "label")
        .agg(F.sum("count").alias("votes"))
    )
    label_stats = topic_votes.groupBy("subject").agg(
        F.min(struct(-col("votes"), "label"))["label"].alias("label"),
        F.sum("votes").alias("ratings"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )
    report = label_stats.join(_extract_keywords(word_weights), "subject", "left")
    return report.select(
        coalesce("keywords", lit(UNCLASSIFIED)).alias("keywords"),
        "label",
        "ratings",
        "agreement",
    )


def assign_subjects(stories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return titled stories (``id``, ``title``, ``score``, ``subject``) and the word weights for each topic."""
    titles = materialize_to_parquet(
        filter_titled_items(stories).select(
            "id", "title", "score", tokenize_title(col("title")).alias("tokens")
        )
    )
    word_weights = _with_word_weights(detect_word_communities(titles))
    occurrences = titles.select("id", explode("tokens").alias("word"))
    weighted_occurrences = HotKeys.of(occurrences, "word").join(
        occurrences, word_weights, "word"
    )
    topic_scores = weighted_occurrences.groupBy("id", "subject").agg(
        F.sum("weight").alias("votes")
    )
    best_topics = topic_scores.groupBy("id").agg(
        F.max(struct("votes", "subject"))["subject"].alias("subject")
    )
    assignments = materialize_to_parquet(
        titles.drop("tokens").join(best_topics, "id", "left")
    )
    delete_materialized(titles)
    return assignments, word_weights


def _with_word_weights(communities: DataFrame) -> DataFrame:
    """Weight words by inverse document frequency, discounted by word and community collocation strength."""
    independence = 1 - col("fixedness")
    mean_independence = F.sum(independence * col("share")) / F.sum("share")
    community_stats = communities.groupBy("community").agg(
        mean_independence.alias("freedom")
    )
    joined = HotKeys.of(communities, "community").join(
        communities, community_stats, "community"
    )
    # Cast to decimal so that sums are deterministic regardless of row order.
    weight = (log1p(1 / col("share")) * independence * col("freedom")).cast(
        "decimal(8,6)"
    )
    word_weights = materialize_to_parquet(
        joined.select(
            "word", col("community").alias("subject"), "share", weight.alias("weight")
        )
    )
    delete_materialized(communities)
    return word_weights


def _extract_keywords(word_weights: DataFrame) -> DataFrame:
    top_words = top_n_per_group(
        word_weights,
        ["subject"],
        [desc(col("share") * col("weight")), "word"],
        _NUM_KEYWORDS,
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("subject").agg(
        array_join(sorted_words, ", ").alias("keywords")
    )
