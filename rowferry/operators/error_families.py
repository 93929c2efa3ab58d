"""Cluster errors into families of similar messages to suggest new retry rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    nullif,
    size,
    split,
    struct,
    try_divide,
)

from rowferry.functions.wording import (
    WILDCARD,
    longest_literal_phrase,
    tokenize_message,
)
from rowferry.operators.components import connected_components
from rowferry.operators.skew import skew_safe_join
from rowferry.workspace import materialise


def cluster_errors(errors: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Cluster errors by message and return one row per family. The input must be unique on `error_id`.

    Messages are first normalised to patterns (`wording`). Each pattern is compared with the most frequent pattern
    for each of its tokens, and is linked to the best match with a Jaccard similarity of at least `min_similarity`.
    The number of comparisons therefore scales with the number of tokens rather than message pairs.

    `family_id` is the lowest error id and `template` is the most frequent pattern. `suggested_token` is a phrase
    for a 'text contains' rule, and `suggested_retryable` is true if most labelled errors recovered.
    """
    pattern = nullif(array_join(tokenize_message(col("message")), " "), lit(""))
    patterns = materialise(
        errors.groupBy(
            coalesce(pattern, concat(lower("error_type"), lit(":"))).alias("wording")
        ).agg(
            F.min("error_id").alias("node"),
            count("*").alias("errors"),
            count("recovered").alias("labelled"),
            count_if("recovered").alias("recovered"),
        )
    )
    families = patterns.join(
        connected_components(_build_similarity_edges(patterns, min_similarity)),
        "node",
        "left",
    )
    template = max_by("wording", struct("errors", "node"))
    recovery_rate = try_divide(F.sum("recovered"), F.sum("labelled"))
    return (
        families.groupBy(coalesce("component", "node").alias("component"))
        .agg(
            F.min("node").alias("family_id"),
            template.alias("template"),
            F.sum("errors").alias("errors"),
            count("*").alias("wordings"),
            F.sum("labelled").alias("labelled"),
            recovery_rate.alias("recovered_share"),
        )
        .drop("component")
        .withColumn("suggested_token", longest_literal_phrase(col("template")))
        .withColumn(
            "suggested_retryable", coalesce(col("recovered_share") > 0.5, lit(False))
        )
    )


def _build_similarity_edges(patterns: DataFrame, min_similarity: float) -> DataFrame:
    tokens = array_remove(array_distinct(split("wording", " ")), WILDCARD)
    token_sets = patterns.select("node", "errors", tokens.alias("words"))
    node_tokens = token_sets.select("node", "errors", explode("words").alias("word"))
    top_node_per_token = node_tokens.groupBy("word").agg(
        max_by("node", struct("errors", "node")).alias("leader")
    )
    candidates = (
        skew_safe_join(node_tokens, top_node_per_token, ["word"], "node")
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )
    candidate_tokens = token_sets.select("node", "words").toDF("leader", "theirs")
    pairs = skew_safe_join(
        candidates.join(token_sets, "node"), candidate_tokens, ["leader"], "node"
    )
    jaccard = size(array_intersect("words", "theirs")) / size(
        array_union("words", "theirs")
    )
    similar_pairs = pairs.withColumn("overlap", jaccard).filter(
        col("overlap") >= min_similarity
    )
    return (
        similar_pairs.groupBy("node")
        .agg(max_by("leader", struct("overlap", "leader")))
        .toDF("left", "right")
    )
