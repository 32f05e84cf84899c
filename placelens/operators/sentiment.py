"""Lexicon sentiment for review text.

Each review's score is the sum of the lexicon scores of its tokens (maximal runs of Unicode letters
and apostrophes, lower-cased). The lexicon is a fixed table, so it goes into the expression itself: an
array of small maps, indexed by a hash of the word. Looking a token up takes the same time for any
lexicon, and scoring a review needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import tokens

#: Words in each of the lexicon's maps, about.
WORDS_PER_MAP = 4


def _label(score):
    return F.when(score > 0, "positive").when(score < 0, "negative").when(score == 0, "neutral")


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``score`` and ``label``; NULL text gives NULL for both."""
    rows = lexicon.select(F.lower("word").alias("w"), F.col("score").cast("double").alias("s"))
    maps = 1 + rows.count() // WORDS_PER_MAP

    def place(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(maps)).cast("int")

    parts: list[dict[str, float]] = [{} for _ in range(maps)]
    for row in rows.withColumn("at", place(F.col("w"))).collect():
        parts[row["at"]][row["w"]] = row["s"]
    lex = F.array(
        *[F.map_from_arrays(F.lit(list(p)).cast("array<string>"), F.lit(list(p.values())).cast("array<double>")) for p in parts]
    )
    text = F.col(text_col)
    per_token = F.transform(tokens(text), lambda t: F.coalesce(F.try_element_at(F.get(lex, place(t)), t), F.lit(0.0)))
    # Lexicon scores have few decimals; rounding removes float noise so cancelling words sum to 0.
    score = F.when(text.isNotNull(), F.round(F.aggregate(per_token, F.lit(0.0), lambda a, b: a + b), 9))
    return reviews.withColumn("score", score).withColumn("label", _label(F.col("score")))


def _labelled_only(labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows with a label. A label is NULL exactly when the text is, and filtering on the text keeps
    the optimizer from pushing a predicate on the (expensive) score below a repartition."""
    if text_col in labelled.columns:
        return labelled.where(F.col(text_col).isNotNull())
    return labelled.where(F.col("label").isNotNull())


def sentiment_per_month(labelled_with_time: DataFrame) -> DataFrame:
    lab = F.col("label")
    return (
        _labelled_only(labelled_with_time).where(F.col("month_end").isNotNull())
        .groupBy("month_end")
        .agg(
            F.count_if(lab == "positive").alias("positive"),
            F.count_if(lab == "neutral").alias("neutral"),
            F.count_if(lab == "negative").alias("negative"),
        )
    )


def positive_share_by_category(labelled: DataFrame, current: DataFrame) -> DataFrame:
    from placelens.operators.places import place_categories
    from placelens.operators.relational import ranked

    per_place = (
        _labelled_only(labelled)
        .groupBy("gmap_id")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == "positive").alias("positive"))
    )
    per_cat = (
        place_categories(current)
        .join(per_place, "gmap_id")
        .groupBy("category_name")
        .agg(F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive"))
        .withColumn("share", F.col("positive") / F.col("labelled"))
    )
    order = [F.col("share").desc(), F.col("labelled").desc(), F.col("category_name").asc()]
    return ranked(per_cat, order).select("rank", "category_name", "labelled", "positive", "share")
