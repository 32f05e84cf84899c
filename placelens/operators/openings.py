"""Where a new restaurant has the best prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.places import place_categories


def opening_ranks(labelled: DataFrame, current: DataFrame, density: DataFrame, kind: str = "restaurant") -> DataFrame:
    """States by population density, and in each the categories of a kind by their share of positive reviews.

    ``labelled`` has gmap_id, state and label (rows without either of the last two don't count), ``density`` state
    and density. A review counts in every category of its place that contains ``kind``. Returns state_rank,
    state, density, category_rank, category_name, labelled, positive, share; both ranks are 1 for the first choice.
    """
    # One row for each place and state before places meet their categories, however many reviews one has.
    per_place = labelled.where("label is not null and state is not null").groupBy("state", "gmap_id").agg(
        F.count("*").alias("labelled"), F.count_if(F.col("label") == "positive").alias("positive")
    )
    categories = place_categories(current).where(F.lower("category_name").contains(kind))
    found = per_place.join(categories, "gmap_id").groupBy("state", "category_name").agg(
        F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive")
    ).withColumn("share", F.col("positive") / F.col("labelled"))
    ranked = found.withColumn(
        "category_rank",
        F.row_number().over(Window.partitionBy("state").orderBy(F.desc("share"), F.desc("labelled"), "category_name")),
    )
    # A few dozen states, so these can be ranked in one task.
    states = found.select("state").distinct().join(density.groupBy("state").agg(F.max("density").alias("density")), "state", "left")
    states = states.withColumn("state_rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("density"), "state")))
    return ranked.join(states, "state").select(
        "state_rank", "state", "density", "category_rank", "category_name", "labelled", "positive", "share"
    )
