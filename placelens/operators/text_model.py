"""A text classifier for reviews: learnt where stars say what a text means, applied to any other text."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import tokens

#: Columns that words are hashed to, and how strongly rare words are kept from deciding alone.
FEATURES, REGULARISATION = 1 << 16, 0.1


def _words() -> Column:
    # Filters on the result can run before the one that leaves NULL texts out.
    return tokens(F.coalesce("text", F.lit(""))).alias("words")


def train_favourable(reviews: DataFrame, path: str, least_stars: float = 4.0) -> PipelineModel:
    """Logistic regression on which words a text has: is it a review with ``least_stars`` stars or more?

    ``reviews`` has text and stars; rows without either are left out. The model is saved at ``path``.
    """
    rows = reviews.where("text is not null and stars is not null").select(
        _words(), (F.col("stars") >= least_stars).cast("double").alias("label")
    )
    words = HashingTF(inputCol="words", outputCol="hashed", numFeatures=FEATURES, binary=True)
    fitted = LogisticRegression(featuresCol="hashed", regParam=REGULARISATION, maxIter=30)
    model = Pipeline(stages=[words, fitted]).fit(rows)
    model.write().overwrite().save(path)
    return model


def favourable(reviews: DataFrame, model: PipelineModel, columns: list[str]) -> DataFrame:
    """``columns`` of the reviews with text, with the probability that the text is favourable, and ``prediction``:
    1 if that is at least a half, else 0. Only the text counts, also if it is empty."""
    rows = reviews.where("text is not null").select(*columns, _words())
    chance = vector_to_array("probability")[1]
    return model.transform(rows).select(*columns, chance.alias("probability"), (chance >= 0.5).cast("int").alias("prediction"))
