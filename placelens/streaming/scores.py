"""Ratings and sentiment of places, kept current while files of new reviews land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators.reviews import IDENTITY
from placelens.operators.sentiment import score_reviews
from placelens.session import path_exists
from placelens.sources import landing as L
from placelens.streaming.ingest import LANDING_LINE_SCHEMA, new_files, run_available, write_batch
from placelens.streaming.keyed import KeyedTable

_REVIEW = "review_key string, user_id string, gmap_id string, time long, rating long, text string"
#: What batches add up to: everything but the mean, which follows from sums.
_SUMS = ["reviews", "rated", "rating_sum", "positive", "neutral", "negative"]
_SCORES = ", ".join(["gmap_id string", *[f"{name} long" for name in _SUMS], "last_time long"])


def _distinct(reviews: DataFrame) -> DataFrame:
    """Each review of a place once, with a key of what identifies it (NULL equal to NULL)."""
    key = F.md5(F.to_json(F.struct(*IDENTITY), {"ignoreNullFields": "false"}))
    return reviews.where("gmap_id is not null").select(key.alias("review_key"), *IDENTITY).dropDuplicates(["review_key"])


def place_totals(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sums per place of reviews, ratings and sentiment labels."""
    label = F.col("label")
    return score_reviews(reviews, lexicon).groupBy("gmap_id").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"),
        *[F.count_if(label == name).alias(name) for name in ("positive", "neutral", "negative")],
        F.max("time").alias("last_time"),
    )


class PlaceScores:
    """A review table without repeats and the scores of its places, in a folder of their own."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: DataFrame):
        self.spark = spark
        self.folder = folder
        self.lexicon = lexicon
        self.scores = KeyedTable(spark, f"{folder}/scores", _SCORES)

    def reviews(self) -> DataFrame:
        """All reviews that count, with the batch that brought each."""
        return self.spark.read.schema(f"{_REVIEW}, batch_id long").parquet(f"{self.folder}/reviews")

    def start(self, stored: DataFrame) -> None:
        """Begin with reviews that are stored elsewhere; does nothing if the tables are there."""
        if self.scores.exists():
            return
        write_batch(_distinct(stored), f"{self.folder}/reviews", -1, [])
        self.scores.write(place_totals(self.reviews().where("batch_id = -1"), self.lexicon), -1)

    def add(self, reviews: DataFrame, batch_id: int) -> None:
        """Add those of a batch's reviews that no earlier batch had, and bring the scores up to date.

        Only the batch's reviews are shuffled: the stored ones are searched for its keys where they lie, as long
        as those can be broadcast.
        """
        new = _distinct(reviews).persist()
        try:
            known = self.reviews().where(F.col("batch_id") < batch_id) if path_exists(self.spark, f"{self.folder}/reviews") else None
            if known is not None:
                found = known.select("review_key").join(new.select("review_key"), "review_key", "left_semi")
                fresh = new.join(found, "review_key", "left_anti")
            write_batch(fresh if known is not None else new, f"{self.folder}/reviews", batch_id, [])
        finally:
            new.unpersist()
        added = place_totals(self.reviews().where(F.col("batch_id") == batch_id), self.lexicon)
        both = self.scores.read(before=batch_id).unionByName(added).groupBy("gmap_id")
        self.scores.write(both.agg(*[F.sum(name).alias(name) for name in _SUMS], F.max("last_time").alias("last_time")), batch_id)

    def take_in(self, landing_dir: str, files_per_trigger: int = 100) -> None:
        """Add the reviews of files that have landed since the last run; see ``ingest_landing`` for the folder."""
        lines = new_files(self.spark, LANDING_LINE_SCHEMA).options(recursiveFileLookup="true", maxFilesPerTrigger=files_per_trigger)

        def load(batch: DataFrame, batch_id: int) -> None:
            found = L.review_lines(batch).persist()
            try:
                self.add(L.to_review_rows(L.records(found)), batch_id)
                write_batch(L.rejects(L.classify_lines(found)), f"{self.folder}/rejects", batch_id, [])
            finally:
                found.unpersist()

        run_available(lines.parquet(landing_dir).writeStream.foreachBatch(load), f"{self.folder}/checkpoint")

    def read(self) -> DataFrame:
        """gmap_id, reviews, mean_rating, positive, neutral, negative, last_time."""
        mean = F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating")
        return self.scores.read().select("gmap_id", "reviews", mean, "positive", "neutral", "negative", "last_time")
