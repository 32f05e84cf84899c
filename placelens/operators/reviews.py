"""Map and business review preparation: state tagging, typed dates, de-duplication, unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.paths import state_from_path
from placelens.functions.timefn import epoch_ms_to_ntz, month_end, parse_datetime_text

REVIEW_COLUMNS = ["user_id", "name", "time", "rating", "text", "pics", "resp", "gmap_id", "source_file"]
IDENTITY = ["user_id", "gmap_id", "time", "rating", "text"]


def tag_state(reviews: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``state`` from the ``review-<State_Name>`` folder of the file a review was loaded from."""
    return reviews.withColumn("state", state_from_path(F.col(path_col)))


def with_review_time(reviews: DataFrame, ms_col: str = "time") -> DataFrame:
    """Add ``review_time`` (UTC wall time), ``year`` and ``month_end`` from epoch milliseconds."""
    ts = epoch_ms_to_ntz(F.col(ms_col))
    return reviews.withColumns({"review_time": ts, "year": F.year(ts), "month_end": month_end(ts)})


def with_business_dates(reviews: DataFrame, col: str = "date") -> DataFrame:
    ts = parse_datetime_text(F.col(col))
    return reviews.withColumns({"review_time": ts, "year": F.year(ts), "month_end": month_end(ts)})


def repeated_rows(reviews: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur more than once."""
    return (
        reviews.groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("user_id", "gmap_id", "time", "rating", "text", "source_file", "copies")
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review identity; the least source file, the least non-NULL name, and the copy count."""
    return reviews.groupBy(*IDENTITY).agg(
        F.min("name").alias("name"),
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("copies"),
    )


def union_sources(map_reviews: DataFrame, business_reviews: DataFrame) -> DataFrame:
    """Map and business reviews under one schema for cross-source measures."""
    m = map_reviews.select(
        F.lit("map").alias("source"),
        F.lit(None).cast("string").alias("review_key"),
        F.col("gmap_id").alias("target_id"),
        "user_id",
        F.col("rating").cast("double").alias("stars"),
        "text",
        epoch_ms_to_ntz(F.col("time")).alias("review_time"),
    )
    b = business_reviews.select(
        F.lit("business").alias("source"),
        F.col("review_id").alias("review_key"),
        F.col("business_id").alias("target_id"),
        "user_id",
        F.col("stars").cast("double").alias("stars"),
        "text",
        parse_datetime_text(F.col("date")).alias("review_time"),
    )
    return m.unionByName(b)


def split_halves(df: DataFrame, order_col: str) -> DataFrame:
    """Label the first floor(n/2) rows by ``order_col`` 'head' and the rest 'tail'.

    The position of each row is computed without a global window: keys are range-partitioned and
    numbered with per-partition offsets (see ``assign_ids``), which is exact for unique keys. All
    columns stay, and ``half`` comes last.
    """
    from placelens.operators.relational import assign_ids

    half = (df.select(F.count(F.lit(1))).scalar() / 2).cast("long")
    pos = assign_ids(df, order_col, "_pos", dtype="long")
    half_of = pos.select(order_col, F.when(F.col("_pos") <= half, "head").otherwise("tail").alias("half"))
    return df.join(half_of, order_col)


def filter_unfavourable(reviews: DataFrame, stars_col: str | None = "rating", label_col: str | None = None, max_stars: int = 3) -> DataFrame:
    """Reviews with at most ``max_stars`` stars, or labelled negative or neutral."""
    if label_col:
        return reviews.where(F.col(label_col).isin("negative", "neutral"))
    return reviews.where(F.col(stars_col) <= max_stars)


FILE_NUMBER_PATTERN = r"/([0-9]+)\.[^/.]+$"


def late_landed(reviews: DataFrame) -> DataFrame:
    """Per state folder: rows, rows with a time, and rows that landed late, meaning their time is
    earlier than the latest time already seen in an earlier file of the same folder (files in
    numeric order). File-level maxima are one row per file, so the running maximum over a folder's
    files is a small window; review rows meet it through a join on (state, file)."""
    r = tag_state(reviews).where(F.col("state").isNotNull()).withColumn(
        "_file", F.regexp_extract("source_file", FILE_NUMBER_PATTERN, 1).try_cast("long")
    )
    per_file = r.groupBy("state", "_file").agg(F.max("time").alias("_max"))
    from pyspark.sql import Window

    w = Window.partitionBy("state").orderBy(F.col("_file").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = per_file.withColumn("_prior", F.max("_max").over(w)).select("state", "_file", "_prior")
    flagged = r.join(before, ["state", "_file"], "left")
    late = F.col("time").isNotNull() & (F.col("time") < F.col("_prior"))
    return flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("time").alias("timed"),
        F.count_if(late).alias("late"),
    ).withColumn("late_share", F.try_divide("late", "timed"))


TRANSLATED_PATTERN = r"\(Translated[^)]*\)[\s\S]*\(Original\)"


def translated_share(reviews: DataFrame) -> DataFrame:
    """Per state folder: reviews with text, those holding a '(Translated ...) ... (Original)' pair,
    and their share."""
    r = tag_state(reviews).where(F.col("state").isNotNull() & F.col("text").isNotNull())
    return r.groupBy("state").agg(
        F.count(F.lit(1)).alias("with_text"), F.count_if(F.col("text").rlike(TRANSLATED_PATTERN)).alias("translated")
    ).withColumn("translated_share", F.col("translated") / F.col("with_text"))
