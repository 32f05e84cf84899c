"""Streaming jobs: each run takes in what has arrived since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.session import job_path
from placelens.sources.landing import PLACE_RECORD_SCHEMA, REVIEW_RECORD_SCHEMA
from placelens.sources.tables import read_table
from placelens.streaming import ingest as S
from placelens.streaming.scores import PlaceScores

REVIEW_SCHEMA = f"{REVIEW_RECORD_SCHEMA}, landed_at timestamp_ntz"
PLACE_SCHEMA = f"{PLACE_RECORD_SCHEMA}, landed_at timestamp_ntz"


def _files_of(folder: str, table: str) -> str:
    """A table's files, whether it is one Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def place_review_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review table into per-place totals; rerunning adds nothing already counted."""
    root = job_path(spark, folder, "streams", "place_review_stats")
    S.review_stats_stream(spark, _files_of(folder, "place_reviews"), f"{root}/table", f"{root}/checkpoint")
    return S.read_review_stats(spark, f"{root}/table")


def ingest_census_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream census payloads into the population table, latest payload per area winning."""
    root = job_path(spark, folder, "streams", "census_population")
    S.census_stream(spark, _files_of(folder, "census_payloads"), f"{root}/table", f"{root}/checkpoint")
    return S.read_population(spark, f"{root}/table")


def _landed(spark: SparkSession, folder: str) -> str:
    """The folder of landed lines, with what has landed since the last run."""
    lines = job_path(spark, folder, "landing", "lines")
    S.stage_lines(read_table(spark, folder, "landing_lines"), lines)
    return lines


def _ingest(spark: SparkSession, folder: str, kind: str, schema: str) -> DataFrame:
    root = job_path(spark, folder, "streams", f"landing_{kind}")
    S.ingest_landing(spark, _landed(spark, folder), kind, f"{root}/table", f"{root}/rejects", f"{root}/checkpoint")
    return S.read_landed_table(spark, f"{root}/table", schema)


def ingest_landing_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load review files that landed since the last run into the review table."""
    return _ingest(spark, folder, "reviews", REVIEW_SCHEMA)


def ingest_landing_places(spark: SparkSession, folder: str) -> DataFrame:
    """Load place-metadata files that landed since the last run into the place table."""
    return _ingest(spark, folder, "places", PLACE_SCHEMA)


def refresh_place_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and sentiment scores of every place over the stored reviews and those that have landed, each
    counted once. The first run takes in the stored ones; later ones only read what has landed since."""
    scores = PlaceScores(spark, job_path(spark, folder, "streams", "place_scores"), read_table(spark, folder, "lexicon"))
    scores.start(read_table(spark, folder, "place_reviews", spread=True))
    scores.take_in(_landed(spark, folder))
    return scores.read()
