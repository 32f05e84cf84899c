"""Named corpus jobs: each takes (spark, folder), where folder holds ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm import (
    alignment,
    byte_bpe,
    fingerprints,
    language,
    main_text,
    nearest,
    ngram_join,
    packing,
    passages,
    prefix_trie,
    token_matrix,
    token_rollup,
    url_rules,
    word_tokens,
)
from placelens.llm.storage import stored
from placelens.session import job_path
from placelens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Conversations that share an opening, and how many turns of it they can share: fewer than this.
OPENINGS, SHARED_TURNS = 20, 4
#: What to do with pages of a host and its subdomains below a path; the longest rule counts.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the ids and of the bytes decoded from them, of every document.

    Two runs, or two implementations, agree on a text exactly when its digests agree.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode(docs, decoded="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models learnt from four fifths of the labelled ones; accuracy
    is to be measured on the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(~language.held_out(docs["doc_id"])))
    judged = language.identify(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, as few as the packing finds."""
    docs = read_table(spark, folder, "documents")
    pieces = word_tokens.pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(stored(pieces), SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next one,
    with the likeness of both to the document, which shows how the estimate follows an edit."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next(fingerprints.fingerprint(docs, "text", "mark"), "doc_id", ("text", "mark"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        "mark",
        "next_mark",
        F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
    )
    return fingerprints.fingerprint(edited, "edited", "edited_mark").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.digits(F.col("mark")).alias("fingerprint"),
        fingerprints.digits(F.col("edited_mark")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        fingerprints.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl may keep, by site rules and by words that block a host."""
    pages = read_table(spark, folder, "pages")
    return url_rules.judge(pages, url_rules.rules(spark, list(SITE_RULES)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and the like."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of a trie of conversations in which many branch off from another one.

    Conversations are recorded once each. To size a cache of computed beginnings, every one is taken to begin
    like the first of its twenty, by none to three turns, as sampled continuations of one opening do.
    """
    told = prefix_trie.paths(read_table(spark, folder, "conversations"))
    conv_id = F.col("conv_id")
    shared = F.crc32(conv_id.cast("string").cast("binary")) % SHARED_TURNS
    return prefix_trie.trie(prefix_trie.branched(told, conv_id - conv_id % OPENINGS, shared.cast("int"), SHARED_TURNS - 1))


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in every document."""
    return alignment.align(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates and how many documents are like it."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and what was cut."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.deduplicate(docs)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as packed matrices of token ids, ready for a trainer's loader."""
    return token_matrix.matrices(read_table(spark, folder, "documents"))


def _own_keys(docs: DataFrame) -> DataFrame:
    """Documents with a doc_id of their own for each row, which is the same in every run as long as the row is.

    Rows without a doc_id, and those that share one, get a key from what they hold and a number among equal ones.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs
    held = F.xxhash64(*[part for name in ("doc_id", "source", "lang", "text") for part in (F.isnull(name), F.col(name))])
    number = F.row_number().over(Window.partitionBy("_held").orderBy("_held"))
    return docs.withColumn("_held", held).withColumn("doc_id", F.xxhash64("_held", number)).drop("_held")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language. The first run counts all documents; later ones only
    what changed since, and nothing if the table is the same."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    rollup = token_rollup.TokenRollup(spark, job_path(spark, folder, "rollups", "tokens"), "word_bpe_49k")
    # A sum, unlike an XOR, also tells repeated rows apart; the flags tell which of two columns is NULL.
    row = F.xxhash64(*[part for name in docs.columns for part in (F.isnull(name), F.col(name))]).cast("decimal(20,0)")
    state = "-".join(map(str, docs.agg(F.count("*"), F.coalesce(F.sum(row), F.lit(0))).first()))
    last = rollup.commits().orderBy(F.desc("number")).first()
    if last is None or last.batch.partition(":")[2] != state:
        # Named by the step too: the table can return to a state that it had before.
        rollup.commit(f"{last.number if last else 0}:{state}", rollup.changes_to(_own_keys(docs)))
    return rollup.totals()
