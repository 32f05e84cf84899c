"""Document fingerprints: one-permutation MinHash, built from DataFrame functions alone.

Each run of five words is hashed once. The top bits of a hash choose one of ``BINS`` bins and each bin
keeps its lowest hash. An empty bin borrows from a full one, chosen by an order of the bins that is
random but the same for all texts (optimal densification), so like texts borrow alike. Only the low
``BITS`` bits of each bin are stored, and ``likeness`` allows for bins that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
BITS = 8
SHINGLE = 5

_BIN_SHIFT = 64 - (BINS.bit_length() - 1)
_LOW = (1 << BITS) - 1


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _BIN_SHIFT)


def _low(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW).cast("long"))


def fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in the new column ``name`` (array of ``BINS`` bytes).

    Words are lower-cased and end at white space. A text of one to four words is one run; NULL and
    blank texts have an empty fingerprint. Columns called ``_fp_...`` are used on the way.
    """
    # Each step refers to the last one's column more than once, so that Spark works it out once per
    # text and not again for each element.
    words = F.col("_fp_words")
    runs = F.greatest(F.size(words) - SHINGLE + 1, F.least(F.size(words), F.lit(1)))
    following = [lambda at, k=k: F.get(words, at + k) for k in range(1, SHINGLE)]
    lowest = F.col("_fp_sorted")
    full = F.col("_fp_full")
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))

    def borrowed(empty: Column) -> Column:
        order = F.transform(
            full, lambda x: F.shiftleft(F.shiftrightunsigned(F.xxhash64(empty, _bin(x)), BITS + 1), BITS).bitwiseOR(_low(x))
        )
        return F.shiftleft(empty, BITS).bitwiseOR(_low(F.array_min(order)))

    stored = F.concat(
        F.transform(full, lambda x: F.shiftleft(_bin(x), BITS).bitwiseOR(_low(x))),
        F.transform(F.array_except(numbers, F.transform(full, _bin)), borrowed),
    )
    return (
        docs.withColumn(
            "_fp_words",
            F.transform(
                F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda word: word != ""),
                lambda word: F.xxhash64(word),
            ),
        )
        .withColumn(
            "_fp_sorted",
            F.sort_array(
                F.transform(
                    F.slice(words, F.lit(1), runs), lambda word, at: F.xxhash64(word, *[word_at(at) for word_at in following])
                )
            ),
        )
        .withColumn(
            "_fp_full",
            F.filter(lowest, lambda x, at: (at == 0) | (_bin(x) != _bin(F.get(lowest, F.greatest(at - 1, F.lit(0)))))),
        )
        .withColumn(
            name,
            F.when(F.size(full) == 0, F.array().cast("array<tinyint>")).otherwise(
                F.transform(F.sort_array(stored), lambda x: (_low(x) - (1 << BITS - 1)).cast("tinyint"))
            ),
        )
        .drop("_fp_words", "_fp_sorted", "_fp_full")
    )


def digits(mark: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text, two digits a bin."""
    return F.lower(F.array_join(F.transform(mark, lambda x: F.lpad(F.hex(x + (1 << BITS - 1)), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' runs of words, 0 to 1, from their fingerprints.
    Two empty fingerprints are alike (1), an empty one and another are not (0)."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0**-BITS
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
    )


def with_next(docs: DataFrame, key: str, columns: tuple[str, ...], parts: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next lower ``key``; the lowest key's next
    is the highest. Keys are whole numbers, distinct and not NULL.

    Rows are dealt once, by ranges of the key. The first row of each range is also sent to the range
    before it in this order, as a guest, so no range needs another's rows.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile(key, [k / parts for k in range(1, parts)], 0.1 / parts)))
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    limits = F.array(*[F.lit(int(bound)) for bound in bounds]).cast("array<bigint>")

    def up(found: Column, step: Column) -> Column:
        return F.when(F.get(limits, found + step - 1) <= F.col(key), found + step).otherwise(found)

    dealt = docs.withColumn("_range", F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), up))
    highest = dict(dealt.groupBy("_range").agg(F.max(key)).orderBy("_range").collect())
    if not highest:
        return docs.select("*", *[F.col(column).alias(f"next_{column}") for column in columns])
    used = list(highest)
    host = dict(zip(used, [*used[1:], used[0]]))
    heads = F.array(*[F.lit(highest.get(k)).cast("long") for k in range(len(bounds) + 1)])
    hosts = F.array(*[F.lit(host.get(k)).cast("int") for k in range(len(bounds) + 1)])

    def place(number: Column, guest: bool) -> Column:
        return F.struct(number.alias("_in"), F.lit(guest).alias("_guest"))

    own = place(F.col("_range"), False)
    places = F.when(
        F.get(heads, F.col("_range")) == F.col(key), F.array(own, place(F.get(hosts, F.col("_range")), True))
    ).otherwise(F.array(own))
    order = Window.partitionBy("_in").orderBy("_guest", F.col(key).desc())
    return (
        dealt.select(*docs.columns, F.inline(places))
        .select("*", *[F.lead(column).over(order).alias(f"next_{column}") for column in columns])
        .where("not _guest")
        .drop("_in", "_guest")
    )
