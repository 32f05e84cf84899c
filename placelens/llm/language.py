"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of its words' characters. Its n-grams are kept
as sorted arrays of hashes, one row per n-gram and one column per language, so a lookup is a binary
search that serves all languages. A text has the language whose model needs the fewest nats per
character, and is rejected if even that one needs many more than texts of its language do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.worker_memory import give_back

#: Longest n-gram, in characters.
ORDER = 4
#: Labelled documents that a language's model is learnt from, about; all of them if fewer.
SAMPLE = 2_000
#: One in so many sampled documents serves to set the rejection limit and the scores instead.
CALIBRATION = 5
#: Standard deviations from the language's mean that are never rejected. Short texts full of codes reach
#: 23, texts in other languages start near 40.
LEAST_LIMIT = 30.0
#: Share of a language's texts that set its limit. The most surprising ones can be wrongly labelled.
TYPICAL = 0.98
#: Characters over which chance in a short text evens out.
SHORT = 50
#: Words whose scores a worker remembers, that it scores at once, and texts that it cuts into words at once.
MAX_WORDS, WORDS_AT_ONCE, TEXTS_AT_ONCE = 300_000, 20_000, 500

WORDS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
_BASE = 0x9E3779B97F4A7C15


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    found = WORDS.findall(text.lower()) if text else []
    if found and not "".join(found).isalpha():  # the pattern also takes signs such as ½ and ²
        found = "".join([c if c.isalpha() else " " for c in " ".join(found)]).split()
    return found


def windows(counts: Counter[str]) -> Counter[str]:
    """What stands up to each character of the words and up to their ends, ``ORDER`` characters long, and how
    often; words are as frequent as ``counts`` says."""
    seen: Counter[str] = Counter()
    for word, n in counts.items():
        padded = " " * (ORDER - 1) + word + " "
        for at in range(len(word) + 1):
            seen[padded[at : at + ORDER]] += n
    return seen


def _hashes(found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of the words and the end of each: hashes of the n-grams that end there
    and of those before it, both [length, position], and where each word begins."""
    pad = " " * (ORDER - 1)
    codes = np.frombuffer((pad + (" " + pad).join(found) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(found) + 1) * (ORDER - 1), sizes)
    grams = np.zeros((ORDER + 1, len(at)), np.uint64)
    before = np.zeros((ORDER + 1, len(at)), np.uint64)
    power = np.uint64(1)
    for n in range(1, ORDER + 1):
        grams[n] = grams[n - 1] + codes[at - n + 1] * power
        if n < ORDER:
            before[n] = before[n - 1] + codes[at - n] * power
        power = np.uint64(int(power) * _BASE % 2**64)
    return grams, before, starts


def _kneser_ney(counts: dict[str, int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """One language's tables by n-gram length, from its windows and how often each occurs.

    Each holds the n-grams with their discounted probability after their context, and the contexts
    with the weight that they leave to the shorter n-grams.
    """
    codes = np.frombuffer("".join(counts).encode("utf-32-le"), np.uint32).reshape(-1, ORDER).T.astype(np.uint64)
    powers = [np.uint64(pow(_BASE, k, 2**64)) for k in range(ORDER)]
    grams, before = (np.zeros((ORDER + 1, len(counts)), np.uint64) for _ in range(2))
    for n in range(1, ORDER + 1):
        grams[n] = grams[n - 1] + codes[ORDER - n] * powers[n - 1]
        if n < ORDER:
            before[n] = before[n - 1] + codes[ORDER - 1 - n] * powers[n - 1]
    times = np.fromiter(counts.values(), float, len(counts))
    tables = []
    for n in range(1, ORDER + 1):
        if n == ORDER:
            keys, first, of = np.unique(grams[n], return_index=True, return_inverse=True)
            occurs = np.bincount(of, times)
        else:  # in how many n-grams that are one longer does it occur?
            _, longer = np.unique(grams[n + 1], return_index=True)
            keys, where, of = np.unique(grams[n][longer], return_index=True, return_inverse=True)
            first, occurs = longer[where], np.bincount(of).astype(float)
        once, twice = (occurs == 1).sum(), (occurs == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        contexts, context = np.unique(before[n - 1][first], return_inverse=True)
        total = np.bincount(context, occurs)
        lower = np.bincount(context, np.minimum(occurs, discount)) / total
        tables.append((keys, np.maximum(occurs - discount, 0) / total[context], contexts, lower))
    return tables


@dataclass
class Model:
    """Models of several languages in common tables, and their calibration."""

    languages: list[str]
    characters: int
    #: By n-gram length: hashes and values [hash, language] of n-grams, the same of contexts.
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    deviation: np.ndarray = field(default_factory=lambda: np.zeros(0))
    limit: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sharpness: float = 10.0

    @classmethod
    def learn(cls, counts: dict[str, dict[str, int]]) -> Model:
        """From the windows of each language's words and how often each occurs."""
        languages = sorted(counts)
        own = [_kneser_ney(counts[language]) for language in languages]

        def joined(n: int, part: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
            keys = np.unique(np.concatenate([tables[n][part] for tables in own]))
            values = np.full((len(keys), len(own)), missing)
            for k, tables in enumerate(own):
                values[np.searchsorted(keys, tables[n][part]), k] = tables[n][part + 1]
            return keys, values

        characters = len({c for found in counts.values() for window in found for c in window} - {" "}) + 2
        return cls(languages, characters, [(*joined(n, 0, 0.0), *joined(n, 2, 1.0)) for n in range(ORDER)])

    def nats(self, found: list[str]) -> np.ndarray:
        """Of each word: its characters, counting its end, and the nats each language needs."""
        grams, before, starts = _hashes(found)
        p = np.full((grams.shape[1], len(self.languages)), 1 / self.characters)
        for n, (keys, values, contexts, lower) in enumerate(self.tables, start=1):
            at = np.minimum(np.searchsorted(contexts, before[n - 1]), len(contexts) - 1)
            p *= np.where((contexts[at] == before[n - 1])[:, None], lower[at], 1.0)
            at = np.minimum(np.searchsorted(keys, grams[n]), len(keys) - 1)
            p += np.where((keys[at] == grams[n])[:, None], values[at], 0.0)
        sizes = np.diff(np.append(starts, grams.shape[1]))
        return np.column_stack([sizes, np.add.reduceat(-np.log(p), starts)])

    def judge(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language's number, score and acceptance for rows of characters and nats."""
        entropy = totals[:, 1:] / np.maximum(totals[:, :1], 1)
        best = entropy.argmin(1)
        least = entropy.min(1)
        score = 1 / np.exp(-self.sharpness * (entropy - least[:, None])).sum(1)
        return best, score, self._surprise(totals[:, 0], least, best) <= self.limit[best]

    def _surprise(self, characters: np.ndarray, entropy: np.ndarray, language: np.ndarray) -> np.ndarray:
        chance = np.sqrt(1 + SHORT / np.maximum(characters, 1))
        return (entropy - self.mean[language]) / (self.deviation[language] * chance)

    def calibrate(self, language: np.ndarray, totals: np.ndarray) -> None:
        """Set scores and the rejection limit by labelled texts that the model has not seen."""
        entropy = totals[:, 1:] / totals[:, :1]
        own = entropy[np.arange(len(language)), language] if len(language) else np.zeros(0)
        overall = np.median(own) if len(own) else np.log(self.characters)
        k = range(len(self.languages))
        self.mean = np.array([np.median(own[language == x]) if (language == x).any() else overall for x in k])
        spread = [np.median(np.abs(own[language == x] - self.mean[x])) * 1.5 if (language == x).any() else 0 for x in k]
        self.deviation = np.maximum(spread, 0.05 * self.mean + 1e-9)
        self.limit = np.full(len(self.languages), LEAST_LIMIT if len(own) else np.inf)
        if len(own):
            surprise, agreed = self._surprise(totals[:, 0], own, language), entropy.argmin(1) == language
            for x in np.unique(language[agreed]):
                typical = np.quantile(surprise[agreed & (language == x)], TYPICAL, method="lower")
                self.limit[x] = max(LEAST_LIMIT, 1.5 * typical)
            losses = {
                sharpness: np.log(np.exp(-sharpness * (entropy - own[:, None])).sum(1)).mean()
                for sharpness in (1.0, 3.0, 10.0, 30.0, 100.0)
            }
            self.sharpness = min(losses, key=losses.__getitem__)


class Scorer:
    """Adds up the scores of a text's words; remembers those of the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Characters and nats by language of each text; zeros where it has no letter."""
        parts = [self._totals(texts[at : at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, self.scores.shape[1]))

    def _totals(self, texts: list[str | None]) -> np.ndarray:
        if len(self.index) > MAX_WORDS:
            self._forget()
        found = [words(text) for text in texts]
        new = list({word for each in found for word in set(each) if word not in self.index})
        parts = [self.model.nats(new[at : at + WORDS_AT_ONCE]) for at in range(0, len(new), WORDS_AT_ONCE)]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.scores = np.concatenate([self.scores, *parts])
        out = np.zeros((len(texts), self.scores.shape[1]))
        for k, each in enumerate(found):
            if each:
                out[k] = self.scores[np.fromiter(map(self.index.__getitem__, each), np.int64, len(each))].sum(0)
        return out


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from documents (doc_id, text, lang), of which NULL labels are left out.

    A language's n-grams are counted over about ``sample`` documents, chosen by a hash of doc_id, which
    bounds what reaches the driver. If no labelled document has a letter, the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    share = {lang: min(1.0, sample / n) for lang, n in labelled.groupBy("lang").count().collect()}
    if not share:
        return Model([], 1, [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    chosen = labelled.where(draw < wanted).withColumn("spare", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = windows(Counter(word for text in texts for word in words(text)))
                yield pd.DataFrame({"lang": lang, "gram": list(counts), "n": list(counts.values())})
        batch = texts = counts = None
        give_back()

    counts: dict[str, dict[str, int]] = {}
    counted = chosen.where("not spare").mapInPandas(count, "lang string, gram string, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    for lang, found in counted.to_pandas().sort_values("gram").groupby("lang"):
        counts[lang] = dict(zip(found["gram"], found["n"]))
    if not counts:
        return Model([], 1, [])
    model = Model.learn(counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "totals": list(scorer.totals(list(batch["text"])))})
        scorer = batch = None
        give_back()

    spare = chosen.where("spare").mapInPandas(score, "lang string, totals array<double>").toPandas()
    known = [(model.languages.index(x), y) for x, y in zip(spare["lang"], spare["totals"]) if x in counts and y[0] > 0]
    model.calibrate(
        np.array([x for x, _ in known], dtype=int),
        np.array([y for _, y in known]).reshape(len(known), len(model.languages) + 1),
    )
    return model


def _judged(spark: SparkSession, model: Model, text: Column) -> Column:
    """lang_pred, score and accepted of a text, as a struct."""
    if not model.languages:
        letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), letter.alias("accepted"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            totals = scorer.totals(list(texts))
            best, score, accepted = scorer.model.judge(totals)
            letters = totals[:, 0] > 0
            yield pd.DataFrame({
                "lang_pred": names[np.where(letters, best, -1)],
                "score": np.where(letters, score, 0.0),
                "accepted": letters & accepted,
            })
        scorer = texts = None
        give_back()

    return judged(text)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``, judged by the whole text.

    A NULL text or one without letters is ``und`` with score 0 and not accepted. Equal scores go to
    the first language in alphabetical order. A model that knows no language says ``und`` and accepts every
    text with letters. The new columns' names must be free.
    """
    return docs.withColumn("_judged", _judged(docs.sparkSession, model, F.col(text))).select(*docs.columns, "_judged.*")


def accepted(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``identify`` accepts, whatever their columns are called."""
    return docs.withColumn("_judged", _judged(docs.sparkSession, model, F.col(text))).where("_judged.accepted").drop("_judged")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
