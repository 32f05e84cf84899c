"""Language identification and URL rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from placelens.llm import language, url_rules
from placelens.llm.queries import SITE_RULES

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["ba", "ko", "lin", "tu"], "bb": ["sch", "ein", "oum", "gra"], "cc": ["ñe", "ción", "po", "ar"]}


def text_in(lang: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 5))) for _ in range(words))


def test_languages_of_unseen_texts(docs_of):
    draw = random.Random(1)
    tables = [docs_of({k * 3 + i: text_in(lang, draw, 60) for k in range(60)}, lang=lang) for i, lang in enumerate(SYLLABLES)]
    learnt = tables[0].unionByName(tables[1]).unionByName(tables[2]).unionByName(docs_of({900: "xx"}, lang=None))
    model = language.learn(learnt)
    assert model.languages == list(SYLLABLES)
    asked = {1000 + k: text_in(lang, draw, 25) for k, lang in enumerate(SYLLABLES)}
    odd = {2000: None, 2001: "", 2002: "12 !! ½ ²", 2003: "漢字仮名交じり文" * 20}
    found = {row.doc_id: row for row in language.identify(docs_of(asked | odd), model).collect()}
    assert [found[1000 + k].lang_pred for k in range(3)] == list(SYLLABLES)
    assert all(found[k].accepted and found[k].score > 0.9 for k in asked)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 and not found[k].accepted for k in (2000, 2001, 2002))
    assert found[2003].lang_pred in SYLLABLES and not found[2003].accepted
    assert language.identify(docs_of([]), model).count() == 0


def test_nothing_is_rejected_without_labels(docs_of):
    docs = docs_of(["any text", "12 ½", None], lang=None).withColumnRenamed("_extra", "accepted")
    for known in (docs, docs.limit(0)):
        model = language.learn(known)
        assert [row.text for row in language.accepted(docs, model).collect()] == ["any text"]
        assert {row.lang_pred for row in language.identify(docs.drop("accepted"), model).collect()} == {"und"}


def test_wrongly_labelled_texts_do_not_switch_rejection_off():
    draw = random.Random(3)
    counts = {lang: language.windows(Counter(language.words(text_in(lang, draw, 4000)))) for lang in SYLLABLES}
    model = language.Model.learn(counts)
    scorer = language.Scorer(model)
    unknown = ["xyqw zzvj wqyx vvjz " * 20, "jzwq qqxy zvwx " * 30]
    labelled = [(k, text_in(lang, draw, 60)) for k, lang in enumerate(SYLLABLES) for _ in range(30)]
    labelled += [(0, text_in("bb", draw, 60)), (0, unknown[0]), (1, text_in("cc", draw, 60))]  # labelled wrongly
    model.calibrate(np.array([k for k, _ in labelled]), scorer.totals([text for _, text in labelled]))
    assert not model.judge(scorer.totals(unknown))[2].any()
    assert model.judge(scorer.totals([text_in(lang, draw, 25) for lang in SYLLABLES for _ in range(20)]))[2].all()


def chance(model: language.Model, word: str, at: int) -> float:
    """Probability of one character (or the end) of a word after those before it, looked up plainly."""
    grams, contexts, _ = language._hashes([word])
    p = 1 / model.characters
    for n, (keys, values, known, lower) in enumerate(model.tables, start=1):
        p *= dict(zip(known.tolist(), lower[:, 0].tolist())).get(int(contexts[n - 1][at]), 1.0)
        p += dict(zip(keys.tolist(), values[:, 0].tolist())).get(int(grams[n][at]), 0.0)
    return p


def test_probabilities_after_each_context_add_up():
    words = {"bako": 5, "balin": 2, "ko": 1, "tuko": 1, "tulin": 3}
    model = language.Model.learn({"aa": language.windows(Counter(words))})
    letters = sorted({c for word in words for c in word})
    for context in ("", "b", "ba", "bal", "tu", "zz"):
        total = sum(chance(model, context + c, len(context)) for c in letters) + chance(model, context, len(context))
        # What is missing belongs to characters that were never seen.
        assert abs(total + chance(model, context + "?", len(context)) - 1) < 1e-9
    nats = -sum(math.log(chance(model, "bako", at)) for at in range(5))
    assert abs(model.nats(["tu", "bako"])[1, 1] - nats) < 1e-9


URLS = {
    "http://a.com/x": ("a.com", "/x", "com/", "allow"),
    "https://WWW.Example.com/en/1?q=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.example.com/en/1#top": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://spam-farm.a.org/x": ("spam-farm.a.org", "/x", None, "block"),
    "http://spamless.a.org/x": ("spamless.a.org", "/x", None, "allow"),
    "http://spam.a.com/x": ("spam.a.com", "/x", "com/", "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "x\ny://b.com/\n": ("b.com", "/\n", "com/", "allow"),
}


def test_url_verdicts(spark):
    urls = [*URLS, None, "http://a.com/x"]
    pages = spark.createDataFrame([(k, url, "", "") for k, url in enumerate(urls)], "page_id long, url string, host string, token string")
    found = {row.page_id: tuple(row)[1:] for row in url_rules.judge(pages, url_rules.rules(spark, list(SITE_RULES))).collect()}
    assert len(found) == len(urls)
    for k, url in enumerate(urls):
        assert found[k] == URLS.get(url, ("", "", None, "allow")), url
    assert url_rules.judge(pages.limit(0), url_rules.rules(spark, list(SITE_RULES))).count() == 0
