"""Language-model scores against plain counting, and languages against their labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarry.llm import language_evidence, queries


def plain_scores(texts: dict, order: int) -> dict:
    def grams(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [
            tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)
        ]
        return words, Counter(found)

    read = {d: grams(t) for d, t in texts.items()}
    total = sum((c for _, c in read.values()), Counter())
    n_all = sum(len(w) for w, _ in read.values())
    out = {}
    for d, (words, own) in read.items():

        def score(words, own, context, word):
            seen = total[(*context, word)] - own[(*context, word)]
            if not context:
                return (seen or 0.4) / max(1, n_all - len(words))
            if seen > 0:
                return seen / (total[context] - own[context])
            return 0.4 * score(words, own, context[1:], word)

        logs = [
            math.log(score(words, own, tuple(words[max(0, i - order + 1) : i]), w))
            for i, w in enumerate(words)
        ]
        out[d] = (len(words), sum(logs) / len(logs) if logs else None)
    return out


def test_languages_of_given_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = queries.languages(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("doc_id", "lang as meant")
    pages = spark.read.parquet(f"{root}/pages.parquet").selectExpr(
        "page_id", "regexp_extract(url, '//[^/]*/([a-z]+)/', 1) as meant"
    )
    for table, key in ((docs, "doc_id"), (pages, "page_id")):
        right = [r["lang"] == r["meant"] for r in found.join(table, key).collect()]
        assert len(right) == table.count() and sum(right) / len(right) > 0.97


def test_each_kind_of_evidence(spark):
    # The hosts and texts below are made up.
    english, french = "the cat and the dog with them", "le chat et le chien avec eux"
    labelled = [(english, "en"), (french, "fr")] * 20
    model = language_evidence.train_text_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    data = [(n, french, None, "un.example.fr", "fr") for n in range(50)]
    data += [(n, english, None, "one.example.com", "com") for n in range(50, 100)]
    data += [
        (100, None, None, "un.example.fr", "fr"),
        (101, "", "", "new.example.fr", "fr"),
        (102, "", "FR".lower(), None, None),
        (103, "", "xx", "one.example.com", "com"),
        (104, french, "en", "one.example.com", "com"),
        (104, None, None, None, None),
    ]
    schema = "id int, text string, declared string, host string, suffix string"
    evidence = spark.createDataFrame(data, schema)
    found = language_evidence.identify(evidence, model).collect()
    assert len(found) == len(data)
    lang = {r["id"]: r["lang"] for r in found if r["id"] != 104}
    assert [lang[n] for n in (0, 60, 100, 101, 102, 103)] == ["fr", "en", "fr", "fr", "fr", "en"]
    assert language_evidence.identify(evidence.where("id < 0"), model).collect() == []
    untrained = language_evidence.identify(evidence, ([], None)).collect()
    assert {r["lang"] for r in untrained} == {None}


def test_page_text(spark):
    html = "<html lang='de'><script>var t='<p>';</script><p class=x>Ein&amp;Wort</p>\n</html>"
    page = spark.createDataFrame(
        [(1, "https://me@Www.Example.de:80/x", html), (2, None, None)],
        "page_id int, url string, html string",
    )
    first, second = language_evidence.page_evidence(page).collect()
    assert first["text"].split() == ["Ein", "Wort"] and first["declared"] == "de"
    assert (first["host"], first["suffix"]) == ("www.example.de", "de")
    assert second["text"] is None
