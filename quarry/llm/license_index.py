"""Find licence notices through a positional index of their rarest words.

One pass over the corpus counts how many texts have each word of the notices' key phrases. The
index then lists every notice under the two words of its key phrase that the fewest texts have,
each with its offset. A text's own words are looked up there: the places of one word and those of
the other, moved back by their offsets, have in common where the notice can start. Only there is
the key phrase compared word by word, and the rest of the notice measured. All of it is column
expressions, and no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import license_texts as texts

#: ASCII characters that part words; everything else belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence notice: its label, the phrase it must have, and its whole text if longer."""

    label: str
    key: str
    text: str = ""


#: The names by which texts mostly state their licence.
NAMES = [
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
]
#: Well-known notices, and further licence names.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining", texts.MIT),
    Notice("isc", "permission to use copy modify and or distribute this software", texts.ISC),
    Notice("bsd", "redistribution and use in source and binary forms", texts.BSD),
    Notice("boost", "to any person or organization obtaining a copy of the software", texts.BOOST),
    Notice("zlib", "to alter it and redistribute it freely", texts.ZLIB),
    Notice("unlicense", "this is free and unencumbered software", texts.UNLICENSE),
    Notice("apache", "under the apache license version", texts.APACHE),
    Notice("gpl", "under the terms of the gnu general public license", texts.GPL),
    Notice("mpl", "subject to the terms of the mozilla public license", texts.MPL),
    Notice("bsd", "bsd license"),
    Notice("mpl", "mozilla public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("cc-by", "creative commons attribution"),
]


def _notice_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _text_words(text_col: str) -> Column:
    lower = F.lower(F.coalesce(text_col, F.lit("")))
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _array(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words))


def count_texts(docs: DataFrame, notices: list[Notice], text_col: str = "text") -> dict[str, int]:
    """How many texts have each word of the notices' key phrases; words that none has are left out."""
    vocabulary = sorted({w for n in notices for w in _notice_words(n.key)})
    present = F.array_intersect(_array(vocabulary), _text_words(text_col))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}  # at most one row per key word


def _index(notices: list[Notice], frequency: Mapping[str, int]) -> tuple[Column, list[str]]:
    """One posting per notice: its two rarest key words with their offsets, and what to verify.

    Also returns the words under which the index lists something.
    """
    postings, listed = [], set()
    for number, notice in enumerate(notices):
        key = _notice_words(notice.key)
        text = _notice_words(notice.text) or key
        before = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        offsets = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))
        first, second = offsets[0], offsets[min(1, len(key) - 1)]
        listed |= {key[first], key[second]}
        postings.append(
            F.struct(
                F.lit(number).alias("notice"),
                F.lit(notice.label).alias("label"),
                F.lit(key[first]).alias("first"),
                F.lit(first).alias("first_offset"),
                F.lit(key[second]).alias("second"),
                F.lit(second).alias("second_offset"),
                _array(key).alias("key"),
                F.lit(before).alias("before"),
                _array(text).alias("text"),
            )
        )
    return F.array(*postings), sorted(listed)


def find_licenses(
    docs: DataFrame,
    notices: list[Notice] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices in every whole text: ``id_col``, ``n_words`` and ``licenses``.

    ``licenses`` lists (notice, label, start, coverage) in order of start: the notice's number in
    ``notices``, its label, the 0-based word where its key phrase starts, and the share of the
    notice's words found in place, 1.0 for one that is there in full. Words are compared in lower
    case. Null and empty texts have no words and no notices; every input row gives one row.
    """
    notices = notices or NAMES + NOTICES
    index, listed = _index(notices, count_texts(docs, notices, text_col))

    # Each step is a column of its own, so that the next ones read it instead of repeating it.
    split = docs.select(id_col, _text_words(text_col).alias("_words"))
    places = F.filter(
        F.transform(
            "_words",
            lambda w, i: F.when(w.isin(listed), F.struct(w.alias("word"), i.alias("at"))),
        ),
        lambda p: p.isNotNull(),
    )
    placed = split.select(id_col, "_words", places.alias("_places"))

    def starts(word: Column, offset: Column) -> Column:
        same = F.filter("_places", lambda p: p["word"] == word)
        return F.transform(same, lambda p: p["at"] - offset)

    def has_key(posting: Column, start: Column) -> Column:
        size = F.size(posting["key"])
        return (start >= 0) & (F.slice("_words", F.greatest(start, F.lit(0)) + 1, size) == posting["key"])

    def found(posting: Column, start: Column) -> Column:
        text = posting["text"]
        in_place = F.filter(
            F.transform(text, lambda w, i: w == F.get("_words", start - posting["before"] + i)),
            lambda same: same,
        )
        return F.struct(
            posting["notice"].alias("notice"),
            posting["label"].alias("label"),
            start.cast("long").alias("start"),
            (F.size(in_place) / F.size(text)).alias("coverage"),
        )

    def matches(posting: Column) -> Column:
        common = F.array_intersect(
            starts(posting["first"], posting["first_offset"]),
            starts(posting["second"], posting["second_offset"]),
        )
        verified = F.filter(common, lambda start: has_key(posting, start))
        return F.transform(verified, lambda start: found(posting, start))

    hits = F.when(F.size("_places") > 0, F.flatten(F.transform(index, matches)))
    nothing = F.array().cast("array<struct<notice:int,label:string,start:bigint,coverage:double>>")
    return placed.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.array_sort(
            F.coalesce(hits, nothing),
            lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
            .otherwise(F.signum(a["notice"] - b["notice"]))
            .cast("int"),
        ).alias("licenses"),
    )
