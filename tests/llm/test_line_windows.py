"""Repeated line windows against a plain version over all texts at once."""

from __future__ import annotations

import re

import pytest

from quarry.llm import line_windows


def expected(texts: dict) -> dict:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        lines = text.split("\n") if text is not None else []
        marked = set()
        if len(lines) < 3 and len(re.findall(r"[^ \t-\r]+", text or "")) >= 50:
            if tuple(lines) in seen:
                marked = set(range(len(lines)))
            seen.add(tuple(lines))
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip(" "):
                if window in seen:
                    marked |= {i, i + 1, i + 2}
                seen.add(window)
        kept = [line for i, line in enumerate(lines) if i not in marked]
        out[doc_id] = "\n".join(kept) if marked else text
    return out


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}


def test_repeated_ids_and_empty_table(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame(
        [(1, text), (1, text), (2, text), (None, text)], "doc_id int, text string"
    )
    got = sorted(line_windows.drop_repeated_lines(docs).collect(), key=str)
    assert got == [(1, text), (1, text), (2, ""), (None, text)]
    assert line_windows.drop_repeated_lines(docs.where("doc_id > 9")).collect() == []


def test_columns_may_have_any_name(spark):
    names = ["_id", "_marked", "_tie", "_row", "place", "line", "code", "a.b"]
    data = [(n, "a\nb\nc\nd", *(f"{name}{n}" for name in names)) for n in range(2)]
    docs = spark.createDataFrame(data, ["doc_id", "text", *names])
    got = sorted(line_windows.drop_repeated_lines(docs).collect())
    assert got == [data[0], (1, "", *data[1][2:])]
