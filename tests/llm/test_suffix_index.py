"""Repeated passages against a plain search over every 100-byte string."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import queries, suffix_index


def expected(texts: dict) -> dict:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                cut[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(c for c, gone in zip(data, cut, strict=True) if not gone)
        spans = sum(gone and not (i and cut[i - 1]) for i, gone in enumerate(cut))
        out[doc_id] = (len(data), sum(cut), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, root, texts):
    got = queries.documents_without_repeated_passages(spark, root).collect()
    assert len(got) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in got} == expected(texts)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(suffix_index, "BLOCK_CHARS", 20_000)
    monkeypatch.setattr(suffix_index, "RANGE_CHARS", 50_000)
    monkeypatch.setattr(suffix_index, "PIECE", 700)


def test_repeated_ids_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    data = [(1, text), (1, text), (None, text), (None, None)]
    docs = spark.createDataFrame(data, "doc_id int, text string")
    got = suffix_index.cut_repeated_passages(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], bytes(r["kept"])) for r in got) == [
        ("1", 150, b""),
        ("1", 150, text.encode()),
        ("None", 0, b""),
        ("None", 150, text.encode()),
    ]
    assert suffix_index.cut_repeated_passages(docs.where("doc_id > 9")).collect() == []
