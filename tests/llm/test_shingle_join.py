"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm import components, shingle_join


def shingles(text: str, width: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    n = max(1, len(words) - width + 1)
    return {tuple(words[i : i + width]) for i in range(n)} if words else set()


def expected(texts: dict, width: int, percent: int) -> dict:
    sets = {d: shingles(t or "", width) for d, t in texts.items()}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y), 1):
                if 100 * len(x & y) >= percent * len(x | y):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


def near_copies(rng, n, words, changes):
    text = [f"w{rng.randrange(400)}" for _ in range(words)]
    for _ in range(n):
        copy = list(text)
        for _ in range(rng.randrange(changes + 1)):
            copy[rng.randrange(words)] = f"c{rng.randrange(5000)}"
        yield " ".join(copy)


@pytest.mark.parametrize("largest, width", [(0, 1), (255, 1), (256, 2), (70_000, 4), (2**40, 8)])
def test_counters_travel_in_few_bytes(largest, width):
    counts = np.arange(shingle_join.CHUNK) % 200 % (largest + 1)
    counts[5] = largest
    packed = shingle_join._pack(counts)
    assert len(packed) == width * len(counts)
    assert (shingle_join._unpack(packed) == counts).all()


def test_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g"
    data = [(1, text), (1, text), (3, text), (None, text), (4, "")]
    docs = spark.createDataFrame(data, "doc_id int, text string")
    got = sorted(map(tuple, shingle_join.link_similar(docs).collect()), key=str)
    assert got == [(1, 3, 1), (1, 3, 1), (3, 3, 1), (4, 0, 4), (None, 3, None)]
    assert shingle_join.link_similar(docs.where("doc_id > 9")).collect() == []


def test_long_path_of_edges(spark):
    steps = list(range(0, 300, 3))
    edges = list(zip(steps[1:], steps, strict=False)) + [(1, 2), (2, 2), (7, 7)]
    random.Random(5).shuffle(edges)
    got = components.connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert dict(map(tuple, got)) == dict.fromkeys(steps, 0) | {1: 1, 2: 1}
