"""Toxic words and texts: marginals against all taggings, spans in place, held-out accuracy."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import queries, toxic_spans


@pytest.mark.parametrize("seed", range(4))
def test_marginals_match_all_taggings(seed):
    rng = np.random.default_rng(seed)
    sizes = [3, 1, 5, 2, 7][: seed + 1]
    toxic = rng.normal(0, 2, sum(sizes))
    steps = rng.normal(0, 1, (2, 2))
    first = np.concatenate([np.arange(n) == 0 for n in sizes])
    expected, pairs = [], np.zeros((2, 2))
    for own in np.split(toxic, np.cumsum(sizes)[:-1]):
        taggings = np.array(list(itertools.product((0, 1), repeat=len(own))))
        score = taggings @ own
        score += steps[taggings[:, :-1], taggings[:, 1:]].sum(axis=1)
        chance = np.exp(score) / np.exp(score).sum()
        expected += (chance @ taggings).tolist()
        for p, tags in zip(chance, taggings, strict=True):
            np.add.at(pairs, (tags[:-1], tags[1:]), p)
    found, found_pairs = toxic_spans.marginals(toxic, first, steps)
    assert np.allclose(found, expected) and np.allclose(found_pairs, pairs)


def labelled_texts(n=400):
    """Made-up texts; every fourth holds two words of an invented family of insults."""
    rng = np.random.default_rng(5)
    data = []
    for i in range(n):
        words = [f"{a}{b}" for a, b in rng.choice(list("abcdefghij"), (30, 2))]
        if i % 4 == 0:
            for place in (4, 20):
                words[place] = f"Grumblo{rng.choice(['x', 'yy', 'zed'])}"
        data.append((i, " ".join(words), int(i % 4 == 0)))
    return data


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame(labelled_texts(8), "doc_id long, text string, toxic int")
    for labels in (table.where("false"), table.where("toxic = 0"), table.where("toxic = 1")):
        model = toxic_spans.train_model(table, labels)
        assert {r["score"] < 0.5 for r in toxic_spans.score_toxicity(table, model).collect()} == {
            True
        }


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = queries.toxic_documents(spark, root).where("held_out")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    pairs = scored.join(labels, "doc_id").select("predicted", "toxic").collect()
    caught = [p for p, t in pairs if t == 1]
    blamed = [p for p, t in pairs if t == 0]
    assert sum(caught) / len(caught) > 0.85 and sum(blamed) / len(blamed) < 0.01
