"""Benchmark passages planted in made-up and given texts are found; other texts are left alone."""

from __future__ import annotations

import random
import time

from quarry.llm import queries, spaced_seeds


def test_turns_over_the_benchmark_find_the_same(spark, data_dir, monkeypatch):
    whole = queries.benchmark_leaks(spark, f"{data_dir}/sf0.01").collect()
    monkeypatch.setattr(spaced_seeds, "BLOCK_WORDS", 400)
    assert sorted(queries.benchmark_leaks(spark, f"{data_dir}/sf0.01").collect()) == sorted(whole)


def longest_overlap(text, item):
    """Length of the longest mostly equal stretch, trying every shift and every start and end."""
    best, least = 0, min(spaced_seeds.OVERLAP, len(item))
    for shift in range(-len(item), len(text)):
        same = [
            text[shift + k] == word if 0 <= shift + k < len(text) else None
            for k, word in enumerate(item)
        ]
        for start, end in ((a, b) for b in range(len(item) + 1) for a in range(b - best)):
            part = same[start:end]
            if len(part) >= least and None not in part and part[0] and part[-1]:
                if sum(part) >= spaced_seeds.SHARE * len(part):
                    best = max(best, len(part))
    return best
