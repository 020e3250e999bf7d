"""Scans of single texts against plain versions that follow the definitions word by word."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from quarry.llm import  queries


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_quality_verdicts_on_labelled_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = queries.document_quality(spark, root).join(labels, "doc_id")
    rows_ = judged.select("kept", "base_failed", labels["quality"] == 1).collect()
    judged = [(kept, good) for kept, failed, good in rows_ if not failed]
    assert sum(kept == good for kept, good in judged) / len(judged) > 0.98
