"""Tell the language of texts and pages by weighing several kinds of evidence.

The characters of a text speak for each language; so may a language declared in a page's markup.
What is usual on the page's host is the prior: a host with few pages leans on hosts with the same
address suffix, and those on the corpus as a whole. The posterior joins them all by Bayes' rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.session import cut_lineage

#: Hashed runs of three bytes that the text model tells apart.
FEATURES = 1 << 15
#: About so many labelled texts train the model.
TRAINING_TEXTS = 20_000
#: A text's evidence counts as much as that of at most this many independent characters.
INDEPENDENT = 100
#: How often a declared language is right, and how many pages a broader prior weighs.
DECLARED_RIGHT, PRIOR_PAGES = 0.9, 5.0


def _features(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    data = data.astype(np.uint32)
    codes = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)
    return codes >> np.uint32(17)


def train_text_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TRAINING_TEXTS
) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of each feature, from about ``texts`` labelled rows.

    Rows are picked by a hash of their text. Each task adds up its counts per language, so the
    table has a fixed size.
    """
    rows = labelled.select(text_col, lang_col).dropna()
    every = max(1, round(rows.count() / texts))
    rows = rows.where(F.pmod(F.xxhash64(text_col), F.lit(every)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                own += np.bincount(_features(text), minlength=FEATURES)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(used), pa.string()),
                    "feature": pa.array(used, pa.int32()),
                    "n": pa.array(own[used], pa.int64()),
                }
            )

    counted = rows.mapInArrow(count, "lang string, feature int, n long")
    found = counted.groupBy("lang", "feature").agg(F.sum("n")).collect()
    langs = sorted({r["lang"] for r in found})
    table = np.full((len(langs), FEATURES), 0.5)
    for lang, feature, n in found:
        table[langs.index(lang), feature] += n
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def page_text(html: Column) -> Column:
    """What a reader sees of a page: no scripts, styles, tags or character references."""
    body = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(body, r"(?s)<[^>]*>|&#?\w+;", " ")


def page_evidence(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id``, ``text``, ``declared``, ``host`` and ``suffix`` of pages with ``url`` and ``html``."""
    declared = F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return pages.select(
        F.col(id_col).alias("id"),
        page_text(F.col("html")).alias("text"),
        F.lower(declared).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


def identify(evidence: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Language of every row of ``evidence``: ``id``, ``lang``, ``probability``.

    ``evidence`` has ``id``, ``text``, ``declared``, ``host`` and ``suffix``; any of them can be
    null or empty, which then says nothing. Without any evidence the corpus-wide prior decides. An
    untrained model has no languages and gives null. Every row gives one row.
    """
    langs, table = model
    if not langs:
        return evidence.select(
            "id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability")
        )
    shared = evidence.sparkSession.sparkContext.broadcast(table)

    def weigh(texts: list[str]) -> list[tuple]:
        rows = []
        for text in texts:
            used = _features(text) if text.strip() else np.zeros(0, np.int64)
            logs = shared.value[:, used].sum(axis=1)
            logs *= min(1.0, INDEPENDENT / max(1, len(used)))
            rows.append(((logs - logs.max()).tolist(),))
        return rows

    def blank(name: str) -> Column:
        return F.coalesce(name, F.lit("")).alias(name)

    kept = F.struct("id", blank("declared"), blank("host"), blank("suffix")).alias("key")
    read = map_texts(evidence.select(kept, "text"), weigh, "logs array<double>", "key")
    wrong = (1 - DECLARED_RIGHT) / max(1, len(langs) - 1)
    names = F.array(*(F.lit(x) for x in langs))
    says = F.when(
        F.array_contains(names, F.col("key.declared")),
        F.transform(
            names,
            lambda x: F.when(x == F.col("key.declared"), DECLARED_RIGHT).otherwise(wrong),
        ),
    ).otherwise(F.array_repeat(F.lit(1.0), len(langs)))
    likely = F.zip_with("logs", says, lambda a, b: F.exp(a) * b)

    def shares(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.transform(values, lambda v: v / total)

    scored = cut_lineage(read.select("key.*", likely.alias("likely")))
    mass = [F.sum(F.get(shares(F.col("likely")), k)).alias(f"m{k}") for k in range(len(langs))]
    hosts = scored.groupBy("suffix", "host").agg(*mass, F.count("*").alias("n"))

    def pooled(rows: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(f"m{k}").alias(f"m{k}") for k in range(len(langs))]
        return rows.groupBy(*keys).agg(*sums, F.sum("n").alias("n"))

    def smoothed(broader: Column) -> Column:
        own = F.array(*(F.col(f"m{k}") for k in range(len(langs))))
        return F.zip_with(
            own, broader, lambda m, p: (m + PRIOR_PAGES * p) / (F.col("n") + PRIOR_PAGES)
        )

    total = pooled(hosts).first()
    even = 1 / len(langs)
    overall = F.array(
        *(
            F.lit(((total[f"m{k}"] or 0) + PRIOR_PAGES * even) / ((total["n"] or 0) + PRIOR_PAGES))
            for k in range(len(langs))
        )
    )
    suffixes = pooled(hosts, "suffix").select("suffix", smoothed(overall).alias("broader"))
    priors = hosts.join(suffixes, "suffix").select(
        "suffix", "host", smoothed(F.col("broader")).alias("prior")
    )
    posterior = shares(F.zip_with("likely", "prior", lambda a, b: a * b))
    best = reduce(
        lambda a, b: F.greatest(a, b),
        [F.struct(F.get("posterior", k), F.lit(x).alias("lang")) for k, x in enumerate(langs)],
    )
    judged = scored.join(priors, ["suffix", "host"]).withColumn("posterior", posterior)
    return judged.select("id", best.alias("best"), F.array_max("posterior").alias("probability")).select(
        "id", "best.lang", "probability"
    )
