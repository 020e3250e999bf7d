"""The corpus operators run over whole tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    backoff_scores,
    language_evidence,
    license_index,
    line_windows,
    middle_infill,
    pivot_clusters,
    secret_scan,
    shingle_join,
    spaced_seeds,
    suffix_index,
    token_trie,
    toxic_spans,
    weak_quality,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _listing(spans, kinds: list[str] | None = None):
    """``kind:start:end`` of each span, comma-joined; only of ``kinds`` if given."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document.

    A document with fewer than 20 words, or with over 30% of its words in repeated eight-word
    windows, fails outright; the others are kept when the weighted rules find them good.
    """
    judged = weak_quality.judge_quality(_table(spark, root, "documents"))
    failed = (F.col("n_words") < 20) | weak_quality.too_repetitive()
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"),
        "quality",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, with a digest of the three basic kinds."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_listing(F.col("spans"), base), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names, and where it names the four most common ones."""
    found = license_index.find_licenses(_table(spark, root, "documents"))
    named = F.filter("licenses", lambda x: x["notice"] < len(license_index.NAMES))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with passages of three lines or more kept only where they come first."""
    return line_windows.drop_repeated_lines(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the words concerned."""
    return spaced_seeds.find_leaks(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    docs, vocabulary = _table(spark, root, "documents"), token_trie.read_vocabulary()
    return token_trie.encode_texts(docs, vocabulary, decode=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return shingle_join.link_similar(_table(spark, root, "documents"), width=4, percent=85)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How usual every document's wording is in the corpus, by a bigram model."""
    return backoff_scores.score_texts(_table(spark, root, "documents"))


def _either(**ids):
    return F.struct(*(column.cast("long").alias(name) for name, column in ids.items()))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every web page; one of ``doc_id`` and ``page_id`` is null.

    A document's source is its host; it has no markup and no address suffix.
    """
    docs = _table(spark, root, "documents")
    nothing = F.lit(None).cast("string")
    read = docs.select(
        _either(doc_id=F.col("doc_id"), page_id=F.lit(None)).alias("id"),
        "text",
        nothing.alias("declared"),
        F.col("source").alias("host"),
        nothing.alias("suffix"),
    )
    pages = language_evidence.page_evidence(_table(spark, root, "pages")).withColumn(
        "id", _either(doc_id=F.lit(None), page_id=F.col("id"))
    )
    model = language_evidence.train_text_model(docs)
    found = language_evidence.identify(read.unionByName(pages), model)
    return found.select("id.*", "lang", "probability")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once 100-byte passages stay only where they come first."""
    cut = suffix_index.cut_repeated_passages(_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_with_moved_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut to learn infilling, with digests of the result and of the text
    rebuilt from it."""
    moved = middle_infill.move_middles(_table(spark, root, "documents"))
    original = middle_infill.original_text(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with how far the vectors of each cluster are from its centre."""
    labelled, centroids = pivot_clusters.cluster_vectors(_table(spark, root, "embeddings"))
    return pivot_clusters.describe_clusters(labelled, centroids).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic. A fifth of the ids is held out: their labels are not
    learned from, so they can measure the model."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxic_spans.train_model(docs, labels.where(~held_out))
    return toxic_spans.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
