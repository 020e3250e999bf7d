"""Remove passages that repeat across texts, by windows of three lines.

Three consecutive lines are one window; windows overlap. Every window that occurred before, in an
earlier document or higher up in the same one, marks its lines, and marked lines are cut out.
A long text on fewer lines is one window as a whole. Shorter repeats, such as a shared greeting or a
single heading, stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: A text with fewer lines than a window counts as one if it has at least this many words.
LEAST_WORDS = 50


def drop_repeated_lines(
    docs: DataFrame,
    window: int = WINDOW,
    least_words: int = LEAST_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with later occurrences of repeated line windows cut from ``text_col``.

    All columns and rows stay; a text whose every line repeats becomes empty. Documents rank by
    ``id_col``, then by a hash of their text. Rows equal in both count as one document and keep the
    same lines. A text with fewer lines than a window is compared as a whole with other such texts if
    it has ``least_words`` words. Shorter ones, null texts, and rows without an id stay as they are.
    Windows of blank lines only do not count.

    Windows are compared by 128 bits of hash. Occurrences are first reduced to the earliest per
    window, with a partial aggregate in each task, so a passage that a third of all documents
    share arrives as a few rows.
    """
    lines = F.split(text_col, "\n")
    rank = [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_tie")]

    def code(i):
        parts = [F.get("_lines", i + k) for k in range(window)]
        return F.when(
            F.trim(F.concat(*parts)) != "",
            F.struct(
                i.cast("int").alias("line"),
                F.xxhash64(*parts).alias("code"),
                F.xxhash64(F.lit(window), *reversed(parts)).alias("check"),
            ),
        )

    whole = F.struct(
        F.lit(0).alias("line"),
        F.xxhash64("_lines").alias("code"),
        F.xxhash64(F.size("_lines"), F.reverse("_lines")).alias("check"),
    )
    last = F.size("_lines") - window
    long_enough = F.regexp_count("_text", F.lit(r"[^ \t-\r]+")) >= least_words
    windows = (
        docs.where(F.col(id_col).isNotNull())
        .select(*rank, lines.alias("_lines"), F.col(text_col).alias("_text"))
        .where((last >= 0) | long_enough)
        .select(
            "_id",
            "_tie",
            F.explode(
                F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), code)).otherwise(
                    F.array(whole)
                )
            ).alias("w"),
        )
        .where("w is not null")
        .select("w.code", "w.check", F.struct("_id", "_tie", "w.line").alias("place"))
    )
    earliest = (
        windows.groupBy("code", "check")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    marked = (
        windows.join(earliest, ["code", "check"])
        .where("place > first")
        .groupBy("place._id", "place._tie")
        .agg(F.array_sort(F.collect_set("place.line")).alias("_marked"))
    )

    # Marked windows that touch or overlap form one cut; what stays lies between the cuts.
    cut_starts = F.filter(
        "_marked", lambda x, i: (i == 0) | (x - F.get("_marked", i - 1) > window)
    )
    cut_ends = F.transform(
        F.filter(
            "_marked",
            lambda x, i: (i == F.size("_marked") - 1) | (F.get("_marked", i + 1) - x > window),
        ),
        lambda x: x + window,
    )
    # The row travels as one value, so its columns may have any names.
    text = F.col("_row").getField(text_col)
    lines = F.split(text, "\n")
    kept = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(0)), cut_ends),
            F.concat(cut_starts, F.array(F.size(lines))),
            lambda start, end: F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))),
        )
    )
    cut = F.when(F.col("_marked").isNull(), text).otherwise(F.array_join(kept, "\n"))
    joined = docs.select(*rank, F.struct("*").alias("_row")).join(marked, ["_id", "_tie"], "left")
    return joined.select(
        *(
            (cut if name == text_col else F.col("_row").getField(name)).alias(name)
            for name in docs.columns
        )
    )
