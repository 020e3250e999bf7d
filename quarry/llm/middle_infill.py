"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into lines, and two cuts between lines part it into prefix, middle and suffix. The
middle moves to the end, behind marks that tell the parts apart. A hash of the id draws the cuts
and the order of the parts, so a repeated run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.batches import text_runs

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
OUTPUTS = "n_lines long, form string, prefix_chars long, middle_chars long, output string"


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list]:
    """Number of lines of each text, and the arrays of prefixes, middles and suffixes.

    A line keeps its line break. ``first`` and ``second`` are any non-negative integers; their
    remainders by the number of possible cuts say after how many lines to cut.
    """
    lists = pc.split_pattern(texts, "\n")
    parent = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    pieces = pc.list_flatten(lists)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    ordinal = np.arange(len(pieces)) - starts[parent]
    # What follows the last line break is a line only if it is not empty.
    final = ordinal == sizes[parent] - 1
    lines = pc.binary_join_element_wise(pieces, pc.if_else(pa.array(final), "", "\n"), "")
    unfinished = pc.not_equal(pieces.filter(pa.array(final)), "").to_numpy(zero_copy_only=False)
    n_lines = sizes - 1 + unfinished
    cuts = np.stack([first % (n_lines + 1), second % (n_lines + 1)])
    role = (ordinal >= cuts.min(axis=0)[parent]).astype(np.int8)
    role += ordinal >= cuts.max(axis=0)[parent]
    parts = []
    for wanted in range(3):
        chosen = role == wanted
        ends = np.cumsum(np.bincount(parent[chosen], minlength=len(texts)))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, lines.filter(pa.array(chosen)))
        parts.append(pc.binary_join(lists, ""))
    return n_lines, parts


def move_middles(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged: ``form`` is ``spm`` if the suffix comes first, else
    ``psm``. The others, empty texts and texts that hold a mark themselves stay as they are, with
    form ``plain`` and null lengths. One row per input row; a null text counts as empty, a null id
    as an empty one. Rows with equal ids are cut by the same draws. No other columns are read.
    """
    ident = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), ident), 256)
    first, second, third, fourth = (
        F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    )
    form = (
        F.when(third % 100 >= percent, "plain")
        .when(fourth % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(OUTPUTS).fields])

    def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: pa.Array) -> list:
        n_lines, (prefix, middle, suffix) = cut_lines(texts, first, second)
        plain = pc.or_(pc.equal(form, "plain"), pc.equal(texts, ""))
        for mark in marks:
            plain = pc.or_(plain, pc.match_substring(texts, mark))
        before = pc.binary_join_element_wise(marks[0], prefix, "")
        after = pc.binary_join_element_wise(marks[1], suffix, "")
        psm = pc.equal(form, "psm")
        moved = pc.binary_join_element_wise(
            pc.if_else(psm, before, after), pc.if_else(psm, after, before), marks[2], middle, ""
        )
        lengths = [
            pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
            for part in (prefix, middle)
        ]
        return [
            pa.array(n_lines, pa.int64()),
            pc.if_else(plain, "plain", form),
            *lengths,
            pc.if_else(plain, texts, moved),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_runs(batch.column(1)):
                ids, _, first, second, form = batch.slice(start, len(texts)).columns
                columns = rearrange(texts, first.to_numpy(), second.to_numpy(), form)
                yield pa.RecordBatch.from_arrays([ids, *columns], names=schema.names)
                start += len(texts)

    text = F.coalesce(text_col, F.lit(""))
    return docs.select(id_col, text, first, second, form).mapInArrow(run, schema)


def original_text(
    output: Column, form: Column, marks: tuple[str, str, str] = MARKS
) -> Column:
    """The text that ``move_middles`` made ``output`` of, from that and its form alone."""
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
