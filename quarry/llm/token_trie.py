"""Byte-level BPE encoding that shares the work of common prefixes.

The distinct words of a block of texts are visited as a trie, depth first. Each node keeps the
last token of its prefix's encoding; a child's last token follows from the tokens that end in it
and from the last token of the prefix before each, so a prefix that many words share is encoded
once. A word's encoding is read back from its path.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quarry.llm.batches import map_texts

#: Contractions, letters, digits, other characters, and white space, as byte-level BPE splits.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded words and checked token pairs kept between blocks; both start anew beyond this.
CACHE_WORDS, CACHE_PAIRS = 250_000, 300_000
#: Rank of a pair that no merge joins: after all others.
UNMERGED = (math.inf, -1)


class Vocabulary(NamedTuple):
    """Token ids by bytes, merge ranks by pair of ids, and the special tokens by their text."""

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``; by default the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    ids = {bytes(letters[c] for c in t): n for t, n in spec["model"]["vocab"].items()}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = (
            bytes(letters[c] for c in t)
            for t in (pair.split(" ") if isinstance(pair, str) else pair)
        )
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    return Vocabulary(ids, merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


class TrieEncoder:
    """Encodes words; keeps what it has learnt for the next block."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.merges, self.special = vocabulary
        self.text = {n: t for t, n in self.ids.items()}
        self.text |= {n: t.encode() for t, n in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

    def merge(self, data: bytes) -> list[int]:
        """Encode by applying merges in order of rank: the definition of BPE."""
        parts = [self.ids[data[i : i + 1]] for i in range(len(data))]
        while len(parts) > 1:
            found = [self.merges.get(pair, UNMERGED) for pair in zip(parts, parts[1:], strict=False)]
            best = min(found)
            if best is UNMERGED:
                break
            at = found.index(best)
            parts[at : at + 2] = [best[1]]
        return parts

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their texts stand side by side.

        A ``left`` of -1 stands for the start of a word: then, whether ``right`` is what its own
        text encodes to.
        """
        if len(self.pairs) >= CACHE_PAIRS:
            self.pairs.clear()
        tokens = [right] if left < 0 else [left, right]
        known = self.merge(b"".join(self.text[t] for t in tokens)) == tokens
        self.pairs[left, right] = known
        return known

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.words) + len(words) > CACHE_WORDS:
            self.words.clear()
        new = sorted((w.encode("utf-8", "replace"), w) for w in words if w not in self.words)
        token_of, text_of, apart, longest = self.ids.get, self.text, self.pairs.get, self.longest
        # Sorted words are the trie in depth-first order: last[i] holds the last token of the
        # current path's first i bytes, and a word keeps what it shares with the one before.
        path, last = b"", [-1]
        for data, word in new:
            shared = len(os.path.commonprefix((path, data)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                # Just one of the tokens that end here can be last; it is mostly a short one.
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = token_of(data[start:end])
                    if token is None:
                        continue
                    known = apart((last[start], token))
                    if known or known is None and self.follows(last[start], token):
                        last.append(token)
                        break
            path, end, tokens = data, len(data), []
            while end:
                tokens.append(last[end])
                end -= len(text_of[last[end]])
            self.words[word] = array("I", reversed(tokens)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        pieces = [
            self.marks.split(t) if self.marks and any(m in t for m in self.special) else [t]
            for t in texts
        ]
        # Every second piece is a special token's text.
        split = [
            [[p] if n % 2 else self.split.findall(p) for n, p in enumerate(parts)]
            for parts in pieces
        ]
        self.learn(set().union(*(ws for parts in split for ws in parts[::2])))
        known = self.words
        return [
            b"".join(
                self.special[ws[0]].to_bytes(4, "little")
                if n % 2
                else b"".join(map(known.__getitem__, ws))
                for n, ws in enumerate(parts)
            )
            for parts in split
        ]

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Encode every whole text: ``id_col`` and ``ids``, one row per input row.

    With ``decode``, the column ``decoded`` holds the text that the ids stand for; doing both in
    one step takes one vocabulary in memory instead of two. ``ids`` packs the token ids as little-endian unsigned 32-bit integers. A special token's text
    encodes to its id. Null and empty texts have no tokens. The vocabulary, a fixed table, is
    broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    encoder = None

    def compute(texts: list[str]) -> list[tuple]:
        # One encoder for each task, so that idle Python workers hold no caches.
        nonlocal encoder
        encoder = encoder or TrieEncoder(shared.value)
        encoded = encoder.encode(texts)
        return [(ids, encoder.decode(ids)) if decode else (ids,) for ids in encoded]

    outputs = "ids binary, decoded string" if decode else "ids binary"
    return map_texts(docs, compute, outputs, id_col, text_col)


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode packed token ids: ``id_col``, ``ids`` and ``decoded``, one row per input row.

    Special tokens give their text. Null ids decode to an empty text and stay null; ids that the
    vocabulary does not have are an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType(
        [
            encoded.schema[id_col],
            StructField("ids", BinaryType()),
            StructField("decoded", StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = TrieEncoder(shared.value).decode
        for batch in batches:
            texts = [decode(x.as_buffer() if x.is_valid else b"") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                names=schema.names,
            )

    return encoded.select(id_col, ids_col).mapInArrow(run, schema)
