"""Find toxic words in texts, and score whole texts by them.

A linear-chain conditional random field tags every word as toxic or not, from its beginning, the
word itself and the tags beside it. Only whole texts are labelled, so words of toxic texts that clean
texts hardly use are labelled toxic first; the field learns from those. Forward-backward marginals
give each word's probability of being toxic, and what they add up to gives the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.batches import text_runs

#: About so many labelled texts, of at most so many bytes each, train the model on the driver.
TRAINING_TEXTS, TRAINING_BYTES = 4_000, 20_000
#: Lengths of the word beginnings that count as features, in characters; None is the whole word.
BEGINNINGS = (4, 5, 6, 7, None)
#: Evidence, in nats, that a feature must give for toxic texts beyond chance.
EVIDENCE = 8.0
SPANS = "array<struct<start:long,end:long>>"


@dataclass
class Words:
    """The words of several texts, one after the other; the texts are numbered from 0."""

    words: pa.Array
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

    Starts and ends count code points of their own text.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pc.ascii_lower(texts))
    data = np.frombuffer(pc.binary_join(whole, "\n")[0].as_buffer() or b"", np.uint8)
    kept = (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[kept]))
    )
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64)
    text = np.searchsorted(begins, first, side="right") - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    before = points[begins[text]]
    return Words(words, text, points[first] - before, points[last] - before)


def beginnings(words: pa.Array, length: int | None) -> pa.Array:
    """The first ``length`` characters of each word; null for words that are not longer."""
    if length is None:
        return words
    longer = pc.greater(pc.utf8_length(words), length)
    return pc.if_else(longer, pc.utf8_slice_codeunits(words, 0, length), None)


def marginals(toxic: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple:
    """Probability of each word being toxic, and expected number of each pair of neighbouring tags.

    ``toxic`` is each word's score for that tag, ``first`` tells the words that begin a text, and
    ``steps`` has the scores of going from one tag to the next. The words are laid out in columns;
    one pass multiplies each column's matrices, so that all columns can then be walked at once.
    """
    n = len(toxic)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    rows = int(np.ceil(np.sqrt(n)))
    columns = -(-n // rows)

    def laid_out(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([values, np.ones(rows * columns - n)])
        return padded.reshape(columns, rows).T

    # Axes: row, tag before, tag, column. A text's first word follows on from nothing.
    local = np.empty((rows, 2, 2, columns))
    begins = laid_out(first) > 0
    for before, after in np.ndindex(2, 2):
        local[:, before, after] = np.where(begins, 1, np.exp(steps[before, after]))
    local[:, :, 1] *= laid_out(np.exp(np.clip(toxic, -30, 30)))[:, None]

    product = local[0].copy()
    for step in local[1:]:
        product = product[:, 0, None] * step[0] + product[:, 1, None] * step[1]
        product /= product[0, 0] + product[1, 1]
    ahead, behind = np.ones((2, columns)), np.ones((2, columns))
    for c in range(1, columns):
        ahead[:, c] = ahead[:, c - 1] @ product[:, :, c - 1]
        ahead[:, c] /= ahead[:, c].sum()
        behind[:, -c - 1] = product[:, :, -c] @ behind[:, -c]
        behind[:, -c - 1] /= behind[:, -c - 1].sum()

    left, right = np.empty((rows, 2, columns)), np.empty((rows, 2, columns))
    for r in range(rows):
        left[r] = ahead
        ahead = ahead[0] * local[r, 0] + ahead[1] * local[r, 1]
        ahead /= ahead[0] + ahead[1]
    for r in reversed(range(rows)):
        right[r] = behind
        behind = local[r, :, 0] * behind[0] + local[r, :, 1] * behind[1]
        behind /= behind[0] + behind[1]
    local *= left[:, :, None]
    local *= right[:, None]
    local /= local.sum(axis=(1, 2), keepdims=True)
    chances = (local[:, 0, 1] + local[:, 1, 1]).T.ravel()[:n]
    inner = ~begins.T.ravel()[:n]
    pairs = [local[:, i, j].T.ravel()[:n][inner].sum() for i, j in np.ndindex(2, 2)]
    return chances, np.reshape(pairs, (2, 2))


def starts_text(text: np.ndarray) -> np.ndarray:
    return np.diff(text, prepend=-1) != 0


@dataclass
class ToxicityModel:
    """What scoring needs: features with their weights, tag changes, and how texts are judged."""

    features: list[pa.Array] = field(default_factory=lambda: [pa.array([], pa.string())] * len(BEGINNINGS))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    judge: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0, 0, 0]))

    def lookup(self, words: pa.Array) -> np.ndarray:
        """Positions in ``weights`` of each word's features; 0 stands for none."""
        found, base = [], 1
        for length, known in zip(BEGINNINGS, self.features, strict=True):
            place = pc.index_in(beginnings(words, length), known, skip_nulls=True)
            found.append(pc.fill_null(pc.add(place, base), 0).to_numpy(zero_copy_only=False))
            base += len(known)
        return np.stack(found, axis=1)

    def tag(self, words: Words) -> np.ndarray:
        """Probability of each word being toxic."""
        coded = words.words.dictionary_encode()
        bias = self.weights[0]
        each = self.weights.copy()
        each[0] = 0
        scores = bias + each[self.lookup(coded.dictionary)].sum(axis=1)
        toxic = scores[coded.indices.to_numpy(zero_copy_only=False)]
        return marginals(toxic, starts_text(words.text), self.steps)[0]


def text_measures(words: Words, toxic: np.ndarray, n: int) -> np.ndarray:
    """Of each of ``n`` texts: 1, log number of words, log expected toxic words, highest chance."""
    size = np.bincount(words.text, minlength=n)
    expected = np.bincount(words.text, toxic * (toxic > 0.1), minlength=n)
    highest = np.zeros(n)
    np.maximum.at(highest, words.text, toxic)
    return np.stack([np.ones(n), np.log1p(size), np.log(expected + 0.01), highest], axis=1)


def logistic(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def telling_features(words: Words, labels: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
    """Features that toxic texts have far more often than chance, and the words labelled toxic.

    A word of a toxic text is labelled toxic if most texts with one of its features are toxic. Toxic
    texts count only as far as the word before differs, so a passage copied into many of them does
    not make its words suspect.
    """
    share = labels.mean()
    coded = words.words.dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.where(starts_text(words.text), len(coded.dictionary), np.roll(word, 1))
    in_toxic = labels[words.text] == 1
    suspect = np.zeros(len(word), bool)
    features = []
    for length in BEGINNINGS:
        groups = beginnings(coded.dictionary, length).dictionary_encode()
        group = pc.fill_null(groups.indices, -1).to_numpy(zero_copy_only=False)
        group = group.astype(np.int64)[word]
        size = len(groups.dictionary)

        def count_distinct(chosen: np.ndarray, other: np.ndarray) -> np.ndarray:
            chosen = chosen & (group >= 0)
            values = int(other.max(initial=0)) + 1
            pairs = pc.unique(pa.array(group[chosen] * values + other[chosen])).to_numpy()
            return np.bincount(pairs // values, minlength=size)

        toxic = count_distinct(in_toxic, words.text)
        toxic = np.minimum(toxic, count_distinct(in_toxic, before))
        n = toxic + count_distinct(~in_toxic, words.text)
        rate = toxic / n
        with np.errstate(divide="ignore", invalid="ignore"):
            clean = np.where(rate < 1, (n - toxic) * np.log((1 - rate) / (1 - share)), 0)
            evidence = np.where(rate > share, toxic * np.log(rate / share) + clean, 0)
        telling = evidence >= EVIDENCE
        features.append(groups.dictionary.filter(pa.array(telling)))
        suspect |= np.append(telling & (rate > 0.5), False)[group]
    return features, suspect & in_toxic


def ascend(weights: np.ndarray, slope, rounds: int) -> np.ndarray:
    """Climb a concave function by its slope; each weight's stride adapts to sign changes."""
    stride, last = np.full(weights.shape, 0.1), np.zeros(weights.shape)
    for _ in range(rounds):
        now = slope(weights)
        turn = np.sign(now * last)
        stride = np.clip(stride * np.choose(turn.astype(int) + 1, [0.5, 1, 1.2]), 1e-6, 1)
        last = np.where(turn < 0, 0, now)
        weights = weights + np.sign(last) * stride
    return weights


def fit_model(texts: pa.Array, labels: np.ndarray, rounds: int = 25) -> ToxicityModel:
    """Learn from texts and their labels, 1 for toxic and 0 for clean.

    Without texts of both kinds nothing can be learned, and the model finds nothing toxic.
    """
    model = ToxicityModel()
    if len(set(labels.tolist())) < 2:
        return model
    words = find_words(texts)
    model.features, tags = telling_features(words, labels)
    coded = words.words.dictionary_encode()
    found = model.lookup(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
    # Texts without any such feature could only repeat that most words are clean.
    useful = np.bincount(words.text, found.any(axis=1), minlength=len(texts))[words.text] > 0
    found, tags, first = found[useful], tags[useful], starts_text(words.text[useful])
    size = 1 + sum(map(len, model.features))
    row, column = np.nonzero(found)
    place = found[row, column]
    tagged = np.bincount(place, tags[row], minlength=size)
    tagged[0] = tags.sum()
    both = tags[:-1].astype(int) * 2 + tags[1:]
    changes = np.bincount(both[~first[1:]], minlength=4)

    def slope(weights: np.ndarray) -> np.ndarray:
        own, steps = weights[:size], weights[size:].reshape(2, 2)
        scores = own[0] + np.bincount(row, own[place], minlength=len(found))
        toxic, pairs = marginals(scores, first, steps)
        expected = np.bincount(place, toxic[row], minlength=size)
        expected[0] = toxic.sum()
        return np.concatenate([tagged - expected, changes - pairs.ravel()]) - 0.1 * weights

    weights = ascend(np.zeros(size + 4), slope, rounds)
    model.weights, model.steps = weights[:size], weights[size:].reshape(2, 2)
    measures = text_measures(words, model.tag(words), len(texts))

    def judge_slope(weights: np.ndarray) -> np.ndarray:
        return (labels - logistic(measures @ weights)) @ measures - 0.01 * weights

    model.judge = ascend(np.zeros(measures.shape[1]), judge_slope, 300)
    return model


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    texts: int = TRAINING_TEXTS,
    largest: int = TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to at most ``texts`` labelled rows, those with the smallest hash of their id.

    ``labels`` has ids and labels, 1 for toxic and 0 for clean. Rows without id, text or label and
    texts of over ``largest`` bytes do not take part.
    """
    given = labels.select(id_col, F.col(label_col).cast("int").alias("_toxic")).dropna()
    picked = given.orderBy(F.xxhash64(id_col), "_toxic").limit(texts)
    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    rows = rows.where(F.octet_length("_text") <= largest).join(F.broadcast(picked), id_col)
    order = (F.xxhash64(id_col), F.xxhash64("_text"), "_toxic")
    found = rows.orderBy(*order).limit(texts).select("_text", "_toxic").toArrow().combine_chunks()
    text, label = (pa.concat_arrays(column.chunks) for column in found.columns)
    return fit_model(text, label.to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (probability that the text is toxic) and ``spans``, its toxic words.

    A span is a run of neighbouring words that are each toxic rather than not; ``start`` and ``end``
    count code points, the end excluded. One row per input row; a null text counts as empty, and
    texts without words score like a text in which nothing was found. No other columns are read.
    """
    schema = StructType(
        [docs.schema[id_col], *StructType.fromDDL(f"score double, spans {SPANS}").fields]
    )

    def score(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        toxic = model.tag(words)
        scores = logistic(text_measures(words, toxic, len(texts)) @ model.judge)
        marked = toxic >= 0.5
        joined = np.zeros(len(marked), bool)
        joined[1:] = marked[1:] & marked[:-1] & ~starts_text(words.text)[1:]
        begins = np.flatnonzero(marked & ~joined)
        ends = np.flatnonzero(marked & ~np.append(joined[1:], False)) if len(marked) else begins
        spans = pa.StructArray.from_arrays(
            [pa.array(words.start[begins]), pa.array(words.end[ends])], ["start", "end"]
        )
        counts = np.bincount(words.text[begins], minlength=len(texts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return [pa.array(scores), pa.ListArray.from_arrays(offsets, spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_runs(batch.column(1)):
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *score(texts)], names=schema.names)
                start += len(texts)

    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(run, schema)
