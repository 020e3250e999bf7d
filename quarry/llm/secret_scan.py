"""Find secrets in texts with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over the trigrams that every match
must contain. Blocks of texts get an inverted index of those trigrams; a rule's query intersects
and unites its postings, and only the texts left are searched with the expression itself. A rule
without mandatory trigrams is run over every text.
"""

from __future__ import annotations

import itertools
import re
from re import _constants as sre
from re import _parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.batches import map_texts

#: A set of literal strings larger than this is cut into its trigrams instead of growing on.
MAX_STRINGS = 64
SPANS = "spans array<struct<kind: string, start: int, end: int>>"


class Rule(NamedTuple):
    """One kind of secret: matches of ``pattern`` whose last group has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    any_case: bool = False


#: Assignments of passwords and tokens, cloud access keys, and long hexadecimal keys.
BASE_RULES = [
    Rule(
        "assign",
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        least=6,
        any_case=True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
]
#: Private keys, signed web tokens, and the tokens of code hosts and chat services.
MORE_RULES = [
    Rule("private_key", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)"),
    Rule("web_token", r"(eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+)"),
    Rule("host_token", r"(gh[pousr]_[A-Za-z0-9]{36,})"),
    Rule("chat_token", r"(xox[abprs]-[A-Za-z0-9-]{10,})"),
]
ALL_RULES = BASE_RULES + MORE_RULES


def _both(left, right):
    """The query that needs both queries; None asks for nothing."""
    if left is None or right is None:
        return left or right
    return ("and", left, right)


def _trigram_query(strings):
    """The query met by every text that contains one of ``strings``."""
    wanted = []
    for s in strings:
        if len(s) < 3:
            return None
        wanted.append(frozenset(s[i : i + 3] for i in range(len(s) - 2)))
    return ("any", frozenset(wanted))


def _literals(item):
    """(strings the item can match, or None if too many; the query it implies)."""
    op, arg = item
    if op is sre.LITERAL:
        return {chr(arg).lower()}, None
    if op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
        return {chr(c).lower() for _, c in arg}, None
    if op is sre.SUBPATTERN:
        return _sequence(arg[3])
    if op is sre.BRANCH:
        parts = [_sequence(branch) for branch in arg[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), None
        queries = [q if s is None else _trigram_query(s) for s, q in parts]
        return None, None if None in queries else ("or", *queries)
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
        least, most, inner = arg
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, None
        if least and strings is not None:
            return None, _trigram_query(strings)
        return None, query if least else None
    return None, None


def _sequence(items):
    strings, query, whole = {""}, None, True
    for item in items:
        more, implied = _literals(item)
        query = _both(query, implied)
        if more is not None and len(more) * len(strings) <= MAX_STRINGS:
            strings = {a + b for a, b in itertools.product(strings, more)}
            continue
        query, whole = _both(query, _trigram_query(strings)), False
        strings = more if more is not None else {""}
    return (strings, None) if whole else (None, _both(query, _trigram_query(strings)))


def trigram_query(pattern: str):
    """The Boolean trigram query of a regular expression, or None if any text may match.

    Trigrams are in lower case, as is the index, so the query holds for either case. The result
    nests ``("and", a, b)``, ``("or", a, b, ...)`` and ``("any", sets)``, which is met when all
    trigrams of one of the sets occur.
    """
    strings, query = _sequence(_parser.parse(pattern))
    return query if strings is None else _trigram_query(strings)


def _trigrams(query) -> set[str]:
    if query is None:
        return set()
    if query[0] == "any":
        return set().union(*query[1])
    return set().union(*(_trigrams(q) for q in query[1:]))


class TrigramIndex:
    """Postings (ascending text numbers) of chosen trigrams over a block of texts."""

    def __init__(self, trigrams: set[str]):
        self.names = sorted(t for t in trigrams if t.isascii())
        self.slots = np.zeros(1 << 24, np.uint16)
        for n, t in enumerate(self.names, 1):
            self.slots[int.from_bytes(t.encode(), "big")] = n
        self.postings: dict[str, np.ndarray] = {}

    def build(self, texts: list[str]) -> None:
        # Two zero bytes part the texts, so no trigram reaches from one into the next.
        encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        data = np.frombuffer(b"\0\0".join(encoded) + b"\0\0", np.uint8)
        codes = data[:-2].astype(np.uint32) << 16
        codes |= data[1:-1].astype(np.uint32) << 8
        codes |= data[2:]
        slots = self.slots[codes]
        places = np.flatnonzero(slots)
        ends = np.cumsum([len(e) + 2 for e in encoded])
        owners = np.searchsorted(ends, places, side="right")
        pairs = np.unique(slots[places].astype(np.int64) * len(texts) + owners)
        which, owners = np.divmod(pairs, len(texts))
        cuts = np.searchsorted(which, np.arange(1, len(self.names) + 2))
        self.postings = {
            t: owners[cuts[n] : cuts[n + 1]] for n, t in enumerate(self.names)
        }

    def texts(self, query) -> np.ndarray:
        """Numbers of the texts that meet ``query``."""
        if query[0] == "any":
            found = []
            for trigrams in query[1]:
                lists = sorted((self.postings[t] for t in trigrams if t.isascii()), key=len)
                left = lists[0]
                for more in lists[1:]:
                    left = np.intersect1d(left, more, assume_unique=True)
                found.append(left)
            return np.unique(np.concatenate(found))
        parts = [self.texts(q) for q in query[1:]]
        if query[0] == "and":
            return np.intersect1d(*parts, assume_unique=True)
        return np.unique(np.concatenate(parts))


def _scanner(rules: list[Rule]):
    """A function from a block of texts to one list of spans per text."""
    queries = [trigram_query(r.pattern) for r in rules]
    searches = [re.compile(r.pattern, re.A | (re.I if r.any_case else 0)) for r in rules]
    index = TrigramIndex(set().union(*(_trigrams(q) for q in queries)))

    def scan(texts: list[str]) -> list[tuple]:
        index.build(texts)
        found: list[list] = [[] for _ in texts]
        for n, (rule, query, search) in enumerate(zip(rules, queries, searches, strict=True)):
            for i in range(len(texts)) if query is None else index.texts(query).tolist():
                for m in search.finditer(texts[i]):
                    if m.end(1) - m.start(1) >= rule.least:
                        found[i].append((m.start(), n, m.end()))
        return [
            ([{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(spans)],)
            for spans in found
        ]

    return scan


def find_secrets(
    docs: DataFrame,
    rules: list[Rule] = ALL_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Secrets in every text: ``id_col`` and ``spans``, one row per input row.

    A span has its rule's kind, its start and its exclusive end in code points; spans are sorted
    by start, then by the order of ``rules``. Matches of one rule do not overlap. Null and empty
    texts have no spans; repeated rows are each scanned.
    """
    scan = None

    def compute(texts: list[str]) -> list[tuple]:
        nonlocal scan
        scan = scan or _scanner(rules)
        return scan(texts)

    return map_texts(docs, compute, SPANS, id_col, text_col)
