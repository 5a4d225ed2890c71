"""Byte-pair encoding and decoding through a tokenization automaton.

A vocabulary's merges are compiled, one merge at a time, into a deterministic
automaton whose arcs are labelled with tokens and whose paths are exactly the
correct tokenizations of words. It starts with one state that accepts every
sequence of single symbols. Merging u and v into w then forbids v right after u,
lets w stand wherever u could, and lets whatever could follow v follow w; a pair
of equal symbols merges from the left, so u may not stand before the new w.

Encoding walks the automaton over a word, trying longer tokens first; the one
path that spells the word is its tokenization. Decoding emits the labels of the
arcs. The automaton depends only on the vocabulary, never on the corpus.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts

CACHE_ENTRIES = 100_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass
class Automaton:
    """Token tables and the arcs: after token t, token n may follow if its bit is set.

    ``state`` maps a token to the state it leads to and ``arc`` a token to its arc
    class; tokens that behave alike share them."""
    inner: dict[bytes, int]
    final: dict[bytes, int]
    labels: list[str]
    special: dict[str, int]
    pattern: str
    state: np.ndarray
    arc: np.ndarray
    arcs: np.ndarray
    longest: int = field(default=0)

    def __post_init__(self):
        self.longest = max(map(len, [*self.inner, *self.final]), default=1)


def compile_merges(n_tokens: int, merges: list[tuple[int, int, int]], ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``state``, ``arc`` and the packed arc table for merges (left, right, merged).

    ``ends`` marks tokens that end a word; nothing follows them, so they need no
    state. Each merge costs one copied column and at most one copied row."""
    rows = (np.cumsum(~ends) - 1).tolist()  # a token's row among those that can be followed
    merged = np.zeros(n_tokens, bool)
    merged[[w for _, _, w in merges]] = True
    base = np.flatnonzero(~merged)
    place = np.empty(n_tokens, np.int64)  # tokens in the order in which they come to exist
    place[base], place[[w for _, _, w in merges]] = np.arange(len(base)), len(base) + np.arange(len(merges))
    n_rows = int((~ends).sum())
    follow = np.zeros((n_tokens, (n_rows + 63) // 64 * 8), np.uint8)  # a bit for each token that may stand before
    first = np.zeros(follow.shape[1] * 8, np.uint8)
    first[np.array(rows)[~merged & ~ends]] = 1
    follow[:len(base)] = np.packbits(first, bitorder="little")
    spots = place.tolist()
    for now, (u, v, w) in enumerate(merges, len(base)):
        follow[now] = follow[spots[u]]
        if not ends[w]:
            old, new = rows[v], rows[w]
            bit = (follow[:now + 1, old >> 3] >> (old & 7)) & 1
            follow[:now + 1, new >> 3] |= bit << (new & 7)
        at, mask = rows[u] >> 3, np.uint8(255 ^ (1 << (rows[u] & 7)))
        follow[spots[v], at] &= mask
        if u == v:
            follow[now, at] &= mask
    arcs, arc = distinct_rows(follow)
    by_state = np.packbits(np.unpackbits(arcs, axis=1, bitorder="little", count=n_rows).T, axis=1, bitorder="little")
    by_state = np.pad(by_state, ((0, 0), (0, -by_state.shape[1] % 8)))
    states, inverse = distinct_rows(by_state)
    state = np.full(n_tokens, -1, np.int32)
    state[~ends] = inverse
    return state, arc[place].astype(np.int32), states


def distinct_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a byte table and, for each row, which of them it is."""
    keys: dict[bytes, int] = {}
    which = np.fromiter((keys.setdefault(row.tobytes(), len(keys)) for row in table), np.int64, len(table))
    first = np.full(len(keys), len(table))
    np.minimum.at(first, which, np.arange(len(table)))
    return table[first], which


def load_automaton(path: str) -> Automaton:
    """Compile the vocabulary file ``path`` (JSON, byte-level BPE with a word-end suffix)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, suffix, symbols = spec["model"], spec["model"]["end_of_word_suffix"] or "", byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in model["vocab"].items() if t not in special}
    n = max([*model["vocab"].values(), *special.values()]) + 1
    labels, ends = [""] * n, np.zeros(n, bool)
    inner, final = {}, {}
    for token, i in vocab.items():
        ended = bool(suffix) and token.endswith(suffix)
        spelled = bytes(symbols[c] for c in (token[:-len(suffix)] if ended else token))
        (final if ended else inner)[spelled] = i
        labels[i], ends[i] = token, ended
    for token, i in special.items():
        labels[i], ends[i] = token, True
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    merges = [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs]
    split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return Automaton(inner, final if suffix else inner, labels, special, split, *compile_merges(n, merges, ends))


class Encoder:
    """Encodes texts with an automaton; words seen lately are kept in a bounded cache."""

    def __init__(self, automaton: Automaton):
        self.a = automaton
        self.words: dict[str, bytes] = {}
        self.pieces = regex.compile(automaton.pattern).findall
        names = "|".join(regex.escape(t) for t in sorted(automaton.special, key=len, reverse=True))
        self.split_special = regex.compile(f"({names})").split if names else lambda text: [text]
        self.table, self.width = memoryview(automaton.arcs.reshape(-1)), automaton.arcs.shape[1]
        self.state, self.arc = automaton.state.tolist(), automaton.arc.tolist()

    def word(self, spelled: bytes) -> list[int]:
        """The tokens on the automaton's path that spells one pre-split word."""
        inner, final, longest = self.a.inner, self.a.final, self.a.longest
        table, width, state, arc, n = self.table, self.width, self.state, self.arc, len(spelled)
        path: list[int] = []
        starts: list[int] = []
        at, end, dead = 0, min(n, longest), set()
        while at < n:
            row = state[path[-1]] * width if path else None
            while end > at:
                token = (final if end == n else inner).get(spelled[at:end])
                if token is not None and (row is None or table[row + (arc[token] >> 3)] >> (arc[token] & 7) & 1) \
                        and (end, token) not in dead:
                    break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, end = end, min(n, end + longest)
            else:  # no arc leads on from here: step back and try a shorter token
                if not path:
                    raise ValueError("a symbol is missing from the vocabulary")
                dead.add((at, path.pop()))
                end, at = at - 1, starts.pop()
        return path

    def chunk(self, chunk: str) -> bytes:
        """The ids of a run of characters without white space, as 32-bit little-endian integers."""
        return np.array([i for w in self.pieces(chunk) for i in self.word(w.encode())], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids of a text, as 32-bit little-endian integers."""
        out = []
        for k, part in enumerate(self.split_special(text)):
            if k % 2:
                out.append(np.array([self.a.special[part]], "<u4").tobytes())
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for chunk in regex.split(r"\s+", part) if regex.search(r"[\x1c-\x1f]", part) else part.split():
                ids = self.words.get(chunk)
                if ids is None:
                    ids = self.chunk(chunk)
                    if len(chunk) <= 40:
                        if len(self.words) >= CACHE_ENTRIES:
                            self.words.clear()
                        self.words[chunk] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, joined by spaces as the vocabulary's library does."""
        return " ".join(map(self.a.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_AUTOMATA: dict[str, Automaton] = {}
_ENCODERS: dict[str, Encoder] = {}


def encoded(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, decode: bool = True) -> DataFrame:
    """Every document with its token ids (``ids``, 32-bit little-endian) and, if asked, ``decoded`` text.

    The kept columns (all by default) come back in ``row``. A null or empty text
    has no tokens and decodes to the empty text; texts of any length are encoded
    whole; an empty table gives an empty result. The automaton is compiled once
    and sent to the executors; its size is fixed by the vocabulary."""
    if vocabulary not in _AUTOMATA:
        _AUTOMATA[vocabulary] = load_automaton(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(_AUTOMATA[vocabulary])

    def make():
        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = Encoder(shared.value)
        encoder = _ENCODERS[vocabulary]

        def work(texts):
            ids = [encoder(t) for t in texts]
            return [ids, [encoder.decode(i) for i in ids]] if decode else [ids]
        return work

    fields = [T.StructField("ids", T.BinaryType())]
    return map_texts(docs, make, fields + [T.StructField("decoded", T.StringType())] * decode, keep)
