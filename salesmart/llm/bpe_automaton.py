"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state and an arc for every byte.  Each merge (u, v) -> w then adds
one gadget: the path u, v is cut, and an arc labelled w joins the state before u to the state
after v.  What remains after the last merge is exactly the set of correct tokenizations: one path
for each text.  A state is named by the token that led to it, and a state made by a gadget keeps a
link to the one it was copied from instead of a copy of its 50,000 arcs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.batches import int_lists, list_slices, text_slices

# White space as Unicode defines it, which is what pre-tokenizers split at.
SPACE = "\t-\r \x85\xa0  -     　"
# Stretches that no token crosses: a word with the blank before it, or white space that stands
# before the last blank of a run.
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Encoded stretches that a worker remembers before it forgets those that it has not met lately.
REMEMBERED = 200_000
# A run of these after a letter, at the end of a stretch, is a word of its own for the pre-tokenizer.
MARKS = ".,;:!?%$#*&|-)"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeAutomaton:
    """Token automaton of an ordered merge list.

    ``labels`` maps each token's characters to its id; ``merges`` lists pairs of such strings.
    """

    def __init__(self, labels: dict[str, int], merges: list[tuple[str, str]]):
        size = max(labels.values()) + 1
        self.made = [-1] * size  # number of the gadget that made a token; -1 for bytes
        self.first = [0] * size  # the two tokens that a gadget joined
        self.second = [0] * size
        self.cuts: dict[int, int] = {}  # packed pair of tokens -> gadget that cut the path
        self.open: dict[int, bool] = {}  # packed pair -> whether the finished automaton has the arc
        self.labels = {c: labels[c] for c in byte_alphabet() if c in labels}
        for number, (u, v) in enumerate(merges):
            self._add_gadget(number, u, v, labels[u + v])
        self.size = [0] * size
        self.shorter = [-1] * size  # the longest other token that a token begins with; -1 if there is none
        self.spelling: dict = {}  # a tree of characters; each leads to (deeper characters, longest token so far or -1)
        for label, token in sorted(self.labels.items(), key=lambda x: len(x[0])):
            node, longest = self.spelling, -1
            for c in label[:-1]:
                node, longest = node.setdefault(c, ({}, longest))
            node[label[-1]] = ({}, token)
            self.size[token], self.shorter[token] = len(label), longest

    def _add_gadget(self, number: int, u: str, v: str, token: int) -> None:
        first, second = self.labels.get(u), self.labels.get(v)
        if first is None or second is None or not self._arc(first, second, number):
            return  # no text ever takes u and then v, so there is no path to replace
        self.cuts[first << 32 | second] = number
        if u + v not in self.labels:
            self.labels[u + v] = token
            self.made[token], self.first[token], self.second[token] = number, first, second

    def _arc(self, state: int, token: int, before: int = 1 << 62) -> bool:
        """Whether ``token`` can follow ``state`` once all gadgets numbered under ``before`` are in."""
        cuts, made = self.cuts, self.made
        while True:
            if cuts.get(state << 32 | token, before) < before:
                return False
            a, b = made[state], made[token]
            if a > b:
                before, state = a, self.second[state]
            elif b > a:
                # One more: in a row of equal tokens the first two merge, not the last two.
                before, token = b + 1, self.first[token]
            elif a < 0:
                return True
            else:
                before, state, token = a, self.second[state], self.first[token]

    def encode(self, word: str) -> list[int]:
        """Ids of the only path that spells ``word``.

        The longest arc is tried first.  Every prefix has one path at most, so a position from which
        no arc leads on is never entered again, and the time grows with the length of the word.
        """
        known, size, shorter, n = self.open, self.size, self.shorter, len(word)
        ids: list[int] = []
        untried: list[int] = []  # for each step taken, the next shorter arc
        dead: set[int] = set()
        at, token = 0, None
        while at < n:
            if token is None:
                node, token = self.spelling, -1
                for c in word[at:]:
                    entry = node.get(c)
                    if entry is None:
                        break
                    node, token = entry
            while token >= 0:
                follows = True
                if ids:
                    step = ids[-1] << 32 | token
                    follows = known.get(step)
                    if follows is None:
                        follows = known[step] = self._arc(ids[-1], token)
                if follows and at + size[token] not in dead:
                    ids.append(token)
                    untried.append(shorter[token])
                    at, token = at + size[token], None
                    break
                token = shorter[token]
            else:
                dead.add(at)
                at, token = at - size[ids.pop()], untried.pop()
        return ids


class TextCoder(dict):
    """Encodes texts by a byte-level tokenizer file; as a dict, it remembers stretches."""

    def __init__(self, file: str):
        super().__init__()
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(spec["model"]["vocab"], merges)
        # Words are split without the vocabulary, which the automaton holds already.
        splitter = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.split = Tokenizer.from_str(json.dumps(splitter)).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.earlier: dict[str, bytes] = {}  # what was remembered before; stretches met again come back from here

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        if len(self.automaton.open) >= 2 * REMEMBERED:
            self.automaton.open.clear()
        if out := self.earlier.get(stretch):
            self[stretch] = out
            return out
        word = stretch.rstrip(MARKS)
        if not word.removeprefix(" ").isalpha():
            ids = [i for part, _ in self.split(stretch) for i in self.automaton.encode(part)]
        elif len(word) < len(stretch):
            out = self[word] + self[stretch[len(word):]]
            self[stretch] = out
            return out
        else:
            ids = self.automaton.encode(word.encode().decode("latin-1").translate(self.alphabet))
        self[stretch] = out = array("i", ids).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers."""
        if not self.special or not any(mark in text for mark in self.special):
            return b"".join([self[s] for s in STRETCH.findall(text)])
        return b"".join(np.array([self.special[part]], dtype="<i4").tobytes() if part in self.special
                        else b"".join([self[s] for s in STRETCH.findall(part)]) for part in self.marks.split(text))


@cache
def coder(tokenizer_file: str) -> TextCoder:
    """The coder of one worker process, which keeps what it has encoded between tasks."""
    return TextCoder(tokenizer_file)


@cache
def token_bytes(tokenizer_file: str) -> pa.BinaryArray:
    """The bytes that each token stands for, at the place of its id; null where there is no token."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    value = {c: b for b, c in enumerate(byte_alphabet())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    known = {i: bytes(value[c] for c in s) for s, i in spec["model"]["vocab"].items() if s not in special}
    known |= {i: s.encode() for s, i in special.items()}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())


def spell(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of ids; null lists give an empty text, bytes that are no valid UTF-8 become U+FFFD."""
    parts = tokens.take(ids.flatten())
    if parts.null_count:
        raise ValueError("ids that the tokenizer file does not have")
    # The bytes of the parts lie one after another, so a text begins where its first part does.
    _, starts, data = parts.buffers()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.frombuffer(starts, np.int32)[np.concatenate([[0], ends])]
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", errors="replace") for t in texts.to_pylist()], pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids`` (array of int) for every row, as the tokenizer file encodes its text.

    A null or empty text has no ids.  Strings of special tokens inside a text become these tokens.
    Repeated rows and null keys are kept; other columns are not returned.  ``tokenizer_file`` is a
    byte-level BPE file that every executor can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(tokenizer_file)
        for batch in text_slices(batches, "text"):
            coded = [code.encode(t) for t in batch["text"].to_pylist()]
            ends = np.cumsum([len(c) // 4 for c in coded])
            yield pa.record_batch([batch["doc_id"], int_lists(np.frombuffer(b"".join(coded), "<i4"), ends)],
                                  names=["doc_id", "ids"])

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``text`` that the arc labels of the ids spell.

    Null ids give an empty text; bytes that are no valid UTF-8 become U+FFFD.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_file)
        for part in list_slices(batches, "ids"):
            yield pa.record_batch([part["doc_id"], part["ids"], spell(part["ids"], tokens)], names=["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
