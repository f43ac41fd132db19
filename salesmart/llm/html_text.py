"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is cut into leaf blocks: runs of text between block-level tags.  Each block is described by
the tags, classes and ids above it and by its text, and the field labels the blocks of a page in one
go as main text or not, so that a block's neighbours count too.  It is trained on labelled pages by
the exact gradient of their likelihood, and pages are decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices

# Tags that begin and end a block of their own.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p
    pre section select summary table tbody td textarea tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head iframe noscript object script select style svg template textarea title".split())
# Any other tag ends a head whose end tag is omitted.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())
# An opening tag ends open elements of its own kind, as the HTML standard lets authors omit these end tags.
ENDS_OPEN = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")


class Element:
    """An open element: its tag and the words of its class, id and role, and the element around it.

    Blocks share the elements above them, so a page takes memory in proportion to its length, however deeply it is nested.
    """

    __slots__ = ("tag", "names", "new", "above")

    def __init__(self, tag: str, names: tuple[str, ...], new: tuple[str, ...], above: Element | None):
        self.tag, self.names, self.above = tag, names, above
        self.new = new  # names that no element further out has

    def __iter__(self) -> Iterator[str]:
        """All different names of this element and those around it."""
        element: Element | None = self
        while element:
            yield from element.new
            element = element.above


PAGE = Element("", ("",), (), None)


@dataclass
class Block:
    """A leaf block: its text, the innermost element that is open around it, and link letters."""

    text: str
    path: Element
    linked: int


class BlockReader(HTMLParser):
    """Collects the visible leaf blocks of one page, however broken its markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        # Where in ``open`` the elements of each tag are, and the blocks; and how many elements have each name.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.open_blocks: list[int] = []
        self.named: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = self.links = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.open[-1] if self.open else PAGE, self.linked))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            # A paragraph cannot hold another block.
            while (inner := self.innermost_block()) == "p" or inner in ENDS_OPEN.get(tag, ()):
                self.leave(inner)
        words = {w for name, value in attrs if name in ("class", "id", "role") for w in _NAME.findall((value or "").lower())}
        names = (tag, *(f".{w}" for w in sorted(words)))
        new = tuple(name for name in names if not self.named[name])
        self.named.update(names)
        self.places[tag].append(len(self.open))
        if tag in BLOCK_TAGS:
            self.open_blocks.append(len(self.open))
        self.open.append(Element(tag, names, new, self.open[-1] if self.open else None))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def end_head(self) -> None:
        """Close an open head, unless another hidden element inside it is still open."""
        if self.hidden == 1 and self.places["head"]:
            self.end_block()
            self.leave("head")

    def innermost_block(self) -> str | None:
        return self.open[self.open_blocks[-1]].tag if self.open_blocks else None

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.places[tag]:
            self.leave(tag)

    def finish(self) -> None:
        """Take in what a cut-off page leaves unread."""
        super().close()
        self.end_block()

    def leave(self, tag: str) -> None:
        """Close elements from the innermost outwards up to ``tag``; an inline end tag stays inside its block.

        The end tag of a hidden element closes it with all that it holds.
        """
        at = self.places[tag][-1]
        if tag not in BLOCK_TAGS | HIDDEN_TAGS and self.open_blocks and self.open_blocks[-1] >= at:
            return
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self.open_blocks.pop()
            self.named.subtract(element.names)
            self.hidden -= element.tag in HIDDEN_TAGS
            self.links -= element.tag == "a"

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.finish()
    return reader.blocks


def path_features(path: Element) -> tuple[str, ...]:
    """What stands above a block: each tag and each word of a class, id or role, and the last of them."""
    return (*(f"in {name}" for name in path), f"last {path.names[-1]}")


def text_features(block: Block) -> tuple[str, ...]:
    """Length in words, share of link text and last character of a block."""
    share = min(1.0, block.linked / len(block.text))
    last = block.text[-1]
    return (f"words {min(7, (block.text.count(' ') + 1).bit_length())}", f"links {round(4 * share)}",
            f"ends {last if last in '.!?:' else 'open'}")


@dataclass
class BlockField:
    """Weights of the conditional random field: features by label, and label pairs in sequence."""

    index: dict[str, int]
    emit: np.ndarray  # features x 2
    step: np.ndarray  # label before x label
    begin: np.ndarray

    def __post_init__(self) -> None:
        self.weights = {name: tuple(self.emit[i].tolist()) for name, i in self.index.items()}

    def score(self, features: Iterable[str], start: tuple[float, float] = (0.0, 0.0)) -> tuple[float, float]:
        """``start`` and the weights of some features; unknown ones have none."""
        x, y = start
        for name in features:
            if weight := self.weights.get(name):
                x, y = x + weight[0], y + weight[1]
        return x, y

    def score_paths(self, blocks: list[Block]) -> Iterator[tuple[float, float]]:
        """Summed weights of what stands above each block; each element is added once to the sum of those around it."""
        sums: dict[Element | None, tuple[float, float]] = {None: (0.0, 0.0)}
        for block in blocks:
            element, inner = block.path, []
            while element not in sums:
                inner.append(element)
                element = element.above
            for element in reversed(inner):
                sums[element] = self.score([f"in {name}" for name in element.new], sums[element.above])
            yield self.score([f"last {block.path.names[-1]}"], sums[block.path])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (a, b), back = self.begin.tolist(), []
        (stay_a, to_b), (to_a, stay_b) = self.step.tolist()
        for at, (block, above) in enumerate(zip(blocks, self.score_paths(blocks))):
            x, y = self.score(text_features(block), above)
            if at:
                back.append((int(b + to_a > a + stay_a), int(a + to_b <= b + stay_b)))
                a, b = max(a + stay_a, b + to_a), max(a + to_b, b + stay_b)
            a, b = a + x, b + y
        labels = [int(b > a)]
        for before in reversed(back):
            labels.append(before[labels[-1]])
        return [bool(k) for k in reversed(labels)]


def train_field(pages: list[tuple[list[Block], list[bool]]], rounds: int = 60, rate: float = 0.3,
                shrink: float = 1e-3) -> BlockField:
    """Maximise the likelihood of the labels by gradient steps scaled per weight (Adagrad).

    Forward and backward sums, over all pages at once, give the exact expected feature counts.
    """
    pages = [page for page in pages if page[0]]
    listed = [[{*path_features(b.path), *text_features(b)} for b in blocks] for blocks, _ in pages]
    names = sorted({f for page in listed for features in page for f in features})
    index = {f: i for i, f in enumerate(names)}
    longest = max(map(len, listed), default=0)
    has = np.zeros((longest, len(pages), len(names)))
    real = np.zeros((longest, len(pages), 1))
    truth = np.zeros((longest, len(pages), 2))
    for p, (page, (_, labels)) in enumerate(zip(listed, pages)):
        for i, (features, label) in enumerate(zip(page, labels)):
            has[i, p, [index[f] for f in features]] = 1
            truth[i, p, int(label)] = real[i, p] = 1
    weights = [np.zeros((len(names), 2)), np.zeros((2, 2)), np.zeros(2)]
    squares = [np.full_like(w, 1e-6) for w in weights]
    flat = has.reshape(-1, len(names))
    for _ in range(rounds if pages else 0):
        emit_weights, step, begin = weights
        emit = (flat @ emit_weights).reshape(longest, len(pages), 2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        ahead[0] += begin
        for i in range(1, longest):
            moved = np.logaddexp.reduce(ahead[i - 1][:, :, None] + step, axis=1) + emit[i]
            ahead[i] = np.where(real[i] > 0, moved, ahead[i - 1])  # a page that has ended keeps its sums
        for i in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(step + (emit[i + 1] + behind[i + 1])[:, None, :], axis=2)
            behind[i] = np.where(real[i + 1] > 0, moved, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        wrong = (truth - np.exp(ahead + behind - total)) * real
        pairs = np.exp(ahead[:-1, :, :, None] + step + (emit + behind)[1:, :, None, :] - total[:, :, None]) * real[1:, :, :, None]
        seen = truth[:-1, :, :, None] * truth[1:, :, None, :]
        slopes = [flat.T @ wrong.reshape(-1, 2), (seen - pairs).sum(axis=(0, 1)), wrong[0].sum(axis=0)]
        for w, g, s in zip(weights, slopes, squares):
            g -= shrink * len(pages) * w
            s += g * g
            w += rate * g / np.sqrt(s)
    return BlockField(index, *weights)


def extract_text(pages: DataFrame, model: BlockField, key: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for every row: the main text blocks in page order, joined by a blank.

    A null, empty or wholly secondary page has an empty text.  White space inside a block becomes one
    blank and character references are decoded; nothing is cut off.  Repeated rows and null keys are
    kept; other columns are not returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for page in batch["html"].to_pylist():
                blocks = page_blocks(page)
                texts.append(" ".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
