"""Extracting the main text of web pages with a conditional random field.

A page is read as the sequence of its leaf blocks: runs of text between
block-level tags. A linear-chain conditional random field labels each block as
main text or not, from the tags, classes and ids around it, from its length and
share of links, and from its neighbours' labels. It is trained on pages whose
markup says which parts are main text, and decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.words import as_one_array

#: In training pages, the attribute with which an element says whether its text is main text.
LABEL = "data-main"

# Tags that don't end a block of text, tags without content, and tags whose content is never text.
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr br noscript object math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext "
    "munder munderover".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("script style template head title svg select textarea button iframe".split())
# Tags that can stand in a page's head. Any other one ends it, as its end tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
# Start tags that end an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
    "pre section table ul".split()
)
_SCOPES = frozenset("ul ol dl table body div article section".split())
#: Blocks that a page's text may have around it are told apart by these parts of class and id names.
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A leaf block: its text, the names of the elements around it, and its share of linked text."""

    text: str
    names: frozenset[str]
    linked: float
    main: bool


@dataclass
class _Element:
    tag: str
    names: frozenset[str]
    hidden: bool
    main: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", frozenset(), False, False)]
        self.count = Counter()  # open elements by tag
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = next(e for e in reversed(self.open) if e.tag not in _INLINE)
            self.blocks.append(Block(text, top.names, min(1.0, self.linked / len(text)), top.main))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _leave(self, tags: Iterable[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element with one of ``tags``, if no element of ``within`` is in between."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.count.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.count["head"] and tag not in _IN_HEAD and tag != "head":
            self._leave(("head",))
        if tag not in _INLINE:
            self.end_block()
            if tag in _ENDS_PARAGRAPH:
                self._leave(("p",), _SCOPES)
            elif tag in _CLOSES:
                self._leave(_CLOSES[tag], _SCOPES)
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        above, given = self.open[-1], dict(attrs)
        names = above.names
        if tag not in _INLINE:
            said = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role"))))
            parts = [x.lower() for x in _NAME_PART.findall(said)]
            names = names | {tag, *(f".{x}" for x in parts), *(f".{x[:4]}*" for x in parts if len(x) > 4)}
        main = given[LABEL] == "yes" if LABEL in given else above.main
        self.open.append(_Element(tag, names, above.hidden or tag in _HIDDEN, main))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if tag not in _VOID:
            self._leave((tag,), frozenset() if tag not in _INLINE else _ENDS_PARAGRAPH)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._leave(("head",))
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.linked += len(data) if self.count["a"] else 0


def read_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in page order; broken markup is read as far as it makes sense."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def _text_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return (
        f"words {min(words.bit_length(), 7)}",
        f"linked {int(block.linked * 3.99)}",
        "sentence" if block.text[-1] in ".!?…:\"'”" else "no sentence",
        "copyright" if "©" in block.text else "no copyright",
    )


@dataclass
class BlockModel:
    """Weights for main text of each feature, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray
    _known: dict[frozenset[str], float] = field(default_factory=dict, repr=False)

    def score(self, block: Block) -> float:
        around = self._known.get(block.names)
        if around is None:
            around = sum(self.weights.get(name, 0.0) for name in sorted(block.names))
            if len(self._known) < 100_000:
                self._known[block.names] = around
        return around + sum(self.weights.get(x, 0.0) for x in _text_features(block))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable sequence of labels."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other = main = 0.0
        origins = []
        for i, block in enumerate(blocks):
            if i:
                origins.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += self.score(block)
        labels = [main > other] if blocks else []
        for origin in reversed(origins):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def train(pages: Iterable[str], rounds: int = 200, penalty: float = 0.5) -> BlockModel:
    """Fit a model to pages that label their elements with the attribute ``data-main``, "yes" or "no".

    Maximises the likelihood of the labels, less a quadratic penalty on the
    weights, by gradient steps over all pages at once. The caller bounds the
    number of pages; a few thousand are plenty.
    """
    sequences = [blocks for html in pages if (blocks := read_blocks(html))]
    if not sequences:
        raise ValueError("no labelled page has any text")
    index: dict[str, int] = {}
    features, owners, places = [], [], []
    width = max(map(len, sequences))
    truth = np.zeros((len(sequences), width), np.int64)
    for i, blocks in enumerate(sequences):
        for j, block in enumerate(blocks):
            truth[i, j] = block.main
            for name in (*block.names, *_text_features(block)):
                features.append(index.setdefault(name, len(index)))
                owners.append(i * width + j)
    features, owners = np.array(features), np.array(owners)
    lengths = np.array(list(map(len, sequences)))
    inside = np.arange(width) < lengths[:, None]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[:, :-1][inside[:, 1:]], truth[:, 1:][inside[:, 1:]]), 1)
    weights, steps = np.zeros(len(index)), np.zeros((2, 2))
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, steps)]
    for turn in range(1, rounds + 1):
        scores = np.bincount(owners, weights[features], truth.size).reshape(truth.shape)
        chance, expected = _marginals(scores, steps, lengths)
        missing = ((truth - chance) * inside).ravel()
        slopes = (np.bincount(features, missing[owners], len(index)) - penalty * weights, pairs - expected - penalty * steps)
        for value, slope, (mean, square) in zip((weights, steps), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return BlockModel({name: float(weights[i]) for name, i in index.items()}, steps)


def _marginals(scores: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's probability of being main text, and the expected number of each pair of labels."""
    pages, width = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    forward, backward = np.empty_like(local), np.zeros_like(local)
    forward[:, 0] = local[:, 0]
    for j in range(1, width):
        forward[:, j] = local[:, j] + np.logaddexp.reduce(forward[:, j - 1, :, None] + steps, axis=1)
    for j in range(width - 2, -1, -1):
        onward = np.logaddexp.reduce(steps + (local + backward)[:, j + 1, None, :], axis=2)
        backward[:, j] = np.where((j + 1 < lengths)[:, None], onward, 0)
    total = np.logaddexp.reduce(forward[np.arange(pages), lengths - 1], axis=1)
    chance = np.exp(np.minimum(forward[:, :, 1] + backward[:, :, 1] - total[:, None], 0))
    both = forward[:, :-1, :, None] + steps + (local + backward)[:, 1:, None, :] - total[:, None, None, None]
    inside = np.arange(1, width) < lengths[:, None]
    return chance, np.exp(np.minimum(both, 0))[inside].sum(axis=0)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; returns page_id, url, text and n_chars.
    White space within a block becomes one space, and blocks are joined in
    page order by one space. A null or empty page has an empty text. Repeated
    rows each get a row.
    """

    def extract(batches):
        for batch in batches:
            texts = []
            for html in as_one_array(batch["html"]):
                blocks = read_blocks(html.as_py())
                texts.append(" ".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
