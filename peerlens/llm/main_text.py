"""The main text of web pages, by a conditional random field over their blocks.

A page is read as the sequence of its leaf blocks, the pieces of text between
block-level tags. Each block has features: the tags, classes and ids around it,
how much of the page's text lies in the same container, and the look of its own
text. A linear-chain conditional random field, trained on labelled pages, gives
every block a score and neighbouring blocks a tie; the best labelling of the whole
page is found with the Viterbi algorithm.

Pages are read in time proportional to their length, however deeply elements are
nested and however broken the tags are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .labelled_pages import labelled_pages

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style template noscript svg math iframe object canvas textarea select title".split())
# What stands between these tags is text up to the end tag, whatever it looks like.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements that hold text or lists and tables of it; all others count as containers.
_TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th caption".split())
# A start tag of the first kind ends an open element of the same row.
_SIBLINGS = {t: row for row in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in row}
# End tags of other elements do not close these.
_CELLS = frozenset("td th caption table".split())
_TABLE = _CELLS | {"tr", "thead", "tbody", "tfoot"}

_NAME = re.compile("[a-z]+")
# A tag up to its end; a quoted value may hold anything. Nothing is tried twice.
_TAG = re.compile(r"""</?+([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>)))*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")


def _pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """A page as text (``"", text, ""``), start tags (``"<", name, attributes``) and end tags (``"/", name, ""``).

    As in browsers, a comment, tag or script that never ends takes the rest of the page.
    """
    at, end = 0, len(html)
    while at < end:
        start = html.find("<", at)
        if start < 0:
            start = end
        if start > at:
            yield "", unescape(html[at:start]), ""
        after = html[start + 1 : start + 3]
        if html.startswith("<!--", start):
            at = html.find("-->", start + 2) + 3
            if at < 3:
                return
        elif after[:1].isalpha() and after[0].isascii() or after[:1] == "/" and after[1:].isalpha() and after.isascii():
            tag = _TAG.match(html, start)
            if tag is None:
                return
            name, at = tag[1].lower(), tag.end()
            if after[0] == "/":
                yield "/", name, ""
                continue
            yield "<", name, tag[2]
            if name in _RAW:
                close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                if close is None:
                    return
                at = close.start()
        elif after[:1] in ("!", "?", "/") and after:
            at = html.find(">", start) + 1
            if at < 1:
                return
        else:
            if start < end:
                yield "", "<", ""
            at = start + 1


@dataclass(frozen=True)
class Block:
    text: str
    features: tuple[str, ...]
    main: bool  # carries, or lies in, an element with the attribute data-main


@dataclass
class _Element:
    tag: str
    features: list[str]
    hidden: bool
    main: bool
    container: int


class _Reader:
    """Collects the leaf blocks of a page; of the features around a block, only the ``known`` ones."""

    def __init__(self, known: Container[str] | None) -> None:
        self.known = known
        self.blocks: list[tuple[str, tuple[str, ...], bool, int]] = []
        self.open = [_Element("", [], False, False, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in self.open the elements of each tag are
        self.around: dict[str, int] = {}  # features of open elements, with the number of elements that have them
        self.sizes = [0]  # characters of text in each container, not those in containers inside it
        self.parts: list[str] = []
        self.linked = self.in_link = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            own = self.open[-1]
            length = len(text)
            look = (
                "own:" + own.tag,
                f"length:{min(length.bit_length(), 9)}",
                f"links:{min(3, 4 * self.linked // length)}",
                "ends:" + ("stop" if text[-1] in ".!?:\"'" else "open"),
            )
            if "©" in text:
                look += ("copyright",)
            self.sizes[own.container] += length
            self.blocks.append((text, (*self.around, *look), own.main, own.container))
        self.parts, self.linked = [], 0

    def close(self, depth: int) -> None:
        """End the elements from ``depth`` on."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.places[element.tag].pop()
            for feature in element.features:
                self.around[feature] -= 1
                if not self.around[feature]:
                    del self.around[feature]

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE:
            self.in_link += tag == "a"
            return
        if tag == "br":
            self.parts.append(" ")
            return
        self.end_block()
        self.in_link = 0
        if tag in _VOID:
            return
        last = self.open[-1].tag
        if tag in _SIBLINGS and last in _SIBLINGS[tag] or last == "p" or tag == "body" and last == "head":
            self.close(len(self.open) - 1)
        outer = self.open[-1]
        features, main = {"in:" + tag}, outer.main
        for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
            if name.lower() in ("class", "id", "role"):
                features |= {"named:" + word for word in _NAME.findall("".join(values).lower())}
            main = main or name == "data-main"
        kept = [f for f in sorted(features) if self.known is None or f in self.known]
        for feature in kept:
            self.around[feature] = self.around.get(feature, 0) + 1
        container = outer.container
        if tag not in _TEXTUAL:
            container = len(self.sizes)
            self.sizes.append(0)
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, kept, outer.hidden or tag in _HIDDEN, main, container))

    def end(self, tag: str) -> None:
        if tag in _INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        self.end_block()
        place = self.places[tag][-1] if self.places.get(tag) else 0
        if tag not in _TABLE and any(self.places[cell][-1] > place for cell in _CELLS if self.places.get(cell)):
            return
        if place:
            self.close(place)

    def text(self, text: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(text)
            if self.in_link:
                self.linked += len(text)


def blocks_of(html: str, known: Container[str] | None = None) -> list[Block]:
    """The visible leaf blocks of a page in page order, white space made single and trimmed.

    ``known`` limits the features of surrounding elements to those that a model has.
    """
    reader = _Reader(known)
    for kind, value, attributes in _pieces(html):
        if kind == "<":
            reader.start(value, attributes)
        elif kind:
            reader.end(value)
        else:
            reader.text(value)
    reader.end_block()
    total = max(1, sum(reader.sizes))
    share = [f"share:{min(3, 8 * size // total)}" for size in reader.sizes]
    return [Block(text, (*features, share[container]), main) for text, features, main, container in reader.blocks]


@dataclass(frozen=True)
class ChainModel:
    """Log-odds of belonging to the main text: per feature, and for each pair of neighbouring labels."""

    weights: dict[str, float]
    ties: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.ties
        out = inside = 0.0
        steps = []
        for position, block in enumerate(blocks):
            score = sum(map(self.weights.get, block.features, repeat(0.0)))
            if position:
                from_out, from_in = inside + leave <= out + stay_out, inside + stay_in < out + enter
                steps.append((not from_out, not from_in))
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            inside += score
        label, labels = inside > out, []
        for step in reversed(steps):
            labels.append(label)
            label = step[label]
        return [*labels, label][::-1] if blocks else []


def train(pages: list[str], steps: int = 300, penalty: float = 0.000001) -> ChainModel:
    """Fit the field to pages whose main elements carry ``data-main``, by gradient ascent on the likelihood.

    All pages advance together through the forward and backward sums, padded to
    the longest.
    """
    chains = [blocks for blocks in map(blocks_of, pages) if blocks]
    names = sorted({f for blocks in chains for b in blocks for f in b.features})
    place = {name: i for i, name in enumerate(names)}
    longest = max(map(len, chains))
    truth, real = np.zeros((2, longest, len(chains)))
    for c, blocks in enumerate(chains):
        truth[: len(blocks), c], real[: len(blocks), c] = [b.main for b in blocks], 1
    there, total = real > 0, real.sum()
    seen = np.zeros((int(total), len(names)), np.float32)
    for row, (t, c) in enumerate(np.argwhere(there)):
        seen[row, [place[f] for f in chains[c][t].features]] = 1
    pairs = real[1:]
    known = np.array([[((truth[:-1] == a) * (truth[1:] == b) * pairs).sum() for b in (0, 1)] for a in (0, 1)])

    weights, ties = np.zeros(len(names)), np.zeros((2, 2))
    moments = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        score = np.zeros((*truth.shape, 2))
        score[there, 1] = seen @ weights.astype(np.float32)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, longest):
            moved = np.logaddexp(ahead[t - 1, :, :1] + ties[0], ahead[t - 1, :, 1:] + ties[1]) + score[t]
            ahead[t] = np.where(real[t, :, None] > 0, moved, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            after = back[t + 1] + score[t + 1]
            moved = np.logaddexp(after[:, :1] + ties[:, 0], after[:, 1:] + ties[:, 1])
            back[t] = np.where(real[t + 1, :, None] > 0, moved, 0)
        whole = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        inside = np.exp(ahead[..., 1] + back[..., 1] - whole) * real
        both = ahead[:-1, :, :, None] + ties + (score + back)[1:, :, None, :] - whole[:, None, None]
        expected = (np.exp(np.minimum(both, 0)) * pairs[..., None, None]).sum((0, 1))
        for value, slope, moment in (
            (weights, (truth - inside)[there].astype(np.float32) @ seen / total - penalty * weights, moments[0]),
            (ties, (known - expected) / total - penalty * ties, moments[1]),
        ):
            moment += slope**2
            value += 1.0 * slope / np.sqrt(moment)
    return ChainModel(dict(zip(names, weights.tolist())), tuple(map(tuple, ties.tolist())))


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train(labelled_pages())


def extract_main_text(pages: DataFrame, trained: ChainModel | None = None) -> DataFrame:
    """The article of every page, without what surrounds it.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per input row: ``page_id``, ``url``, ``text`` (the blocks of the
    main text in page order, joined by line breaks), ``n_chars`` (its code points)
    and ``n_blocks``. ``trained`` defaults to a model trained on the library's labelled
    pages; :func:`train` fits another to your own.

    A page that is null or empty, or has no block of main text, gives an empty
    text. Cut-off and badly nested pages are read as far as they go. Repeated rows
    each get a row; an empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained or default_model())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for run in ta.slices(batch.column("html")):
                part = batch.slice(run.first, run.end - run.first)
                found = []
                for html in part.column("html").to_pylist():
                    blocks = blocks_of(html or "", model.weights)
                    found.append([b.text for b, main in zip(blocks, model.decode(blocks)) if main])
                texts = ["\n".join(own) for own in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("page_id"),
                        part.column("url"),
                        pa.array(texts, pa.string()),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array(map(len, found), pa.int64()),
                    ],
                    names=["page_id", "url", "text", "n_chars", "n_blocks"],
                )

    schema = "page_id long, url string, text string, n_chars long, n_blocks long"
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extracted, schema)
