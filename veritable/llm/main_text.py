"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks: the texts between block-level tags.
Ancestor tags, the words of their class and id, and the form of the text tell
how likely a block belongs to the article; the chain adds that neighbours tend
to belong together.  The best labelling of the sequence is found by Viterbi.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.layouts import labelled_pages
from veritable.llm.texts import slices

# Tags that don't end a block, tags without content, and tags whose content is never text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template head title svg math iframe object canvas audio video select textarea".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    link_chars: int
    main: bool = False


@lru_cache(maxsize=65536)
def _tag_features(tag: str, names: str) -> tuple[str, ...]:
    words = {w.rstrip("s") for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()) if len(w) > 1}
    return (f"in {tag}", *(f"named {w}" for w in sorted(words)))


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.links = self.unseen = self.anchors = 0
        self.main = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(dict.fromkeys(f for _, features in self.open for f in features))
            nearest = next((t for t, _ in reversed(self.open) if t not in INLINE), "none")
            self.blocks.append(Block(text, (*path, f"leaf {nearest}"), self.links, self.main))
        self.parts, self.links = [], 0

    def _pop(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.unseen -= tag in UNSEEN
            self.anchors -= tag == "a"
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "body":
            self._pop(next((i for i, (t, _) in enumerate(self.open) if t in UNSEEN), len(self.open)))
        if tag not in INLINE:
            self.flush()
            # A paragraph ends where the next block begins, a list item or cell at the next one.
            ends = {"p"} | ({tag} if tag in ("li", "td", "th", "tr", "dt", "dd", "option") else set())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self._pop(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, _tag_features(tag, names)))
            self.unseen += tag in UNSEEN
            self.anchors += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.anchors:
                self.links += len(data)

    def handle_comment(self, data: str) -> None:
        if data in ("main", "/main"):
            self.flush()
            self.main = data == "main"


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def _features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return (
        *block.path, f"size {min(6, size.bit_length() // 2)}", f"links {round(4 * min(1.0, block.link_chars / size))}",
        "sentence" if block.text[-1] in ".!?:;\"')" else "no sentence", "copyright" if "\N{COPYRIGHT SIGN}" in block.text else "plain",
    )


@dataclass
class MainTextModel:
    """Feature weights for "main text", and those of staying or changing between blocks."""

    weights: dict[str, float] = field(default_factory=dict)
    chain: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0, 0.0])  # from*2 + to

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in _features(b)]) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling; on a tie a block is not main text."""
        if not blocks:
            return []
        (a, b, c, d), back = self.chain, []
        scores = self.scores(blocks)
        off, on = 0.0, scores[0]
        for score in scores[1:]:
            back.append((b_off := c + on > a + off, b_on := d + on >= b + off))
            off, on = (c + on if b_off else a + off), (d + on if b_on else b + off) + score
        labels = [on > off]
        for from_off, from_on in reversed(back):
            labels.append(from_on if labels[-1] else from_off)
        return labels[::-1]

    def text(self, html: str) -> str:
        blocks = page_blocks(html)
        return " ".join(b.text for b, main in zip(blocks, self.decode(blocks), strict=True) if main)


def _log_sum(x: float, y: float) -> float:
    high = max(x, y)
    return high + math.log1p(math.exp(min(x, y) - high))


def train(pages: list[str], rounds: int = 10, rate: float = 1.0, decay: float = 1e-4) -> MainTextModel:
    """Fit a model to pages whose main text stands between the comments
    ``<!--main-->`` and ``<!--/main-->``, by gradient steps on the likelihood."""
    model, seen = MainTextModel(), {}
    parsed = [(blocks, [_features(b) for b in blocks]) for blocks in map(page_blocks, pages) if blocks]
    chain_seen = [1e-6] * 4
    for _ in range(rounds):
        for blocks, features in parsed:
            truth, scores, chain = [int(b.main) for b in blocks], model.scores(blocks), model.chain
            ahead = [(0.0, scores[0])]
            for s in scores[1:]:
                off, on = ahead[-1]
                ahead.append((_log_sum(off + chain[0], on + chain[2]), _log_sum(off + chain[1], on + chain[3]) + s))
            behind = [(0.0, 0.0)]
            for s in reversed(scores[1:]):
                off, on = behind[-1]
                behind.append((_log_sum(chain[0] + off, chain[1] + s + on), _log_sum(chain[2] + off, chain[3] + s + on)))
            behind.reverse()
            total = _log_sum(*ahead[-1])
            steps = [0.0] * 4
            for i, names in enumerate(features):
                error = truth[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                for name in names:
                    w = model.weights.get(name, 0.0)
                    g = error - decay * w
                    seen[name] = seen.get(name, 1e-6) + g * g
                    model.weights[name] = w + rate * g / math.sqrt(seen[name])
                if i:
                    steps[truth[i - 1] * 2 + truth[i]] += 1
                    for k in range(4):
                        into = scores[i] if k & 1 else 0.0
                        steps[k] -= math.exp(ahead[i - 1][k >> 1] + chain[k] + into + behind[i][k & 1] - total)
            for k in range(4):
                chain_seen[k] += steps[k] ** 2
                chain[k] += 0.1 * rate * steps[k] / math.sqrt(chain_seen[k])
    return model


def default_model() -> MainTextModel:
    """A model trained on the labelled layouts that come with the library."""
    return train(labelled_pages())


def _extract(model: MainTextModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([model.text(h) if h else "" for h in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(batch.num_columns - 1)), texts], batch.schema.names)

    return run


def extract(pages: DataFrame, model: MainTextModel, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  Whole pages are
    read.  Null, empty and text-free pages have an empty text; unclosed and
    wrongly nested tags are tolerated.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = pages.select(*[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)], F.col(html_column).cast("string").alias("text"))
    found = rows.mapInArrow(_extract(model), rows.schema)
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names, strict=True)], "text")
