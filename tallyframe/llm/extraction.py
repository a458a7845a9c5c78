"""The main text of web pages, by a conditional random field over their text blocks.

A page is cut into leaf blocks: runs of text between block-level tags, in page order. A linear-chain
conditional random field labels each block as main text or not, from the tags, classes and ids above
it, its own text, and its neighbour's label; Viterbi's algorithm finds the best labelling. The model
is trained on the labelled pages in `labelled_pages.txt`. There, blocks of main text carry the
attribute `main`, and {n} stands for n made-up words.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.tokens import Memo

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.txt")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not page text up to their own end tag.
HIDDEN = frozenset("script style title textarea noscript template svg iframe select".split())
# An opening tag of the first kind ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_MARKUP = re.compile(
    # A quote holds a value only right after an equals sign; elsewhere it is a stray character.
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|</?[a-zA-Z][^<>]*(?:>|\Z)""", re.DOTALL
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MAIN = re.compile(r"(?:^|\s)main(?:\s|$)")
_WORD = re.compile("[a-z]+")


@dataclass
class Block:
    """One run of text: the tags, classes and ids above it with its nearest tag, its text, the characters
    in links, and its given label."""

    above: tuple[frozenset[str], str]
    text: str
    linked: int = 0
    main: bool = False


def page_blocks(html: str) -> list[Block]:
    """The page's blocks that hold any text. White space in a block becomes single spaces."""
    blocks: list[Block] = []
    # Each open element with all that stands above its text. Nested elements share equal sets.
    open_tags: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
    opened: Counter[str] = Counter()
    parts: list[tuple[str, bool]] = []

    def end_block() -> None:
        text = " ".join("".join(part for part, _ in parts).split())
        if text:
            tag, names, main = open_tags[-1]
            linked = sum(len(part) for part, in_link in parts if in_link)
            blocks.append(Block((names, tag and "<" + tag), text, linked, main))
        parts.clear()

    at, links, size = 0, 0, len(html)
    while at < size:
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else size]
        if text:
            parts.append((unescape(text) if "&" in text else text, links > 0))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag == "svg" and found[3].endswith("/"):
            continue  # an empty image has no end tag
        if tag in HIDDEN and not closing:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append((" ", False))
            continue
        end_block()
        links = 0
        if closing:
            while opened[tag]:
                name = open_tags.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
        elif tag not in VOID:
            ends = CLOSES.get(tag, set())
            # A paragraph ends where any other block begins.
            while open_tags[-1][0] == "p" or open_tags[-1][0] in ends:
                opened[open_tags.pop()[0]] -= 1
            named = {"." + w for m in _NAMED.finditer(found[3]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
            _, above, main = open_tags[-1]
            named.add("<" + tag)
            open_tags.append((tag, above if named <= above else above | named, main or bool(_MAIN.search(found[3]))))
            opened[tag] += 1
    end_block()
    return blocks


def text_features(block: Block) -> list[str]:
    """What a block's own text says: its length, links and ending."""
    words = block.text.count(" ") + 1
    size = "1" if words == 1 else "2-4" if words < 5 else "5-14" if words < 15 else "15-39" if words < 40 else "40-"
    share = block.linked / len(block.text)
    found = ["words " + size, "links " + ("none" if share == 0 else "some" if share < 0.5 else "most")]
    if block.text[-1] in ".!?":
        found.append("sentence")
    if "©" in block.text:
        found.append("copyright")
    return found


def above_features(above: tuple[frozenset[str], str]) -> list[str]:
    """The tags, classes and ids above a block, and its nearest tag by itself."""
    names, nearest = above
    return ["any", *sorted(names - {"<html", "<body"}), "in " + nearest]


@dataclass
class PageModel:
    """Weights of features for main text (against other text), and of equal neighbours."""

    weights: dict[str, float] = field(default_factory=dict)
    same: tuple[float, float] = (0.0, 0.0)

    def __post_init__(self) -> None:
        self.above = Memo(lambda above: sum(self.weights.get(f, 0.0) for f in above_features(above)), 100_000)

    def label(self, blocks: list[Block]) -> list[bool]:
        """Viterbi's best labelling: true for main text."""
        if not blocks:
            return []
        stay_other, stay_main = self.same
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            score = self.above[block.above] + sum(self.weights.get(f, 0.0) for f in text_features(block))
            if i:
                from_main = (main > other + stay_other, main + stay_main > other)
                other, main = max(other + stay_other, main), max(main + stay_main, other)
                came.append(from_main)
            main += score
        labels = [main > other]
        for from_main in reversed(came):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def read_labelled_pages(path: Path = LABELLED_PAGES, fillings: int = 4, seed: int = 3) -> list[list[Block]]:
    """The blocks of the labelled pages, each filled several times with made-up words."""
    draw = random.Random(seed)
    syllables = "la me ri to sen dur ka vo pel ni".split()

    def words(found: re.Match) -> str:
        text = " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(int(found[1])))
        return text.capitalize() + draw.choice(["", "."] if int(found[1]) < 8 else ["."])

    pages = path.read_text(encoding="utf-8").strip().split("\n\n")
    return [page_blocks(re.sub(r"\{(\d+)\}", words, page)) for page in pages for _ in range(fillings)]


def train_pages(pages: list[list[Block]], steps: int = 150, decay: float = 0.02) -> PageModel:
    """Maximise the labellings' likelihood by gradient ascent, with the forward-backward algorithm."""
    names = sorted({f for page in pages for b in page for f in [*above_features(b.above), *text_features(b)]})
    index = {name: i for i, name in enumerate(names)}
    rows = []
    for page in pages:
        x = np.zeros((len(page), len(names)))
        for i, block in enumerate(page):
            x[i, [index[f] for f in [*above_features(block.above), *text_features(block)]]] = 1
        rows.append((x, np.array([b.main for b in page], int)))
    weights, same = np.zeros(len(names)), np.zeros(2)
    moving, spread = np.zeros(len(names) + 2), np.zeros(len(names) + 2)
    for step in range(1, steps + 1):
        slope, slope_same = -decay * weights, -decay * same
        for x, y in rows:
            score = np.column_stack([np.zeros(len(x)), x @ weights])
            link = np.diag(same)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for i in range(1, len(x)):
                ahead[i] = score[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + link, axis=0)
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(link + score[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            slope = slope + x.T @ (y - np.exp(ahead[:, 1] + behind[:, 1] - total))
            for label in (0, 1):
                both = np.exp(ahead[:-1, label] + same[label] + score[1:, label] + behind[1:, label] - total)
                slope_same[label] += ((y[1:] == label) & (y[:-1] == label)).sum() - both.sum()
        gradient = np.concatenate([slope, slope_same])
        moving, spread = 0.9 * moving + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        change = 0.15 * (moving / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, same = weights + change[:-2], same + change[-2:]
    return PageModel(defaultdict(float, zip(names, weights.tolist(), strict=True)), (float(same[0]), float(same[1])))


def main_text(html: str, model: PageModel) -> str:
    """The page's blocks of main text, in page order, with an empty line between them."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, model.label(blocks), strict=True) if main)


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A page without main text, or with null or empty html, gives an empty text. Other columns of
    `pages` are ignored.
    """
    fitted = model or train_pages(read_labelled_pages())
    parameters = (dict(fitted.weights), fitted.same)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PageModel(*parameters)
        for batch in batches:
            texts = [main_text(html.as_py() or "", own) for html in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    source = pages.selectExpr("cast(page_id as long) AS page_id", "cast(url as string) AS url", "cast(html as string) AS html")
    return source.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
