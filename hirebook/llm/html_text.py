"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks: stretches of text between block-level tags.
Each block is described by its ancestors' tags, the words in their classes
and ids, and by its text (length, links, punctuation).  The field labels the
blocks of a page as main text or not, all at once; neighbouring blocks
influence each other.  Training maximises the likelihood of labelled pages,
and the best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import distinct_sample, kept_and, small_batches

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*+(?:>|(?P<open>\Z))",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Tags inside a block's text; all others end the block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags whose opening ends an open one of the same group.
CLOSES = {"p": ("p",), "li": ("li",), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("tr",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}

#: Tags and class words that pages use around main text, and around everything else.
MAIN_NAMES = "article main content post entry story text".split()
OTHER_NAMES = ("nav menu header footer sidebar aside comment ad advert banner cookie notice consent form subscribe newsletter share "
               "social related breadcrumb pagination popup modal login promo sponsor widget copyright head title button search reply").split()
OTHER_TAGS = "p li h1 h2 h3 h4 h5 h6 td th blockquote pre dd dt figcaption table ul ol section div".split()
TEXT_FEATURES = ["always", "words<4", "words<10", "words<25", "words>=25", "words>=60", "links>half", "links>tenth", "stop", "no stop", "commas", "copyright sign", "first", "last"]
FEATURES = {name: i for i, name in enumerate(dict.fromkeys([*MAIN_NAMES, *OTHER_NAMES, *OTHER_TAGS, *TEXT_FEATURES]))}


def leaf_blocks(page: str | None) -> list[tuple[str, frozenset[str], int]]:
    """The non-empty blocks of a page in order: text, names of its ancestors, characters inside links."""
    out, stack, pieces, links, linked = [], [("", frozenset())], [], 0, 0
    opened = Counter()  # tags on the stack, so that it is only searched for what it holds
    page = page or ""

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append((text, stack[-1][1], min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        opened.subtract(t for t, _ in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text)

    at = 0
    for m in _PIECE.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end() if m["open"] is None else m.start()  # what never becomes a tag is text
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if m["close"] else 1
            continue
        end()
        links = 0
        if m["close"]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
        elif tag not in VOID and not m["rest"].endswith("/"):
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in CLOSES.get(tag, ())) else ():
                if stack[depth][0] in CLOSES[tag]:
                    close(depth)
                    break
                if stack[depth][0] in ("ul", "ol", "table", "dl", "div", "article", "section"):
                    break
            words = {tag}
            for names in _NAMES.findall(m["rest"]):
                words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(names)).lower()))
            words = {w if w in FEATURES else w.rstrip("s") for w in words}
            opened[tag] += 1
            stack.append((tag, stack[-1][1] | (words & FEATURES.keys())))
    add(page[at:])
    end()
    return out


def describe(blocks: list[tuple[str, frozenset[str], int]]) -> list[list[int]]:
    """The features of every block, as positions in ``FEATURES``."""
    out = []
    for i, (text, names, linked) in enumerate(blocks):
        n = text.count(" ") + 1
        found = ["always", "words<4" if n < 4 else "words<10" if n < 10 else "words<25" if n < 25 else "words>=25"]
        found += ["words>=60"] * (n >= 60) + ["links>half"] * (2 * linked > len(text)) + ["links>tenth"] * (10 * linked > len(text))
        found += ["stop" if text[-1] in ".!?…。\"”»" else "no stop"] + ["commas"] * ("," in text) + ["copyright sign"] * ("©" in text)
        found += ["first"] * (i == 0) + ["last"] * (i == len(blocks) - 1)
        out.append([FEATURES[f] for f in (*names, *found)])
    return out


def semantic_labels(blocks: list[tuple[str, frozenset[str], int]]) -> list[int] | None:
    """Labels of a page that marks up its article: 1 inside it and outside of any other part; None for other pages."""
    inside = [bool(names & {"article", "main"}) for _, names, _ in blocks]
    return [int(a and not names & set(OTHER_NAMES)) for a, (_, names, _) in zip(inside, blocks)] if any(inside) else None


def variants(blocks: list, labels: list[int], rng: random.Random) -> Iterator[tuple[list, list[int]]]:
    """The page itself, and the page laid out as other sites do.

    In the second form the article's container has another common name or
    none, and blocks of running text stand in the side parts that pages often have.
    """
    yield blocks, labels
    name = rng.choice([*MAIN_NAMES, ""])
    around = {rng.choice(["div", "section"])} | ({name} if name else set())
    other = [(t, (n - {"article", "main"}) | (around if y else set()), k) for (t, n, k), y in zip(blocks, labels)]
    ys = list(labels)
    texts = [t for t, _, _ in blocks]
    for part in rng.sample(OTHER_NAMES, 8):
        at = rng.randrange(len(other) + 1)
        names = {part, rng.choice(["div", "section", "p", "li"])}
        if at and at < len(other) and ys[at - 1] and ys[at]:  # a part that lies inside the article
            names |= {"article"} | around
        other.insert(at, (rng.choice(texts), frozenset(names), 0))
        ys.insert(at, 0)
    yield other, ys


def fit(pages: list[tuple[list[list[int]], list[int]]], rounds: int = 12, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of transitions, by gradient ascent on the likelihood of the labelled pages."""
    weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    seen_w, seen_m = np.full_like(weights, 1.0), np.full_like(moves, 1.0)
    for _ in range(rounds):
        for blocks, labels in pages:
            n, x = len(blocks), np.zeros((len(blocks), len(FEATURES)))
            for i, own in enumerate(blocks):
                x[i, own] = 1
            score, step = np.exp(np.clip(x @ weights, -30, 30)), np.exp(moves)
            ahead, back = np.empty((n, 2)), np.ones((n, 2))
            ahead[0] = score[0] / score[0].sum()
            for i in range(1, n):
                ahead[i] = (ahead[i - 1] @ step) * score[i]
                ahead[i] /= ahead[i].sum()
            for i in range(n - 2, -1, -1):
                back[i] = step @ (back[i + 1] * score[i + 1])
                back[i] /= back[i].sum()
            sure = ahead * back
            sure /= sure.sum(1, keepdims=True)
            y = np.eye(2)[labels]
            grad = x.T @ (y - sure) - 1e-3 * weights
            pairs = ahead[:-1, :, None] * step * (back[1:] * score[1:])[:, None, :]
            pairs /= pairs.sum((1, 2), keepdims=True)
            grad_m = y[:-1].T @ y[1:] - pairs.sum(0) - 1e-3 * moves
            seen_w += grad**2
            seen_m += grad_m**2
            weights += rate * grad / np.sqrt(seen_w)
            moves += rate * grad_m / np.sqrt(seen_m)
    return weights, moves


def train(pages: DataFrame, max_pages: int = 300, column: str = "html") -> tuple[list[float], list[list[float]]]:
    """Fit the field on at most ``max_pages`` different pages that mark up their article, those with the smallest hash.

    Returns how much each feature speaks for main text, and the weights of
    transitions.  Without such pages all weights are 0 and every block counts as main text.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, known = random.Random(3), []
        for batch in batches:
            for page in batch.column(0).to_pylist():
                blocks = leaf_blocks(page)
                labels = semantic_labels(blocks)
                if labels:
                    known += [(describe(b), y) for b, y in variants(blocks, labels, rng)]
        weights, moves = fit(known)
        yield pa.RecordBatch.from_pydict({"w": [(weights[:, 1] - weights[:, 0]).tolist()], "m": [moves.ravel().tolist()]})

    marked = small_batches(pages).where(F.col(column).rlike("(?i)<(article|main)[ >]")).select(column)
    row = distinct_sample(marked, [column], max_pages).coalesce(1).mapInArrow(learn, "w array<double>, m array<double>").collect()
    if not row:
        return [0.0] * len(FEATURES), [[0.0, 0.0], [0.0, 0.0]]
    return row[0].w, [row[0].m[:2], row[0].m[2:]]


def viterbi(scores: list[float], moves: list[list[float]]) -> list[int]:
    """The most likely labels, given each block's score for main text; ties count as main text."""
    (a00, a01), (a10, a11) = moves
    other, main, came = 0.0, scores[0], []
    for s in scores[1:]:
        from_other, from_main = (other + a00, main + a10), (other + a01, main + a11)
        came.append((int(from_other[1] >= from_other[0]), int(from_main[1] >= from_main[0])))
        other, main = max(from_other), max(from_main) + s
    labels = [int(main >= other)]
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return labels[::-1]


def extract(pages: DataFrame, model: tuple[list[float], list[list[float]]], keep: tuple[str, ...] = ("page_id", "url"), column: str = "html") -> DataFrame:
    """``keep``, ``text`` (the main blocks joined by one space) and ``n_chars`` of every page.

    A page that is null, empty or has no main block gives an empty text.  Character
    references are decoded and white space inside a block becomes one space.
    """
    weights, moves = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page in batch.column(len(keep)):
                blocks = leaf_blocks(page.as_py())
                labels = viterbi([sum(weights[f] for f in own) for own in describe(blocks)], moves) if blocks else []
                out.append(" ".join(b[0] for b, y in zip(blocks, labels) if y))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())],
                [*keep, "text", "n_chars"])

    rows = small_batches(pages).select(*keep, F.col(column).alias("_html"))
    return rows.mapInArrow(run, kept_and(rows, keep, "text string, n_chars bigint"))
