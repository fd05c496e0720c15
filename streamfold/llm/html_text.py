"""Main text of web pages with a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags. Each block is
described by the tags, classes and ids of its ancestors and by its text (length, share of links,
punctuation), and the field labels the page's sequence of blocks as main text or not. It is
trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from streamfold.llm.page_layouts import labelled_pages
from streamfold.llm.texts import column_of

#: A name with its value, if any. Only a quote right after the equals sign opens a quoted value.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
#: Comments, declarations, and tags with their attributes; anything else is text.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is not page text.
HIDDEN = frozenset("script style noscript template svg title iframe object select textarea".split())
#: Parts of a formula, told apart by a space: a numerator and its denominator are no single number.
FORMULA = frozenset("mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom "
                    "mfenced menclose msub msup msubsup munder mover munderover mmultiscripts "
                    "mprescripts none mtable mtr mlabeledtr mtd maction semantics annotation "
                    "annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that flow within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark math q rp rt ruby s samp small span strike strong sub sup time tt u var "
                   "wbr".split()) | FORMULA
#: Its closing tag may be left out, and all in it that is not page text is hidden by itself, so it
#: only ends a block and never counts as an ancestor.
HEAD = "head"
#: An opening tag ends an open element of its own kind, up to the nearest container.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
MAIN, REST = 1, 0


class Element:
    """An open element: its names (tag, classes, ids), those of them that no element around it has,
    and the element around it. Blocks share elements, so a deep page costs no more than a flat one."""

    __slots__ = ("tag", "names", "new", "parent", "sums")

    def __init__(self, tag: str, attributes: str, parent: Element | None, around: Counter):
        names = {tag}
        for match in NAMES.finditer(attributes) if "=" in attributes else ():
            names.update(part.lower() for part in NAME_PART.findall(match[match.lastindex]))
        self.tag, self.names, self.parent = tag, tuple(sorted(names)), parent
        self.new = tuple(name for name in self.names if not around[name])
        self.sums: tuple[float, float] | None = None


class Block(NamedTuple):
    """A leaf block: its text, the characters of it in links, and the innermost element around it."""

    text: str
    linked: int
    inside: Element | None


def enclosing(element: Element | None) -> Iterator[Element]:
    """The element and those around it, from the inside out."""
    while element:
        yield element
        element = element.parent


def leaf_blocks(page: str) -> list[Block]:
    """The page's non-empty leaf blocks in order, character references decoded.

    Unclosed and stray tags are tolerated; a closing tag without its opening one only ends the
    block. Runs of white space become one space.
    """
    blocks: list[Block] = []
    stack: list[Element] = []
    open_tags: Counter = Counter()
    open_names: Counter = Counter()
    pieces: list[str] = []
    linked = links = 0
    closed = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append(Block(text, min(linked, len(text)), stack[-1] if stack else None))
        pieces.clear()
        linked = 0

    def leave() -> str:
        element = stack.pop()
        open_tags[element.tag] -= 1
        open_names.subtract(element.names)
        return element.tag

    end = 0
    while match := MARKUP.search(page, end):
        pieces.append(page[end:match.start()])
        if links:
            linked += match.start() - end
        end = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in FORMULA and closed and not closing:
            pieces.append(" ")
        closed = bool(closing)
        if tag in HIDDEN:
            close_block()
            if not closing and not match[0].endswith("/>"):
                # What looks like tags in here is none, up to the element's own closing tag.
                over = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, end)
                end = over.end() if over else len(page)
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br":
                pieces.append(" ")
        else:
            close_block()
            if closing:
                while open_tags[tag] and leave() != tag:
                    pass
            elif tag not in VOID and tag != HEAD:
                if tag in SELF_CLOSING and stack and stack[-1].tag == tag:
                    leave()
                stack.append(Element(tag, match[3], stack[-1] if stack else None, open_names))
                open_tags[tag] += 1
                open_names.update(stack[-1].names)
    pieces.append(page[end:])
    close_block()
    return blocks


def own_features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features that hold for each block, but for those of all elements around it."""
    features = []
    for block in blocks:
        size = len(block.text)
        share = block.linked / size
        nearest = itertools.chain.from_iterable(reversed(element.names) for element in enclosing(block.inside))
        own = [f"near:{name}" for name in set(itertools.islice(nearest, 4))]
        own += ["always", f"length:{min(size, 2000).bit_length()}",
                f"linked:{'all' if share > 0.8 else 'some' if share > 0.3 else 'few'}",
                f"ends:{'sentence' if block.text[-1] in '.!?…。' else 'open'}",
                f"commas:{min(block.text.count(','), 3)}"]
        features.append(own)
    return features


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Names of all features that hold for each block."""
    return [own + [f"in:{name}" for element in enclosing(block.inside) for name in element.new]
            for block, own in zip(blocks, own_features(blocks), strict=True)]


class PageLabeller:
    """A linear-chain conditional random field with two labels."""

    def __init__(self, weights: dict[str, tuple[float, float]], steps: np.ndarray):
        self.weights = weights
        self.steps = steps

    def total(self, features: Iterable[str], start: tuple[float, float] = (0.0, 0.0)) -> tuple[float, float]:
        """Weights of the features for each label, added to ``start``."""
        rest, main = start
        for name in features:
            as_rest, as_main = self.weights.get(name, (0.0, 0.0))
            rest, main = rest + as_rest, main + as_main
        return rest, main

    def around(self, element: Element | None) -> tuple[float, float]:
        """Weights of all elements around a block; each element's sum is worked out once."""
        unknown = list(itertools.takewhile(lambda outer: outer.sums is None, enclosing(element)))
        for outer in reversed(unknown):
            before = outer.parent.sums if outer.parent else (0.0, 0.0)
            outer.sums = self.total((f"in:{name}" for name in outer.new), before)
        return element.sums if element else (0.0, 0.0)

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest sequence of labels, by Viterbi."""
        scores = [self.total(own, self.around(block.inside))
                  for block, own in zip(blocks, own_features(blocks), strict=True)]
        (rest_rest, rest_main), (main_rest, main_main) = self.steps.tolist()
        rest = main = 0.0
        came: list[tuple[int, int]] = []
        for k, (as_rest, as_main) in enumerate(scores):
            if k:
                options = ((rest + rest_rest, main + main_rest), (rest + rest_main, main + main_main))
                came.append((int(options[0][1] > options[0][0]), int(options[1][1] > options[1][0])))
                rest, main = max(options[0]), max(options[1])
            rest, main = rest + as_rest, main + as_main
        path = [int(main > rest)] if scores else []
        for back in reversed(came):
            path.append(back[path[-1]])
        return path[::-1]

    def main_text(self, page: str) -> str:
        """The blocks labelled as main text, joined by one space."""
        blocks = leaf_blocks(page)
        return " ".join(block.text for block, label in zip(blocks, self.labels(blocks), strict=True)
                        if label == MAIN)


def train_labeller(pages: list[tuple[list[Block], list[int]]], passes: int = 150,
                   rate: float = 0.3, decay: float = 1e-3) -> PageLabeller:
    """Maximises the likelihood of the pages' labels by gradient ascent, all pages at once.

    Sums over all labellings come from the forward and backward recursions.
    """
    features = [block_features(blocks) for blocks, _ in pages]
    names = {name: k for k, name in enumerate(dict.fromkeys(
        name for page in features for own in page for name in own))}
    longest = max(len(page) for page in features)
    rows, columns = zip(*[(p * longest + b, names[name]) for p, page in enumerate(features)
                          for b, own in enumerate(page) for name in own], strict=True)
    rows, columns = np.array(rows), np.array(columns)
    truth = np.zeros((len(pages), longest, 2))
    for p, (_, labels) in enumerate(pages):
        truth[p, np.arange(len(labels)), labels] = 1
    there = truth.sum(axis=2, keepdims=True)
    true_steps = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(passes):
        scores = np.stack([np.bincount(rows, weights[columns, k], len(pages) * longest)
                           for k in (0, 1)], axis=1).reshape(truth.shape)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            back = longest - 1 - t
            behind[:, back] = there[:, back + 1] * np.logaddexp.reduce(
                steps + (scores + behind)[:, back + 1, None, :], axis=2)
        both = ahead + behind
        chance = np.exp(both - np.logaddexp.reduce(both, axis=2, keepdims=True)) * there
        pairs = (ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :])
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs, axis=(2, 3), keepdims=True))
        missing = (truth - chance).reshape(-1, 2)
        grads = np.stack([np.bincount(columns, missing[rows, k], len(names)) for k in (0, 1)], axis=1)
        grads = grads / len(pages) - decay * weights
        step_grads = (true_steps - (pairs * there[:, 1:, :, None]).sum(axis=(0, 1))) / len(pages)
        squares += grads ** 2
        step_squares += step_grads ** 2
        weights += rate * grads / np.sqrt(squares)
        steps += rate * step_grads / np.sqrt(step_squares)
    return PageLabeller({name: tuple(weights[k].tolist()) for name, k in names.items()}, steps)


def trained_labeller(count: int = 400, seed: int = 7) -> PageLabeller:
    """A labeller trained on pages of known layouts, the same on every run."""
    pages = []
    for page, parts in labelled_pages(count, seed):
        blocks = leaf_blocks(page)
        pages.append((blocks, [MAIN if block.text in parts else REST for block in blocks]))
    return train_labeller(pages)


def main_text_column(labeller: PageLabeller) -> Callable[[Column], Column]:
    """A column function from whole HTML pages to their main text; null and empty pages give ``""``."""
    return column_of(lambda pages: pa.array([labeller.main_text(page) for page in pages],
                                            pa.string()), "string")
