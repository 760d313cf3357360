"""The main text of web pages: content and boilerplate parted by a minimum cut.

A page is read as blocks of text, each with its place in the element tree. A
classifier gives every block the cost of calling it content or boilerplate.
Where markup says what a part is (an article, a menu, an advert), that decides;
for other blocks a logistic model looks at the text. It is fitted on the blocks
whose markup is known, in a bounded sample of the pages.

The costs are capacities from a source and to a sink. Blocks next to each other
and blocks of one parent are tied, the closer in the tree the stronger. The cut
of least capacity gives the labels, so that a doubtful block follows its
surroundings.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a tag with its name and attributes, or a declaration; at the end of the page any of them may be cut off.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.X)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)

# Elements whose content is no text of the page. Those of the first line run to the end of the page if they aren't closed.
_UNREAD = set("script style textarea title iframe noembed noframes xmp".split())
_SKIPPED = _UNREAD | set("noscript template select button svg math canvas audio video object".split())
# Elements that begin and end a block of text.
_BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul caption""".split())
_SINGLE = {"hr"}
# An open element of the second kind ends where one of the first begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_IN_PARAGRAPH_NOT = _BLOCKS - {"body", "head", "html", "tr", "tbody", "thead", "tfoot", "caption", "legend"}

# What elements, and words in a class, id or role, say about their text.
_CONTENT_ELEMENTS = {"article", "main"}
_OTHER_ELEMENTS = {"nav", "aside", "header", "footer", "form", "menu", "dialog", "search"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
_OTHER_WORDS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disqus footer form header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related
    replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

MARKED = 4.0  # log-odds of a block whose markup is known
DOUBT = 3.0  # the classifier's log-odds at most
TIE, KIN = 2.0, 0.5  # capacities between neighbours (divided by their distance) and between blocks of one parent


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    marked: int  # 1 in content, -1 in boilerplate, 0 unknown
    heading: bool
    parent: int
    distance: int  # steps in the element tree from the block before


def _said(name: str, attributes: str, outside: int) -> int:
    """What an element's markup says about its text, or what its surroundings say."""
    if name in ("html", "body"):  # their classes describe the page
        return 0
    words = {w for found in _NAMED.findall(attributes) for w in re.findall("[a-z]+", "".join(found).lower())} if attributes else set()
    if name in _OTHER_ELEMENTS or words & _OTHER_WORDS:
        return -1
    return 1 if name in _CONTENT_ELEMENTS or words & _CONTENT_WORDS else outside


def blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page in order, white space in one space; none of a null or empty page."""
    page, found = page or "", []
    open_elements, numbers, last_number = [("", 0)], [0], 0  # (name, what is said), and each one's number
    opened: dict[str, int] = {}
    unclosed: set[str] = set()
    text, linked, in_link, lowest, depth_before = [], 0, False, 1, 1

    def close_block() -> None:
        nonlocal linked, lowest, depth_before
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if words:
            name, said = open_elements[-1]
            depth = len(open_elements)
            found.append(Block(words, min(linked, len(words)), said, name[:1] == "h" and name[1:].isdigit(),
                               numbers[-2] if depth > 1 else 0, depth_before + depth - 2 * min(lowest, depth)))
            lowest = depth_before = depth
        linked = 0

    def close_element(names: set[str]) -> None:
        nonlocal lowest
        while True:
            name, _ = open_elements.pop()
            numbers.pop()
            opened[name] -= 1
            if name in names:
                break
        lowest = min(lowest, len(open_elements))

    at = 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag["end"]
        elif name in ("br", "td", "th"):
            text.append(" ")
        elif name in _SKIPPED and not tag["end"]:
            end = None if name in unclosed else re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.I).search(page, at)
            if not end:
                unclosed.add(name)
            at = end.end() if end else len(page) if name in _UNREAD else at
        elif name in _BLOCKS:
            close_block()
            if tag["end"]:
                if opened.get(name):
                    close_element({name})
                in_link = False
                continue
            if name in _IN_PARAGRAPH_NOT and opened.get("p"):
                close_element({"p"})
            if open_elements[-1][0] in _ENDED_BY.get(name, ()):
                close_element(_ENDED_BY[name])
            if name not in _SINGLE:
                last_number += 1
                open_elements.append((name, _said(name, tag["attributes"], open_elements[-1][1])))
                numbers.append(last_number)
                opened[name] = opened.get(name, 0) + 1
    close_block()
    return found


FEATURES = ("constant", "length", "linked", "stops", "stops per character", "length of words", "heading")


def features(block: Block) -> list[float]:
    """What the classifier sees of a block: the values named in ``FEATURES``."""
    n, text = len(block.text), block.text
    stops = sum(map(text.count, ".!?,;:"))
    return [1.0, np.log1p(n), block.linked / n, np.log1p(stops), stops / n, min(n / (text.count(" ") + 1), 20.0) / 10, float(block.heading)]


def fit_classifier(x: np.ndarray, y: np.ndarray, rounds: int = 20, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model of ``y`` (1 content, 0 boilerplate), both labels weighing the same."""
    weights = np.zeros(x.shape[1])
    if len(set(y)) < 2:
        return weights
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge * weights
        weights += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def minimum_cut(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source.

    ``costs`` above zero are capacities from the source, those below zero to the
    sink; ``ties`` are capacities between two nodes, both ways. Nodes that could
    go either way stay with the source.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (i, j), capacity in ties.items():
        near[i][j] = near[i].get(j, 0) + capacity
        near[j][i] = near[j].get(i, 0) + capacity
    costs, side = list(costs), [None] * len(costs)
    # A node whose cost outweighs all its ties is decided, and its ties become costs of its neighbours.
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(costs[i]) > sum(near[i].values()):
            side[i] = costs[i] > 0
            for j, capacity in near[i].items():
                costs[j] += capacity if side[i] else -capacity
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    # The flow from the nodes with capacity from the source to those with capacity to the sink, by shortest paths.
    left = [i for i, s in enumerate(side) if s is None]
    while True:
        level = {i: 0 for i in left if costs[i] < 0}  # steps to the sink
        waiting = deque(level)
        while waiting:
            j = waiting.popleft()
            for i in near[j]:
                if i not in level and near[i][j] > 1e-12:
                    level[i] = level[j] + 1
                    waiting.append(i)
        sources = [i for i in level if costs[i] > 1e-12]
        if not sources:
            break
        arcs = {i: iter(list(near[i])) for i in level}
        for source in sources:
            path = [source]
            while path and costs[source] > 1e-12:
                i = path[-1]
                if costs[i] < -1e-12 and len(path) > 1:
                    flow = min(costs[source], -costs[i], *(near[a][b] for a, b in zip(path, path[1:])))
                    costs[source] -= flow
                    costs[i] += flow
                    for a, b in zip(path, path[1:]):
                        near[a][b] -= flow
                        near[b][a] += flow
                    arcs |= {a: iter([b, *arcs[a]]) for a, b in zip(path, path[1:])}
                    path = [source]
                    continue
                step = next((j for j in arcs[i] if level.get(j, -1) == level[i] - 1 and near[i][j] > 1e-12), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)
        for i in left:
            costs[i] = 0.0 if abs(costs[i]) <= 1e-12 else costs[i]
    for i in left:
        side[i] = i not in level
    return side


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The page's blocks that the minimum cut calls content, one per line."""
    found = blocks(page)
    costs, ties, last = [], {}, {}
    for i, block in enumerate(found):
        costs.append(MARKED * block.marked if block.marked else float(np.clip(np.dot(features(block), weights), -DOUBT, DOUBT)))
        if i:
            ties[i - 1, i] = TIE / (1 + block.distance)
        if last.get(block.parent, i - 1) != i - 1:
            ties[last[block.parent], i] = KIN
        last[block.parent] = i
    return "\n".join(block.text for block, content in zip(found, minimum_cut(costs, ties)) if content)


def classifier(pages: DataFrame, sample: int = 2_000, of_page: int = 50) -> np.ndarray:
    """The classifier's weights, fitted on the marked blocks of at most ``sample`` pages.

    The pages are drawn by hash, copies of a page once, and at most ``of_page``
    blocks of each, evenly spread, are used, so what reaches the driver is
    bounded. Without marked blocks of both kinds the weights are zero.
    """
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page, draw in zip(batch["html"], batch["draw"]):
                marked = [b for b in blocks(page) if b.marked]
                rows.append((draw, [[*features(b), float(b.marked > 0)] for b in marked[::len(marked) // of_page + 1]]))
            yield pd.DataFrame(rows, columns=["draw", "x"])

    pages = pages.select("html", F.xxhash64("html").alias("draw"))
    last = pages.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    rows = pages.filter(F.col("draw") <= last).mapInPandas(seen, "draw long, x array<array<double>>").dropDuplicates(["draw"]).collect()
    table = np.array(sorted(x for r in rows for x in r.x)).reshape(-1, len(FEATURES) + 1)
    return fit_classifier(table[:, :-1], table[:, -1])


def with_main_text(pages: DataFrame, to: str = "text", weights: np.ndarray | None = None) -> DataFrame:
    """Web pages with the column ``to``: the main text of ``html``, a line per block.

    It leaves out menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and readers' comments. Character references are decoded,
    and white space within a block is one space. A null or empty page, and one
    without main text, gives an empty text. All other columns stay, as do
    repeated rows; a column ``to`` that was there is replaced. ``weights`` are
    those of :func:`classifier`, which else is fitted on the pages themselves.
    """
    model = classifier(pages) if weights is None else weights

    @F.pandas_udf("string")
    def text(page: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, model) for p in page], dtype=object)

    return pages.withColumn(to, text("html"))
