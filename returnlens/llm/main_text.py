"""Main text of web pages: a minimum cut separates blocks of content from boilerplate.

A page becomes a list of text blocks in a tree of elements. A classifier says how
much each block looks like content or boilerplate; that is what it costs to label
it otherwise, the capacity of its edge to the source or the sink. Neighbours in
the page, and blocks near each other in the element tree, are joined by edges that
cost something when their labels differ. The maximum flow finds the cheapest
labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.rows import in_slices

# Costs, in thousandths of a unit of log-odds.
ROLE_COST = 10_000  # what the page itself says about a part, by element or class name
MOST_BY_LOOKS = 3000  # how far length, links and signs of a block can speak against that
NEXT_BLOCKS = 1500  # between blocks that follow each other
SAME_ELEMENT = 1000  # between a block, or an element, and the element that it is in

TOKEN = re.compile(r"""(?isx)
    <!--.*?(?:-->|\Z)                                                        # comments
  | <(script|style|title|textarea|noscript|iframe|template)\b[^>]*>.*?(?:</\1\s*>|\Z)  # elements whose inside is no markup
  | <(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>                   # tags
  | <(/?)([a-z][^\s/<>]*)([^<>]*)(?:>|\Z)                                     # tags with odd quotes, or cut off
  | <[!?/][^>]*(?:>|\Z)                                                      # declarations
""")
BLOCK_ELEMENTS = frozenset(
    "html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption header footer nav aside form fieldset legend address details summary menu dialog "
    "button select option".split())
VOID_BLOCKS = frozenset(["hr"])
CONTENT_ELEMENTS = frozenset(["article", "main"])
BOILERPLATE_ELEMENTS = frozenset("head nav footer aside form menu dialog button select".split())
CONTENT_NAMES = frozenset("article content story post entry".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs footer "
    "header sidebar comment comments reply replies disqus cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "share sharing social related recommended pagination login signup search".split())
# An element that begins ends an open one of these, unless one of the listed elements lies between.
CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr", ("table",)),
          "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}
NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")


@dataclass
class Block:
    """A piece of text without block elements inside: decoded, white space as single blanks."""

    text: str
    linked: int  # characters of it in links
    element: str
    role: int  # 1: in a part named as content, -1: as boilerplate, 0: neither
    parent: int  # number of the element that it is in


def _role(element: str, attributes: str, outer: int) -> int:
    """Role of the inside of an element; what is within boilerplate stays boilerplate."""
    if outer < 0 or element in BOILERPLATE_ELEMENTS or (element == "header" and outer == 0):
        return -1
    names = {word for value in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", value.lower())} if attributes else set()
    if names & BOILERPLATE_NAMES and element not in ("html", "body", "main"):
        return -1
    return 1 if element in CONTENT_ELEMENTS or names & CONTENT_NAMES else outer


def blocks_of(html: str) -> tuple[list[Block], list[int]]:
    """The text blocks of a page in order, and for every element the number of the one around it (-1: none)."""
    blocks, parents = [], [-1]
    stack = [("", 0, 0)]  # open block elements: name, role, number
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    links, linked, at = 0, 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            pieces.append(piece)
            linked += len(piece) if links else 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                element, role, number = stack[-1]
                blocks.append(Block(text, linked, element, role, number))
            pieces.clear()
        linked = 0

    def close(element: str) -> None:
        while stack[-1][0] != element:
            opened[stack.pop()[0]] -= 1
        opened[stack.pop()[0]] -= 1

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        ending, element, attributes = token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
        if element is None:
            continue
        element = element.lower()
        if element == "a":
            links = max(links + (-1 if ending else 1), 0)
        elif element == "br":
            pieces.append(" ")
        elif element in VOID_BLOCKS:
            finish()
        elif element in BLOCK_ELEMENTS:
            finish()
            links = 0
            if ending:
                if opened[element]:
                    close(element)
                continue
            if stack[-1][0] == "p":
                close("p")
            if element in CLOSES:
                ended, borders = CLOSES[element]
                for name, _, _ in reversed(stack):
                    if name in borders or not name:
                        break
                    if name in ended.split():
                        close(name)
                        break
            parents.append(stack[-1][2])
            stack.append((element, _role(element, attributes, stack[-1][1]), len(parents) - 1))
            opened[element] += 1
    add(html[at:])
    finish()
    return blocks, parents


def looks(block: Block) -> list[str]:
    """What a block looks like, without what the page says about it."""
    words = block.text.count(" ") + 1
    return [f"words {min(words.bit_length(), 10)}", f"links {4 * min(block.linked, len(block.text)) // len(block.text)}",
            f"sentence {block.text[-1] in '.!?:;…。！？'}", f"stops {min(sum(map(block.text.count, '.,;')), 8).bit_length()}",
            f"rights {'©' in block.text}"]


def cost_table(counts: dict[str, tuple[int, int]]) -> dict[str, int]:
    """Log-odds of each look from its numbers of content and boilerplate blocks, smoothed."""
    kinds: dict[str, list[int]] = {}
    for look, (content, other) in counts.items():
        total = kinds.setdefault(look.split()[0], [0, 0])
        total[0], total[1] = total[0] + content, total[1] + other
    return {look: round(1000 * (log((content + 1) / (kinds[look.split()[0]][0] + 2)) - log((other + 1) / (kinds[look.split()[0]][1] + 2))))
            for look, (content, other) in counts.items()}


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Labels with the least total cost; True is content.

    Labelling node i as boilerplate costs ``costs[i]`` where that is positive, as
    content ``-costs[i]`` where it is negative. ``edges`` (i, j, capacity) cost
    their capacity where the labels differ. Nodes that outweigh all their edges
    are labelled first and pass their edges' capacity on to their neighbours;
    the maximum flow labels what is left.
    """
    costs = list(costs)
    near: list[dict[int, int]] = [{} for _ in costs]
    for i, j, capacity in edges:
        if i != j:
            near[i][j] = near[j][i] = near[i].get(j, 0) + capacity
    weight = [sum(around.values()) for around in near]
    labels: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if labels[i] is None and (abs(costs[i]) > weight[i] or not weight[i]):
            labels[i] = costs[i] > 0
            for j, capacity in near[i].items():
                if labels[j] is None:
                    costs[j] += capacity if labels[i] else -capacity
                    weight[j] -= capacity
                    waiting.append(j)
    rest = [i for i, label in enumerate(labels) if label is None]
    if rest:
        content = _source_side({i: costs[i] for i in rest}, {i: {j: c for j, c in near[i].items() if labels[j] is None} for i in rest})
        for i in rest:
            labels[i] = i in content
    return labels


def _source_side(costs: dict[int, int], left: dict[int, dict[int, int]]) -> set[int]:
    """Nodes that the source still reaches after the maximum flow; ``left`` has the capacities between nodes."""
    supply = {i: c for i, c in costs.items() if c > 0}
    demand = {i: -c for i, c in costs.items() if c < 0}
    while True:
        # Distances from the source; flow then only moves one step further at a time.
        level = dict.fromkeys((i for i, c in supply.items() if c), 0)
        queue, open_sink = deque(level), False
        while queue:
            i = queue.popleft()
            open_sink |= demand.get(i, 0) > 0
            for j, capacity in left[i].items():
                if capacity and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not open_sink:
            return set(level)
        steps = {i: iter(list(left[i])) for i in level}
        for start in [i for i, c in supply.items() if c]:
            path = [start]
            while path and supply[start]:
                i = path[-1]
                if demand.get(i):
                    flow = min(supply[start], demand[i], *(left[a][b] for a, b in zip(path, path[1:])))
                    supply[start] -= flow
                    demand[i] -= flow
                    for a, b in zip(path, path[1:]):
                        left[a][b] -= flow
                        left[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(zip(path, path[1:])) if not left[a][b]), len(path) - 1)
                    del path[full + 1:]
                    continue
                for j in steps[i]:
                    if left[i][j] and level.get(j) == level[i] + 1:
                        path.append(j)
                        break
                else:
                    level[i] = -1  # nothing leads on from here
                    path.pop()


def main_text(html: str | None, costs: dict[str, int]) -> str:
    """The content blocks of a page in order, a line each."""
    blocks, parents = blocks_of(html or "")
    capacities = []
    for block in blocks:
        by_looks = sum(costs.get(look, 0) for look in looks(block))
        capacities.append(ROLE_COST * block.role + max(-MOST_BY_LOOKS, min(MOST_BY_LOOKS, by_looks)))
    first = len(blocks)  # elements follow the blocks as nodes without a cost of their own
    edges = [(i, i + 1, NEXT_BLOCKS) for i in range(first - 1)]
    used = {block.parent for block in blocks}
    edges += [(i, first + block.parent, SAME_ELEMENT) for i, block in enumerate(blocks)]
    for element in range(len(parents) - 1, 0, -1):  # elements come after those around them
        if element in used and parents[element] > 0:
            used.add(parents[element])
            edges.append((first + element, first + parents[element], SAME_ELEMENT))
    labels = minimum_cut(capacities + [0] * len(parents), edges)
    return "\n".join(block.text for block, content in zip(blocks, labels) if content)


def _count_looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, int]] = Counter()
    for batch in in_slices(batches):
        for html in batch.column("html").to_pylist():
            counts.update((look, block.role) for block in blocks_of(html or "")[0] if block.role for look in looks(block))
    yield pa.RecordBatch.from_pylist(
        [{"look": look, "role": role, "n": n} for (look, role), n in counts.items()],
        schema=pa.schema([("look", pa.string()), ("role", pa.int32()), ("n", pa.int64())]))


def fit_costs(pages: DataFrame, html_col: str = "html") -> dict[str, int]:
    """What looks tell about blocks, learned from the parts of all pages that are named as content or boilerplate.

    The result has an entry for each of a few dozen looks; it is empty for pages without such parts.
    """
    counted = pages.select(F.col(html_col).alias("html")).mapInArrow(_count_looks, "look string, role int, n bigint")
    totals = counted.groupBy("look").agg(F.sum(F.when(F.col("role") > 0, F.col("n")).otherwise(0)).alias("content"),
                                         F.sum(F.when(F.col("role") < 0, F.col("n")).otherwise(0)).alias("other"))
    return cost_table({row.look: (row.content, row.other) for row in totals.collect()})


def extract_main_text(pages: DataFrame, costs: dict[str, int], id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, text and n_chars (its code points).

    ``text`` has the page's main text, a line per block, with character references
    decoded and white space within a block as one blank. It is empty for a null
    or empty page and for one without content.
    """
    shared = pages.sparkSession.sparkContext.broadcast(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [main_text(html, shared.value).encode("utf-8", "replace").decode() for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, url string, text string, n_chars bigint").toDF(id_col, url_col, "text", "n_chars")
