"""Extract a page's main text as the maximum-scoring run of its blocks.

A page is read as words and tags. Words score above zero, tags and the words of
links and page furniture below it, by weights learned from pages whose markup
names the article. One linear scan finds the contiguous region with the highest
sum. Its blocks are the main text, without any furniture inside it. Furniture inside
a marked article has no score, so an advert doesn't part a heading from its text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages to learn the weights from, about.
SAMPLE = 2000
#: A tag that is never part of an article outweighs so many words.
TAG_WORDS = 20.0

# Elements whose text is never shown as part of a page's body.
HIDDEN = "script|style|title|noscript|template|textarea|iframe|svg|select|object|canvas"
# Elements that hold page furniture.
FURNITURE = frozenset("nav header footer aside form button dialog menu".split())
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = frozenset(("article", "main"))

_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>"']|"[^"]*"|'[^']*')*)|[^>]*)>|<[!?][^>]*>|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)


def _furniture(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element holds page furniture, and whether that is readers' comments."""
    if not attributes:
        return tag in FURNITURE, False
    named = {word for groups in _NAMES.findall(attributes)
             for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(groups)).lower())}
    if tag in ("html", "body"):
        return False, False
    return (tag in FURNITURE or bool(named & FURNITURE_NAMES) or bool(_UNSEEN.search(attributes)),
            bool(named & COMMENTS))


def read_page(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The page's tokens in order: (feature, text, in an article, in furniture).

    The feature is a tag such as `p` or `/p`, or `word`, `link` or `furniture` for text.
    """
    inside, depth, comments = "", 0, False   # the furniture element being read
    links = articles = nested = 0   # nested: articles inside the furniture, such as comments
    for match in _TOKENS.finditer(page):
        closing, tag, attributes, text = match.group(2, 3, 4, 5)
        if text is not None:
            yield "furniture" if inside else "link" if links > 0 else "word", text, articles > 0, bool(inside)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        furniture = bool(inside)
        if inside:
            if tag == inside:
                depth += -1 if closing else 1
                if depth == 0:
                    inside = ""
            elif tag in ARTICLES and not closing and not comments and not _furniture(tag, attributes)[0]:
                inside = ""   # furniture that was never closed, or a wrapper named after some
        elif not closing and tag not in EMPTY:
            found, comments = _furniture(tag, attributes)
            if found:
                inside, depth, nested = tag, 1, 0
        if tag == "a":
            links = 0 if closing else 1
        if tag in ARTICLES and closing:
            if furniture and nested:
                nested -= 1
            else:
                articles = max(0, articles - 1)
        yield ("/" if closing else "") + tag, "", articles > 0, furniture or bool(inside)
        if tag in ARTICLES and not closing:
            if inside:
                nested += 1
            else:
                articles += 1


def count_features(pages: list[str]) -> tuple[Counter, Counter]:
    """How often each feature stands in an article and elsewhere; text counts by words."""
    counts = Counter(), Counter()
    for page in pages:
        for feature, text, in_article, _ in read_page(page):
            counts[not in_article][feature] += len(text.split()) if text else 1
    return counts


def learn_weights(inside: dict[str, int], outside: dict[str, int]) -> dict[str, float]:
    """Log-odds of standing in an article: above zero for plain words, below for all else."""
    weights = {}
    for feature in {"word", "link", "furniture", *inside, *outside}:
        odds = math.log((inside.get(feature, 0) + 1) / (outside.get(feature, 0) + 1))
        if feature == "word":
            weights[feature] = max(odds, 1.0)
        elif feature in ("link", "furniture"):
            weights[feature] = min(odds, -0.5)
        else:
            weights[feature] = min(odds / 5, -0.005) * TAG_WORDS
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, one a line."""
    pieces: list[str] = []
    blocks: list[str] = []
    best = total = 0.0
    first = best_first = best_last = 0   # blocks of the current and of the best region

    def close() -> None:
        nonlocal best, best_first, best_last
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(text)
            if total > best:
                best, best_first, best_last = total, first, len(blocks)

    for feature, text, in_article, furniture in read_page(page):
        skipped = in_article and furniture
        if text:
            total += 0 if skipped else weights[feature] * len(text.split())
            if feature != "furniture":
                pieces.append(text)
        else:
            name = feature.removeprefix("/")
            if name in BLOCKS:
                close()
            elif name == "br":
                pieces.append(" ")
            total += 0 if skipped else weights.get(feature, -0.005 * TAG_WORDS)
        if total <= 0 and not any(map(str.strip, pieces)):
            total, first = 0.0, len(blocks)
    close()
    return "\n".join(blocks[best_first:best_last])


def learn_page_weights(pages: DataFrame, *, markup: str = "html", sample: int = SAMPLE) -> dict[str, float]:
    """Weights from about `sample` pages with an <article> or <main>, chosen by hash."""
    labelled = pages.select(F.col(markup).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    count = labelled.count()
    chosen = labelled.filter(F.pmod(F.xxhash64("html"), F.lit(2**30)) * F.lit(count) < sample * 2.0**30)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = count_features(batch.column(0).to_pylist())
            names = sorted({*inside, *outside})
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                 pa.array([outside[n] for n in names], pa.int64())], ["feature", "inside", "outside"])

    rows = (chosen.mapInArrow(count_all, "feature string, inside bigint, outside bigint")
            .groupBy("feature").agg(F.sum("inside"), F.sum("outside")).collect())
    return learn_weights({r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows})


def extractor(weights: dict[str, float]) -> Callable[[Column], Column]:
    """A column function from a page's HTML to its main text.

    Null and empty pages, and pages without any text, give an empty text. Text in
    no element counts as a block; elements that are never closed end with the page.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py() or "", weights) for p in pages), pa.string())

    return extract
