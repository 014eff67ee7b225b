"""Main text of web pages by two-pass block rules.

The first pass splits a page into blocks and decides those that are clear from their
element, link density, length and share of stop words. The second pass labels the short,
ambiguous blocks like the nearest decided ones.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*+"""
#: Skipped whole: comments, self-closed drawings and formulas, and elements without article
#: text. A drawing, formula, button or list of choices that is never closed ends at the next block.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)(?![\w:-]){_ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|textarea|iframe|object|canvas|title)(?![\w:-]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(svg|math|button|select)(?![\w:-]){_ATTRIBUTES}>"
    rf"(?:[^<]*+(?:<(?!/?\2(?![\w:-]))[^<]*+)*+</\2\s*>|.*?(?=</?(?:{'|'.join(sorted(BLOCKS))})(?![\w:-])|\Z))"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^<>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|[^<]+|<",
    re.S | re.I,
)
#: Elements that can hold several blocks; the innermost open ones decide what a block belongs to.
HOLDERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
AROUND = frozenset("aside dialog footer menu nav".split())
#: Words in class, id and role attributes that name parts of a page around its article.
AROUND_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent "
    "contentinfo cookie cookies copyright discussion disqus feedback footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion reader-comments recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has he her his in is it not of on or she that the they this to was were which with you "
    "als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wie zu "
    "au avec ce dans de du elle en est et il la le les mais ne par pas plus pour que qui se sont sur un une "
    "como con del el la las lo los más no para pero por se sin su sus una y".split()
)
#: Before one of these names, they tell how a page is laid out: "has-sidebar", "content-with-sidebar".
LAYOUT_WORDS = frozenset("has have hide no show with without".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")

#: Words from which a block counts as long.
LONG_WORDS = 10
MIN_STOP_SHARE = 0.15
MAX_LINK_SHARE = 0.5


def _names_around(attributes: str) -> bool:
    """Whether a class, id or role names a part around the article."""
    for m in _NAMES.finditer(attributes):
        for name in re.split(r"[^a-z0-9-]+", (m[1] or m[2] or m[3] or "").lower()):
            words = re.split(r"(?<=[a-z])-", name)
            if name in AROUND_NAMES or any(w in AROUND_NAMES and before not in LAYOUT_WORDS for before, w in zip(["", *words], words)):
                return True
    return False


def _place(tag: str, attributes: str, outer: tuple[str, int, int]) -> tuple[str, int, int]:
    """Where the content of an opening holder stands: its role, and how many named parts and forms are around it."""
    role, named, forms = outer
    if tag in AROUND or tag == "header" and role != "article":
        role = "around"
    elif tag in ("article", "main") and role != "around":
        role = "article"
    return role, named + (tag != "body" and _names_around(attributes)), forms + (tag == "form")


def _settled(blocks: list[tuple[str, tuple[str, int, int], int]]) -> list[tuple[str, str, int]]:
    """Decide which named parts and forms are around the article, and which ones hold it.

    Those around every article of the page hold it, and so do forms around all its text.
    """
    article = min((named + forms for _, (role, named, forms), _ in blocks if role == "article"), default=0)
    page = min((forms for text, (role, _, forms), links in blocks if role != "around" and links <= MAX_LINK_SHARE * len(text)), default=0)

    def settle(role: str, named: int, forms: int) -> str:
        inside = named + forms <= article if role == "article" else not named and forms <= page
        return role if inside else "around"

    return [(text, settle(*place), links) for text, place, links in blocks]


def page_blocks(page: str) -> list[tuple[str, str, int]]:
    """``(text, role, characters in links)`` of every block with text, in page order."""
    blocks, pieces, open_holders, linked, links = [], [], [("", ("open", 0, 0))], 0, 0

    def close():
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, open_holders[-1][1], links))
        pieces.clear()
        links = 0

    for token in _TOKEN.finditer(page):
        tag = token[4] or token[7]
        if tag is None:
            text = token[0]
            if text[0] != "<" or len(text) == 1:
                pieces.append(text)
                if linked:
                    links += len(text)
            continue
        tag, closing = tag.lower(), token[3] or token[6]
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            linked = not closing
        elif tag in BLOCKS:
            close()
            if tag not in HOLDERS:
                continue
            if not closing:
                open_holders.append((tag, _place(tag, token[5] or token[8] or "", open_holders[-1][1])))
                linked = False
            elif any(t == tag for t, _ in open_holders):
                while open_holders.pop()[0] != tag:
                    pass
    close()
    return _settled(blocks)


def main_text(page: str) -> str:
    """The blocks of the article, joined by line feeds; empty if there are none.

    Short blocks follow the nearest decided block of their kind. Without any, those in an
    article stay, and so do all others on a page that has no clear article text. The share of
    stop words tells only on pages where at least half of the long text reaches it; others
    are in another language.
    """
    blocks = page_blocks(page)
    labels: list[bool | None] = []
    unsure, reached, long_words = [], 0, 0
    for text, role, links in blocks:
        words = _WORD.findall(text.lower())
        if role == "around" or links > MAX_LINK_SHARE * len(text) and role != "article":
            labels.append(False)
        elif len(words) < LONG_WORDS:
            labels.append(None)
        else:
            common = sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)
            long_words += len(words)
            reached += common * len(words)
            if role != "article" and not common:
                unsure.append(len(labels))
            labels.append(role == "article" or common)
    if 2 * reached < long_words:
        for i in unsure:
            labels[i] = True
    before = _nearest(labels, blocks, range(len(blocks)))
    after = _nearest(labels, blocks, range(len(blocks) - 1, -1, -1))
    kept, plain = [], not any(labels)
    for i, (text, role, _) in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = [x for x in (before[i], after[i]) if x]
            label = min((abs(at - i), not good) for at, good in near)[1] is False if near else role == "article" or plain
        if label:
            kept.append(text)
    return "\n".join(kept)


def _nearest(labels, blocks, order) -> list[tuple[int, bool] | None]:
    """The last decided block of the same kind of holder, walking in ``order``."""
    found, last = [None] * len(labels), {}
    for i in order:
        role = blocks[i][1]
        if labels[i] is None:
            found[i] = last.get(role)
        else:
            last[role] = (i, labels[i])
    return found


def _extract(batches):
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            texts = [main_text(page or "") for page in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and ``n_chars``, its number of characters.

    Null and empty pages have an empty text. Ids, which are whole
    numbers, and urls are carried along, null or not.
    """
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return source.mapInArrow(_extract, "id long, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars")
    )
