"""Main text of web pages by two passes over their blocks.

The first pass labels each block by its place in the page, link density, length and share of stop
words.  Short blocks that give no clue inherit the label of the nearest decided neighbours in the
second pass; headings go with the text that they introduce.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch prose.
STOP_WORDS = frozenset(
    """the of and to in a is that for it was on with as by at this are be from or an not have had he his
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat
    de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec
    el y los del las por con una su para no lo como más o pero sus al
    il di che e non per si da sono i della
    o do da os dos em não uma com ao
    het een van op te dat voor zijn met niet""".split()
)

#: Elements whose contents are never shown as text.
HIDDEN = frozenset("script style template noscript svg math iframe object select textarea title canvas audio video datalist".split())
#: Those whose contents run to the end of the page if the end tag is missing; of the others only the tag is skipped then.
RAW_TEXT = frozenset("script style title textarea iframe".split())
#: Elements around text that is not part of an article.
FURNITURE = frozenset("nav footer aside menu dialog button fieldset".split())
#: Elements that hold the article.
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next of their kind ends.
CLOSED_BY_NEXT = frozenset("p li td th tr dt dd option".split())

#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hgroup hr main menu nav ol p pre search section table ul".split()) | HEADINGS

#: What an element's surroundings say about its text, from article text up to what never belongs to it.
TEXT, WRAPPED, NAMED, FIRM = range(4)

#: Words in class, id and role attributes that name page furniture.
_NAMES = (
    r"ads?|adverts?|advertisements?|advertising|sponsored|promo|breadcrumbs?|comments?|disqus|replies|respond|cookies?|consent|notice|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|complementary|contentinfo"
)
#: Those that, as part of a longer name such as "no-sidebar", often tell how a wrapper around the article looks.
_LAYOUT = r"banner|sidebar|menu|menubar|nav|navbar|navigation|footer|masthead|widget|toolbar|search|header"
_NAMED = re.compile(rf"(?:^|[\s_-])(?:{_NAMES})(?:$|[\s_-])|(?:^|\s)(?:{_LAYOUT})(?:$|\s)", re.IGNORECASE)
_WRAPPER = re.compile(rf"(?:^|[\s_-])(?:{_LAYOUT})(?:$|[\s_-])", re.IGNORECASE)
_HEADER = re.compile(r"(?:^|(?<=[\s_-]))header(?=$|[\s_-])", re.IGNORECASE)
#: Names that say how a wrapper looks or what it has, such as "has-comments", "no-ads" or "comments-open".
_STATE = re.compile(r"(?:has|have|no|with|without|show|hide|is)[-_].+|.+[-_](?:open|opened|closed|enabled|disabled|active)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.DOTALL)

#: Share of a block's characters in links from which it is a list of links.
LINKED = 0.5
#: Characters up to which a block without clues is short, and from which stop words settle it.
SHORT = 70
#: Share of stop words of running prose.
PROSE = 0.2
#: Ends of sentences in many scripts, and the characters that at most lie between two in prose.
_SENTENCE = re.compile(r"[.!?…։؟।॥።](?=[\s\"'»”’)\]]|$)|[。！？]")
SENTENCE = 400
#: Characters of scripts that write a word with one or two of them.
_DENSE = re.compile(r"[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")


@dataclass
class Block:
    text: str
    linked: float
    mark: int
    article: bool
    heading: bool = False


@dataclass
class _Open:
    name: str
    mark: int
    article: bool
    link: bool = False


def _name_mark(names: str, in_article: bool) -> int:
    """What the names of an element say about it; an article's own header is text."""
    if in_article:
        names = _HEADER.sub("", names)
    if _NAMED.search(" ".join(n for n in names.split() if not _STATE.fullmatch(n))):
        return NAMED
    return WRAPPED if _WRAPPER.search(names) or _NAMED.search(names) else TEXT


@dataclass
class _Page:
    open: list[_Open] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    parts: list[tuple[str, bool]] = field(default_factory=list)

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.parts).split())
        if text:
            linked = sum(len("".join(t.split())) for t, link in self.parts if link)
            top = self.open[-1] if self.open else _Open("", TEXT, False)
            self.blocks.append(Block(text, linked / len(text.replace(" ", "")), top.mark, top.article, top.name in HEADINGS))
        self.parts = []

    def start(self, name: str, attributes: str) -> None:
        if name in CLOSED_BY_NEXT and self.open and self.open[-1].name == name:
            self.open.pop()
        if name in ENDS_PARAGRAPH:
            self.end_paragraph()
        if self.open and self.open[-1].name == "head":  # all that may stand in a head is hidden or void and never comes here
            self.open.pop()
        found: dict[str, str] = {}
        for m in _ATTRIBUTE.finditer(attributes or ""):
            found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
        above = self.open[-1] if self.open else _Open("", TEXT, False)
        role = found.get("role", "").lower()
        main = name == "main" or role == "main"
        opens = main or name in ARTICLE or role == "article" or found.get("itemprop") == "articleBody"
        inherited = TEXT if opens and above.mark <= (NAMED if main else WRAPPED) else above.mark
        if "hidden" in found or found.get("aria-hidden") == "true" or name in FURNITURE or (name == "header" and not above.article):
            own = FIRM
        elif opens or name in ("html", "body"):
            own = TEXT
        else:
            own = _name_mark(" ".join(found[k] for k in ("class", "id", "role") if k in found), above.article)
            own = max(own, WRAPPED) if name == "form" else own
        self.open.append(_Open(name, max(inherited, own), above.article or opens, above.link or (name == "a" and "href" in found)))

    def end_paragraph(self) -> None:
        """Close an open paragraph, and what is open inside it, before an element that can't stand in one."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name == "p":
                del self.open[i:]
                return
            if self.open[i].name not in INLINE:
                return

    def end(self, name: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name == name:
                del self.open[i:]
                return


def page_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, white space collapsed and character references decoded."""
    page, at, unended = _Page(), 0, set()
    while tag := _MARKUP.search(html, at):
        if tag.start() > at:
            page.parts.append((unescape(html[at : tag.start()]), bool(page.open) and page.open[-1].link))
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in HIDDEN and not closing:
            if not tag[0].endswith("/>"):
                end = None if name in unended else re.compile(rf"</{re.escape(name)}\s*(?:>|\Z)", re.IGNORECASE).search(html, at)
                if end:
                    at = end.end()
                elif name in RAW_TEXT:
                    at = len(html)
                else:
                    unended.add(name)
            continue
        if name == "br":
            page.parts.append((" ", False))
            continue
        if name not in INLINE:
            page.end_block()
        if closing:
            page.end(name)
        elif name not in VOID and not tag[0].endswith("/>"):
            page.start(name, tag[3])
    page.parts.append((unescape(html[at:]), False))
    page.end_block()
    return page.blocks


def _weight(text: str) -> int:
    """The text's length in characters of an alphabet."""
    return len(text) if text.isascii() else len(text) + 2 * len(_DENSE.findall(text))


def _stop_words(text: str) -> bool:
    """Whether the text has as many stop words as prose in one of their languages."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= PROSE * len(words)


def _sentences(text: str) -> bool:
    """Whether the text ends its sentences as prose of any language does."""
    return len(_SENTENCE.findall(text)) * SENTENCE >= len(text)


def _first_pass(block: Block, known: bool = True) -> bool | None:
    """True for article text, False for boilerplate, None where the block gives no clue.

    ``known`` tells whether the page is in a language whose stop words are listed.
    """
    if block.mark:
        return False
    if block.article:
        return True
    if block.linked >= LINKED:
        return False
    if _weight(block.text) <= SHORT:
        return None
    return _stop_words(block.text) if known else _sentences(block.text)


def _known_language(blocks: list[Block]) -> bool:
    """Whether most of the page's running text has the stop words of a listed language."""
    sizes = {True: 0, False: 0}
    for block in blocks:
        if not block.mark and block.linked < LINKED and _weight(block.text) > SHORT:
            stops = _stop_words(block.text)
            if stops or _sentences(block.text):
                sizes[stops] += _weight(block.text)
    return sizes[True] >= sizes[False]


def main_text(html: str | None) -> str:
    """The article's blocks joined by line breaks; empty if there are none.

    If the page marks its article, only that part counts.  A form or a layout name around all of
    the page's prose doesn't make it furniture.
    """
    blocks = page_blocks(html or "")
    text = _chosen(blocks)
    if text or all(b.mark != WRAPPED for b in blocks):
        return text
    lifted = [replace(b, mark=TEXT) if b.mark == WRAPPED else b for b in blocks]
    known = _known_language(lifted)
    return _chosen(lifted) if any(_weight(b.text) > SHORT and _first_pass(b, known) for b in lifted) else ""


def _chosen(blocks: list[Block]) -> str:
    if any(b.article and not b.mark for b in blocks):
        blocks = [b for b in blocks if b.article]
    known = _known_language(blocks)
    labels = [_first_pass(b, known) for b in blocks]
    if not any(x is not None for x in labels):
        return "\n".join(b.text for b in blocks)
    return "\n".join(b.text for b, kept in zip(blocks, _second_pass(labels, [b.heading for b in blocks])) if kept)


def _second_pass(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; between two as near, both must be article text.

    Headings take the label of the next decided block, if one follows.
    """
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    kept = []
    for label, heading, (steps_back, back), (steps_on, on) in zip(labels, headings, before, after):
        if label is not None:
            kept.append(label)
        elif heading and steps_on < float("inf"):
            kept.append(on)
        elif steps_back == steps_on:
            kept.append(back and on)
        else:
            kept.append(back if steps_back < steps_on else on)
    return kept


def _nearest(labels: list[bool | None]) -> list[tuple[float, bool]]:
    """For each block the steps back to the last decided one, and its label."""
    steps, last, found = float("inf"), False, []
    for label in labels:
        steps, last = (0, label) if label is not None else (steps + 1, last)
        found.append((steps, last))
    return found


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text of each page.

    Null and empty pages give an empty text.  All other columns pass through; one named ``text``
    is replaced.
    """

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    return pages.withColumn("text", extract(F.col(html_column)))
