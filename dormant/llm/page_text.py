"""The main text of web pages, found with a style tree per host.

The pages of a host are merged into one tree: a node stands for all elements
with the same path of tags and classes. Templates show in it. A branch that
looks the same and says the same on every page carries little information,
and an article's paragraphs differ from page to page. Each node's importance
is the entropy of its layouts (presentation) and of its texts (content) over
the pages, and branches of low importance are removed from each page.

Elements that are declared to be something else than the article, such as
navigation, comments or adverts, are removed from a page too, however long,
unless the page has its only heading or article element there. Class names
also say what a wrapper has beside the article (``has-sidebar``), and forms may
wrap whole pages; such elements are removed only if they hold the smaller part
of what is left of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.storage import stored
from dormant.llm.url_filter import host_of

#: A branch is removed below this importance.
LEAST_IMPORTANCE = 0.2
#: Importance is measured as if a host had so many further pages on which nothing is repeated, since few pages prove little.
UNSEEN_PAGES = 4
#: Weight of a node's content against its presentation.
CONTENT_WEIGHT = 0.9
#: Pages whose blocks a task unpacks at a time.
PAGES = 256

#: Elements without a text of their own, elements that aren't the article, and elements within a line.
SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "canvas", "math"}
ASIDE = {"nav", "header", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks that end an open paragraph, and elements that end an open one of their kind.
ENDS_SAME = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Words in a class, id or role that declare an element to be something else than the article.
DECLARED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menus?|breadcrumbs?|sidebar|footer|masthead|"
    r"comments?|replies|respond|disqus|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|share|sharing|social|related|recommended|pagination|pager|complementary|contentinfo|navigation)(?=$|[\s_-])",
    re.IGNORECASE,
)


#: Names that say what an element has beside or around it, or that it lists what was searched for.
MENTIONED = re.compile(
    r"^(?:has|with|no|without|is)[_-]|[_-](?:open|closed|on|off|enabled|disabled|results?|page|layout)$|content[_-]?sidebar|sidebar[_-]?content",
    re.IGNORECASE,
)
#: What follows an element in a style path that is something else than the article, or that may be.
OTHER, MAYBE_OTHER = "\t", " "
#: The elements by which a page marks its article, as parts of a style path.
MARKED = re.compile(r"/(?:h1|article|main)(?![^./\s])")


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the style path of the element around it.

    In a path, ``OTHER`` or ``MAYBE_OTHER`` follows elements declared to be something else than the article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, style path, whether its text shows
        self.blocks: list[tuple[str, str]] = []  # style path, text
        self.line: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text and (not self.open or self.open[-1][2]):
            self.blocks.append((self.open[-1][1] if self.open else "", text))

    def close(self) -> None:
        if self.rawdata.startswith("<!"):  # a comment or declaration without an end
            self.rawdata = ""
        super().close()
        self.end_block()

    def leave(self, place: int) -> None:
        self.end_block()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and not self.declared(attrs):
            return
        self.end_block()
        if tag in EMPTY:
            return
        if self.open and self.open[-1][0] == "p" and tag not in INLINE or tag in ENDS_SAME and self.open and self.open[-1][0] == tag:
            self.open.pop()
        named = " ".join(value or "" for name, value in attrs if name == "class").split()
        _, path, shows = self.open[-1] if self.open else ("", "", True)
        inside = any(one == "article" for one, _, _ in self.open)
        mark = MAYBE_OTHER if tag == "form" else ""
        if tag not in ("html", "body", "article", "main"):
            mark = self.declared(attrs) or mark
        if tag in ASIDE and not (tag == "header" and inside):
            mark = OTHER
        self.open.append((tag, "/".join([path, ".".join([tag, *named]) + mark]), shows and tag not in SILENT))

    @staticmethod
    def declared(attrs: list[tuple[str, str | None]]) -> str:
        """The mark of an element with these names; empty if they don't declare it."""
        names = [one for name, value in attrs if name in ("class", "id", "role") for one in (value or "").split() if DECLARED.search(one)]
        return (MAYBE_OTHER if all(map(MENTIONED.search, names)) else OTHER) if names else ""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pages have no marked sections; what looks like one is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open and self.open[-1][0] == tag and tag not in EMPTY and tag not in INLINE:
            self.leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.leave(place)
                return
            if self.open[place][0] in ("article", "main", "body") and tag in ENDS_SAME:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2]:
            self.line.append(data)


def read_page(html: str) -> list[tuple[str, str]]:
    """Style path and text of each block of a page, in page order."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def main_blocks(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """``blocks`` without the branches that are something else than the article.

    >>> main_blocks([("/div.has-sidebar /p", "The article"), ("/div.has-sidebar /div.sidebar\\t/p", "More news than text")])
    [('/div.has-sidebar /p', 'The article')]
    """
    declared = {path: [path[: end + 1] for end, letter in enumerate(path) if letter in (OTHER, MAYBE_OTHER)] for path, _ in blocks}
    held: Counter[str] = Counter()
    marked: Counter[str] = Counter()  # blocks with a mark below the branch
    for path, text in blocks:
        held.update(dict.fromkeys(declared[path], len(text)))
        marked.update(branch for branch in declared[path] if MARKED.search(path, len(branch)))
    half, all_marked = sum(len(text) for _, text in blocks) / 2, sum(MARKED.search(path) is not None for path, _ in blocks)

    def stays(branch: str) -> bool:
        if held[branch] <= half:
            return False
        return branch[-1] == MAYBE_OTHER or marked[branch] > 0 and marked[branch] == all_marked

    kept = {branch: stays(branch) for branch in held}
    return [(path, text) for path, text in blocks if all(kept[branch] for branch in declared[path])]


def checksum(text: str) -> int:
    """64 bits that stand for a text."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks, and what each of its nodes says and looks like, once."""
    for batch in text_slices(batches, "html"):
        paths, said, nodes, content, shown = [], [], [], [], []
        for html in texts(batch, "html"):
            blocks = read_page(html)
            around: dict[str, list[str]] = {}
            for path, _ in blocks:
                around.setdefault(path.rpartition("/")[0], []).append(path)
            layout = {path: checksum("|".join(some)) for path, some in around.items()}
            features = [(path, True, checksum(text)) for path, text in dict.fromkeys(blocks)]
            features += [(path, False, layout[path.rpartition("/")[0]]) for path in dict.fromkeys(path for path, _ in blocks)]
            paths.append([path for path, _ in blocks])
            said.append([text for _, text in blocks])
            nodes.append([path for path, _, _ in features])
            content.append([is_text for _, is_text, _ in features])
            shown.append([value for _, _, value in features])
        kinds = [pa.list_(kind) for kind in (pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["page_id", "url", "host"]).columns, *map(pa.array, (paths, said, nodes, content, shown), kinds)],
            ["page_id", "url", "host", "paths", "texts", "nodes", "content", "shown"],
        )


def minor_branches(pages: DataFrame) -> DataFrame:
    """``host`` and ``minor``: the style paths whose importance on that host is low.

    Over the m different pages of a host, with ``UNSEEN_PAGES`` among them, a
    feature shared by k of them has the entropy log(k) / log(m): nearly 1 for a
    text that every page repeats, 0 for a text of one page. Content importance
    is 1 less the mean entropy of a node's texts. Presentation importance is
    the entropy of the layouts around it.
    Pages with equal content count as one, so an article served under many
    addresses doesn't look like a template.
    """
    different = pages.select("host", F.arrays_zip("nodes", "content", "shown").alias("features")).distinct()
    sizes = different.groupBy("host").agg((F.count("host") + UNSEEN_PAGES).alias("m"))
    shared = (
        different.select("host", F.inline("features"))
        .groupBy("host", F.col("nodes").alias("path"), "content", "shown")
        .agg(F.count("host").alias("k"))
    )
    nodes = shared.groupBy("host", "path").agg(
        F.avg(F.when(F.col("content"), F.log("k"))).alias("repeated"),
        F.sum(F.when(~F.col("content"), F.col("k"))).alias("n"),  # a page shows a node in one layout
        F.sum(F.when(~F.col("content"), F.col("k") * F.log("k"))).alias("alike"),
    )
    size = F.log("m")
    importance = CONTENT_WEIGHT * (1 - F.col("repeated") / size) + (1 - CONTENT_WEIGHT) * (F.log("n") - F.col("alike") / F.col("n")) / size
    return (
        nodes.join(sizes, "host")
        .where(importance < LEAST_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_set("path").alias("minor"))
    )


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of each page, from its blocks and the host's minor branches."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            some = batch.slice(start, PAGES)
            found = []
            for paths, said, minor in zip(*(some.column(name).to_pylist() for name in ("paths", "texts", "minor"))):
                dropped = set(minor or ())
                found.append("\n".join(text for _, text in main_blocks([one for one in zip(paths, said) if one[0] not in dropped])))
            yield pa.RecordBatch.from_arrays([*some.select(["page_id", "url"]).columns, pa.array(found, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page's main text.

    A block's white space is reduced to single spaces, and blocks are joined by
    line breaks. A null or empty page has an empty text, and so has one that
    holds nothing but menus and the like. Pages without a host share one style
    tree. Repeated rows give a row each, and count as one page in the tree.
    Broken markup is read as browsers do, and pages are read whole, however
    long. Only ``page_id``, ``url`` and ``html`` are read.
    """
    page_id = f"page_id {pages.schema['page_id'].dataType.simpleString()}"
    read = stored(
        pages.select("page_id", F.col("url").cast("string"), host_of(F.col("url")).alias("host"), F.col("html").cast("string")).mapInArrow(
            read_pages,
            f"{page_id}, url string, host string, paths array<string>, texts array<string>,"
            " nodes array<string>, content array<boolean>, shown array<long>",
        ),
        "page_blocks",
    )
    return (
        read.join(stored(minor_branches(read), "minor_branches"), "host", "left")
        .select("page_id", "url", "paths", "texts", "minor")
        .mapInArrow(join_blocks, f"{page_id}, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
