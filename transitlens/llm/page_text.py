"""Main text of web pages, by deducing each site's template.

Tokens of a page are its elements, each by its place in the nesting, and its
text blocks.  Tokens that occur equally often on the same
pages of a site form an equivalence class.  Classes on most of a site's pages
make up its template.  A text belongs to it if it is in the class of an element
and lies in an element of the template.  What
the template leaves open are the slots; the page's text is what fills them,
without those that serve navigation, notices, adverts, forms or comments.

Where a page marks its article, only slots inside it count.  Copies and near
copies of a page count as one page, so an article that a site shows under many
addresses is not taken for its template.

The text's blocks are joined by an empty line.  A NULL or empty page, and one
without article text, gives an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed, use_checkpoints
from transitlens.llm.near_copies import SAMPLE, near_copies
from transitlens.llm.near_duplicates import run_sets_of

#: A template token is on at least this many pages and this share of a site.
LEAST_PAGES = 5
LEAST_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr img br".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    "nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu "
    "head title audio video".split()
)
FOREIGN = ("svg", "math")
#: Words in a class, id or role that mark such parts.
ASIDE_WORD = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A start tag of the key ends an open element of these kinds.
CLOSES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}


@dataclass
class Block:
    path: int
    text: str
    main: bool
    aside: bool


@dataclass
class _Element:
    """``aside`` says by what the element is no main text: its tag, a form around it or its names."""

    tag: str
    path: int
    main: bool
    aside: str


@dataclass
class _Page(HTMLParser):
    """Collects the text blocks and the elements of one page."""

    blocks: list[Block] = field(default_factory=list)
    paths: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, False, "")]
        self.words: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            top = self.open[-1]
            self.blocks.append(Block(top.path, text, top.main, bool(top.aside)))

    def _close(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        block = tag not in INLINE
        closes = CLOSES.get(tag, ("p",) if block else ())
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in closes:
                self._close(depth)
                break
            if self.open[depth].tag not in INLINE and self.open[depth].tag not in closes:
                break
        if block:
            self.end_block()
        top = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        aside = top.aside
        if tag in ("article", "main"):
            # Server pages wrap everything in one form, and layouts have telling names too.
            if aside == "form" or (tag == "main" and aside == "names"):
                aside = ""
        elif not aside:
            # A header inside an article holds its title; elsewhere it is the site's.
            if tag in ASIDE or (tag == "header" and not top.main):
                aside = "form" if tag == "form" else "tag"
            elif names and tag not in ("html", "body") and ASIDE_WORD.search(names):
                aside = "names"
        path = crc32(f"{tag} {names}".encode(), top.path)
        self.paths[path] = self.paths.get(path, 0) + 1
        self.open.append(_Element(tag, path, top.main or tag in ("article", "main"), aside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that close themselves.
        if tag in FOREIGN or any(e.tag in FOREIGN for e in self.open):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def read_page(html: str | None) -> tuple[list[Block], dict[int, int]]:
    """The text blocks of a page in order, and how often each element path occurs."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks, page.paths


def _text_token(block: Block) -> int:
    digest = blake2b(block.text.encode("utf-8", "replace"), digest_size=8, salt=block.path.to_bytes(8, "big"))
    return int.from_bytes(digest.digest(), "big", signed=True)


def page_slots(blocks: list[Block]) -> list[Block]:
    """The blocks that can hold a page's text: those in its article if it marks one, without asides."""
    open_blocks = [b for b in blocks if not b.aside]
    marked = any(b.main for b in open_blocks)
    return [b for b in open_blocks if b.main or not marked]


ELEMENT = pa.struct([("path", pa.int64()), ("times", pa.int32())])
TEXT = pa.struct([("token", pa.int64()), ("path", pa.int64()), ("times", pa.int32()), ("text", pa.string())])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``elements`` and ``texts`` of each page in place of ``html``.

    An element is told by its path.  Texts are in page order; one that can't be
    main text has a token only, and ``times``, how often a token occurs, is 0
    where it is repeated.  ``text_hash`` and ``runs``, a sample of the main
    text's runs of words, tell copies and near copies."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, found, texts = [], [], []
            for html in batch.column("html").to_pylist():
                blocks, paths = read_page(html)
                slots = {id(b) for b in page_slots(blocks)}
                blocks = [(_text_token(b), b) for b in blocks if not b.aside]
                times = Counter(token for token, _ in blocks)
                elements.append(list(paths.items()))
                found.append([(t, b.path, times.pop(t, 0), b.text if id(b) in slots else None) for t, b in blocks])
                texts.append("\n".join(b.text for _, b in blocks if id(b) in slots))
            columns = {
                **{c: batch.column(c) for c in ("page_id", "url", "site")},
                "elements": pa.array(elements, pa.list_(ELEMENT)),
                "texts": pa.array(found, pa.list_(TEXT)),
                "text_hash": pa.array([int.from_bytes(blake2b(t.encode("utf-8", "replace"), digest_size=7).digest()) for t in texts], pa.int64()),
                "runs": pa.array([r[:SAMPLE].astype("int64") for r in run_sets_of(pa.array(texts, pa.large_string()))], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return pages.select("page_id", "url", "site", "html").mapInArrow(
        parse,
        "page_id long, url string, site string, elements array<struct<path: long, times: int>>, "
        "texts array<struct<token: long, path: long, times: int, text: string>>, text_hash long, runs array<long>",
    )


def different_pages(pages: DataFrame) -> DataFrame:
    """The pages of each site, with one for every group of copies and near copies."""
    keyed = pages.where("site is not null").select("site", "page_id", F.xxhash64("site", "text_hash").alias("page"), "runs")
    copies = near_copies(keyed.select("site", "page", "runs"))
    keyed = keyed.drop("runs").join(broadcast_if_small(copies), "page", "left")
    first = keyed.groupBy("site", F.coalesce("copy_of", "page").alias("page")).agg(F.min("page_id").alias("page_id"))
    return pages.join(broadcast_if_small(checkpointed(first.select("site", "page_id"))), ["site", "page_id"], "left_semi")


def site_templates(pages: DataFrame) -> DataFrame:
    """One row per site with a template: ``template_site`` and ``fixed``, the text tokens of the template.

    ``pages`` has ``site``, ``page_id``, ``elements`` and ``texts``.  The occurrence vector
    of a token is kept as a digest, so it can be aggregated over any number of
    pages.
    """
    elements = F.transform("elements", lambda e: F.struct(e["path"].alias("token"), e["path"].alias("path"), e["times"].alias("times")))
    texts = F.transform(
        F.filter("texts", lambda t: t["times"] > 0), lambda t: F.struct(t["token"].alias("token"), t["path"].alias("path"), t["times"].alias("times"))
    )
    tokens = pages.select("site", "page_id", F.inline(F.concat(elements, texts)))
    vectors = tokens.groupBy("site", "token", "path").agg(
        F.count("*").alias("pages"), F.max("times").alias("times"), F.bit_xor(F.xxhash64("page_id", "times")).alias("vector")
    )
    vectors = checkpointed(vectors.where(F.col("pages") >= LEAST_PAGES))
    site_pages = vectors.groupBy("site").agg(F.max("pages").alias("site_pages"))
    classes = vectors.join(site_pages, "site").where(F.col("pages") >= LEAST_SHARE * F.col("site_pages"))
    elements = classes.where("token = path")
    # Texts that share the occurrence vector of an element belong to its class,
    # and to the template if the element around them does too.
    valid = elements.select("site", "pages", "vector").distinct()
    nested = (
        classes.where("token <> path and times = 1")
        .join(valid, ["site", "pages", "vector"])
        .join(elements.select("site", "path"), ["site", "path"])
    )
    return nested.groupBy(F.col("site").alias("template_site")).agg(F.collect_set("token").alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every page of ``page_id``, ``url`` and ``html``.

    Pages are parsed once, and what was read of them is stored in the shared folder.
    """
    spark = pages.sparkSession
    use_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/pages-{uuid4().hex}"
    site = F.lower(F.try_parse_url("url", F.lit("HOST")))
    parsed_pages(pages.select("page_id", "url", site.alias("site"), "html")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    templates = checkpointed(site_templates(different_pages(rows)))
    joined = rows.join(broadcast_if_small(templates, 100_000), rows["site"] == templates["template_site"], "left")
    fixed = F.coalesce("fixed", F.array().cast("array<long>"))
    open_slots = F.filter("texts", lambda t: t["text"].isNotNull() & ~F.array_contains(fixed, t["token"]))
    return joined.select("page_id", "url", F.array_join(F.transform(open_slots, lambda slot: slot["text"]), "\n\n").alias("text"))
