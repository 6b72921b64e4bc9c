"""Extract the main text of web pages by deducing each host's template.

Pages of one host come from one template, so its tokens (tags, and runs of text between
them) occur equally often on every page.  Tokens with the same vector of occurrences over
the host's pages form an equivalence class.  A class that holds tags and reaches every page
of the host is part of the template, nested by the elements around its tokens; its texts are
constants such as menus and footers.  What remains between them are the slots, and the main
text is what stands in the slots for articles.  Copies of one page do not make a template.

Inside an article, a container named like an aside is one if its name says so by its last
part (``cookie-notice``, but not ``menu-planning``) or if the host's other pages have it at the
same place (``comments-area``, but not a single page's ``related-work``).

Occurrence vectors are never built: a token's vector is a checksum that tasks pre-aggregate
over any number of pages.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.staging import stored

LEAST_PAGES = 3
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LOOSE = INLINE | VOID | frozenset("p li dt dd h1 h2 h3 h4 h5 h6 tr td th option".split())  # no containers of their own
IN_HEAD = frozenset("title meta link base style script noscript template".split())
ASIDE = frozenset("nav footer aside script style template noscript head button select textarea iframe svg dialog menu".split())
_ASIDE_WORD = (
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|newsletter|sidebar|menu|navbar|"
    r"navigation|breadcrumbs?|footer|masthead|comments?|related|share|social)"
)
ASIDE_NAMES = re.compile(rf"{_ASIDE_WORD}(?:$|[\s_-])", re.IGNORECASE)
ASIDE_LAST = re.compile(rf"{_ASIDE_WORD}(?:$|\s)", re.IGNORECASE)

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!?(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def tokens(html: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """The page's tags and texts in order, each with the open containers around it.

    Yields ``(tag, "", path)`` for tags, a closing one with a leading slash, and
    ``("", text, path)`` for texts as written.  A container is an element's name and classes,
    and so is the tag that opens it.
    """
    path: list[str] = []
    at = 0
    while True:
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            if path and path[-1].partition(" ")[0] == "head" and text.strip():
                path.pop()
            yield "", text, tuple(path)
        if not found:
            return
        at = found.end()
        name = (found[2] or "").lower()
        if not name or name == "doctype":
            continue
        if found[1]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].partition(" ")[0] == name:
                    del path[depth:]
                    break
            yield "/" + name, "", tuple(path)
            continue
        if path and path[-1].partition(" ")[0] == "head" and name not in IN_HEAD:
            path.pop()  # its end tag may be omitted
        holds = name not in LOOSE and name not in _RAW and not found[3].endswith("/")
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if holds and found[3] else ""
        container = f"{name} {names}".rstrip()
        yield container, "", tuple(path)
        if name in _RAW:
            end = _RAW[name].search(html, at)
            stop = end.start() if end else len(html)
            if name == "textarea" or name == "title":
                yield "", html[at:stop], (*path, name)
            at = end.end() if end else len(html)
        elif holds:
            path.append(container)


def _text_token(text: str, path: tuple[str, ...]) -> str:
    return "\n".join((*path, " ".join(text.split())))


def _tag_token(tag: str, path: tuple[str, ...]) -> str:
    return "\n".join((*path, f"<{tag}>"))


def _named_aside(container: str) -> bool:
    name, _, names = container.partition(" ")
    return bool(names) and name not in ("html", "body") and ASIDE_NAMES.search(names) is not None


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        for host, page, html in zip(*(column.to_pylist() for column in batch.columns)):
            counts = Counter(
                (_text_token(text, path), False, False) if text else (_tag_token(tag, path), True, _named_aside(tag))
                for tag, text, path in tokens(html)
                if tag or text.strip()
            )
            for (token, is_tag, is_aside), count in counts.items():
                for column, value in zip(columns, (host, page, token, is_tag, is_aside, count)):
                    column.append(value)
        kinds = (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "page", "token", "is_tag", "is_aside", "times"]
        )


def _asides(path: tuple[str, ...], template: frozenset[str]) -> list[int] | None:
    """Places on the path of forms and of containers named like an aside.

    Inside an article, names that only begin like one need the template's word for it.
    None if an element on the path never holds the page's own content.
    """
    article, found = False, []
    for place, container in enumerate(path):
        name, _, names = container.partition(" ")
        if name in ASIDE or (name == "header" and not article):
            return None
        named = _named_aside(container) and (
            not article or ASIDE_LAST.search(names) is not None or _tag_token(container, path[:place]) in template
        )
        if name == "form" or named:
            found.append(place)
        article |= name in ("article", "main")
    return found


def _slot(path: tuple[str, ...]) -> int:
    """Length of the path down to its first article, or else to its main element; 0 without any."""
    names = [container.partition(" ")[0] for container in path]
    if "article" in names:
        return names.index("article") + 1
    return next((n for n, container in enumerate(path, 1) if names[n - 1] == "main" or container.endswith(" main")), 0)


def _holders(paths: dict[tuple[str, ...], list[int]], template: frozenset[str]) -> set[tuple[str, ...]]:
    """The containers that hold the page's own article, whatever their names.

    Teasers and comments can be articles too, so it is the one inside the fewest asides.
    Without any article the main element counts, and without that what holds all texts.
    """
    slots = {path[: _slot(path)] for path in paths} - {()}
    slots = {slot for slot in slots if slot[-1].partition(" ")[0] == "article"} or slots
    if slots:
        asides = {slot: _asides(slot, template) or [] for slot in slots}
        depth = {slot: (sum(n < len(slot) - 1 for n in asides[slot]), len(asides[slot])) for slot in slots}
        slots = {slot for slot in slots if depth[slot] == min(depth.values())}
    elif paths:
        slots = {tuple(os.path.commonprefix(list(paths)))}
    return {slot[:n] for slot in slots for n in range(1, len(slot) + 1)}


def main_text(html: str, template: frozenset[str]) -> str:
    """The text in the page's article slots, or without any in all slots of its content.

    ``template`` holds the host's constant texts and its containers named like asides, as
    tokens.  Inside an article constant texts are left out where a container of its own holds nothing else, such as a notice.  Constant texts among
    others belong to them, and an article of constants only is one that several pages share.
    """
    found = list(tokens(html))
    paths = {path: _asides(path, template) for path in {path for _, text, path in found if text.strip()} if "title" not in path}
    paths = {path: asides for path, asides in paths.items() if asides is not None}
    holders = _holders(paths, template)
    own = {path: _slot(path) > 0 for path, asides in paths.items() if all(path[: n + 1] in holders for n in asides)}
    varying = {path for _, text, path in found if own.get(path) and text.strip() and _text_token(text, path) not in template}
    mixed = {path[:n] for path in varying for n in range(1, len(path) + 1)}
    article: list[str] = []
    other: list[str] = []
    for tag, text, path in found:
        if tag:
            if tag.removeprefix("/") not in INLINE:
                article.append(" ")
                other.append(" ")
        elif not text.strip():
            article.append(" ")
            other.append(" ")
        elif path in own:
            if own[path]:
                if not mixed or path in mixed or len(path) == _slot(path):
                    article.append(unescape(text))
            elif _text_token(text, path) not in template:
                other.append(unescape(text))
    return " ".join("".join(article).split()) or " ".join("".join(other).split())


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add ``main_text`` (replacing a column of that name); all columns and rows stay.

    Blocks follow each other with one space between them.  A null or empty page has an empty
    text.  Pages without a host in their address form one group.  Hosts with fewer than
    ``LEAST_PAGES`` pages show no template, so only their elements tell content apart.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    html = F.coalesce(F.col(html_column), F.lit(""))
    source = pages.select(host.alias("host"), F.xxhash64(html).alias("page"), html.alias("html"))
    found = source.mapInArrow(_occurrences, "host string, page long, token string, is_tag boolean, is_aside boolean, times long")
    vectors = found.groupBy("host", "token", "is_tag", "is_aside").agg(
        F.sum(F.shiftright(F.xxhash64("page", "times"), 32)).alias("vector"),
        F.count("*").alias("pages"),
        (F.min("page") != F.max("page")).alias("varied"),
    )
    classes = vectors.groupBy("host", "vector", "pages").agg(
        F.count_if("is_tag").alias("tags"),
        F.collect_list(F.when(~F.col("is_tag"), F.col("token"))).alias("constants"),
        F.collect_list(F.when(F.col("is_aside") & F.col("varied"), F.col("token"))).alias("asides"),
    )
    on_all = F.filter("classes", lambda c: c["pages"] == F.col("most"))
    templates = (
        classes.where(f"pages >= {LEAST_PAGES}")
        .groupBy("host")
        .agg(
            F.max("pages").alias("most"),
            F.collect_list(F.when(F.col("tags") >= 2, F.struct("pages", "constants"))).alias("classes"),
            F.flatten(F.collect_list("asides")).alias("asides"),
        )
        .select("host", F.concat(F.flatten(F.transform(on_all, lambda c: c["constants"])), "asides").alias("template"))
    )
    varied = source.groupBy("host").agg(F.count_distinct("page").alias("distinct")).where(f"distinct >= {LEAST_PAGES}")
    templates = stored(templates.join(varied, "host", "left_semi"), "page-templates").withColumnsRenamed({"host": "_host", "template": "_template"})

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[tuple[str, ...], frozenset[str]] = {}
        for texts, templates in batches:
            out = []
            for text, own in zip(texts, templates):
                key = tuple(own.as_py() or ())
                if key not in known:
                    known.clear()
                    known[key] = frozenset(key)
                out.append(main_text(text.as_py(), known[key]))
            yield pa.array(out, pa.string())

    joined = pages.withColumn("_of", host).join(templates, F.col("_of") == F.col("_host"), "left")
    return joined.withColumn("main_text", extract(html, F.col("_template"))).drop("_of", "_host", "_template")
