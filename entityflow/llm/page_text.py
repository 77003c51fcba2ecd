"""Main text of web pages, by wrappers inferred from the pages of each host.

A page's markup is read as a stream of tokens: block elements and text slots. Repeated
groups of tokens are folded, so that most pages of a host share a few streams. A host's
streams are then aligned one after the other into one regular expression without
alternatives, its wrapper: where a stream differs, the tokens that only one side has become
optional groups, and groups that now follow themselves become repeated ones. The wrapper
shows which element holds the article on this host, even if some pages lack it or are cut
off; the text slots of that element are the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.llm.url_rules import host_and_path

BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text, whatever they are called.
ASIDE = set("aside button dialog footer form head iframe menu nav noscript select svg template textarea title".split())
#: Words in a class or id that mark such an element.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
MAIN_NAMES = set("article content entry main post story text".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SLOT = "#"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, rest) of a page: ``open`` and ``close`` tags with their classes and ids, and ``text``."""
    for _, close, name, attributes, text in _TOKEN.findall(html):
        if text:
            yield "text", "", text
        elif name:
            names = " ".join("".join(found) for found in _NAMED.findall(attributes)).lower() if attributes else ""
            yield "close" if close else "open", name.lower(), names


def _is_aside(name: str, names: str) -> bool:
    """Whether an element never holds main text; a heading's id only repeats its words."""
    return name in ASIDE or bool(names) and name not in HEADINGS and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def fold(stream: list[str]) -> list[str]:
    """Fold groups that directly follow an equal group into one, marked ``+``."""
    out: list[str] = []
    plain: list[str] = []
    for token in stream:
        out.append(token)
        plain.append(token.rstrip("+"))
        for size in range(1, len(out) // 2 + 1):
            if plain[-1 - size] == plain[-1] and plain[-size:] == plain[-2 * size : -size]:
                del out[-size:], plain[-size:]
                out[-size:] = [t if t.endswith("+") else t + "+" for t in out[-size:]]
                break
    return out


def skeleton(html: str | None) -> str:
    """A page's folded stream: block elements with their names, and slots for text."""
    stream: list[str] = []
    for kind, name, rest in tokens(html or ""):
        if kind == "text":
            if rest.strip() and stream[-1:] != [_SLOT]:
                stream.append(_SLOT)
        elif name in BLOCKS:
            stream.append(("/" if kind == "close" else "") + ".".join([name, *rest.split()]))
    return " ".join(fold(stream))


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that fits both; tokens that one side lacks end in ``?``."""
    plain = [[t.rstrip("?+") for t in side] for side in (wrapper, stream)]
    out: list[str] = []
    for kind, i, j, k, m in SequenceMatcher(None, *plain, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [a if a[-1] in "?+" else b for a, b in zip(wrapper[i:j], stream[k:m], strict=True)]
        else:
            out += [t.rstrip("?+") + "?" for t in [*wrapper[i:j], *stream[k:m]]]
    return fold(out)


def main_element(wrapper: list[str]) -> str:
    """The element of a wrapper that holds the article, with its names; empty if none stands out.

    That is an ``article``, else ``main``, else one named as content, else the one with the most
    paragraphs directly in it. Of several, one that does not repeat (as teasers do) comes first,
    then the one with more paragraphs, then the earlier one.
    """
    rank: dict[str, int] = {}
    once: dict[str, bool] = {}
    paragraphs: dict[str, int] = {}
    path: list[str] = []
    for read in wrapper:
        token = read.rstrip("?+")
        if token == _SLOT or not token:
            continue
        name, *names = token.strip("/").split(".")
        if token.startswith("/"):
            if name in [p.split(".")[0] for p in path]:
                while path.pop().split(".")[0] != name:
                    pass
            continue
        inside = any(_is_aside(p.split(".")[0], " ".join(p.split(".")[1:])) for p in path)
        if not inside and not _is_aside(name, " ".join(names)):
            named = name in ("div", "section") and not MAIN_NAMES.isdisjoint(re.split(r"[^a-z]+", " ".join(names)))
            if name in ("article", "main") or named:
                once[token] = token not in once and not read.endswith("+")
                rank[token] = {"article": 3, "main": 2}.get(name, 1)
            elif name == "p" and path:
                rank.setdefault(path[-1], 0)
                for around in path if rank[path[-1]] else path[-1:]:
                    paragraphs[around] = paragraphs.get(around, 0) + (2 if read.endswith("+") else 1)
        if name not in EMPTY and name != "p":
            path.append(token)
    return max(rank, key=lambda t: (rank[t], once.get(t, True), paragraphs.get(t, 0)), default="")


def main_text(html: str | None, element: str) -> str:
    """The text blocks of a page inside ``element``, or of its whole body if it has none such."""
    read = list(tokens(html or ""))
    wanted = element.split(".")
    has_it = any(kind == "open" and [name, *rest.split()] == wanted for kind, name, rest in read)
    own_header = has_it and (wanted[0] in ("article", "main") or not MAIN_NAMES.isdisjoint(re.split(r"[^a-z]+", " ".join(wanted[1:]))))
    blocks: list[str] = []
    block: list[str] = []
    path: list[tuple[str, bool, bool]] = []  # element, inside the wanted one, inside an aside

    def end_block() -> None:
        text = " ".join(unescape("".join(block)).split())
        if text:
            blocks.append(text)
        block.clear()

    for kind, name, rest in read:
        inside, aside = path[-1][1:] if path else (not has_it, False)
        if kind == "text":
            if inside and not aside:
                block.append(rest)
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            block.append(" ")
        if kind == "open" and name not in EMPTY:
            # a page's header is no part of its text; an article's is
            boilerplate = _is_aside(name, rest) or name == "header" and not (inside and own_header)
            path.append((name, inside or [name, *rest.split()] == wanted, aside or boilerplate))
        elif kind == "close" and any(name == p[0] for p in path):
            while path.pop()[0] != name:
                pass
    end_block()
    return "\n\n".join(blocks)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``wrapper``, ``element``) from all pages (``host``, ``html``).

    Equal streams of a host are one before they travel; its different ones are aligned in
    order, with only the wrapper so far in memory.
    """

    def read(batch: pa.Array) -> pa.Array:
        return pa.array([skeleton(html.as_py()) for html in batch], pa.string())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, wrapper = None, []

        def told() -> pa.RecordBatch:
            return pa.record_batch([pa.array([host]), pa.array([" ".join(wrapper)]), pa.array([main_element(wrapper)])], ["host", "wrapper", "element"])

        for batch in batches:
            for now, stream in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != host:
                    if host is not None:
                        yield told()
                    host, wrapper = now, stream.split()
                else:
                    wrapper = align(wrapper, stream.split())
        if host is not None:
            yield told()

    streams = pages.select("host", F.arrow_udf(read, "string")(F.col("html")).alias("stream")).distinct()
    return streams.repartition("host").sortWithinPartitions("host", "stream").mapInArrow(merge, "host string, wrapper string, element string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url`` and the main ``text``.

    Null and empty pages, and pages without main text, give an empty text. Pages whose URL
    is null or has no host share one wrapper.
    """
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))

    def extract(html: pa.Array, element: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), e.as_py() or "") for h, e in zip(html, element, strict=True)], pa.string())

    found = pages.join(infer_wrappers(pages).select("host", "element"), "host", "left")
    return found.select("page_id", "url", F.arrow_udf(extract, "string")(F.col("html"), F.col("element")).alias("text"))
