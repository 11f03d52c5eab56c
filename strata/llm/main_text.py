"""Extract the main text of web pages by comparing neighbouring pages of a site.

Menus, notices and footers repeat from page to page; articles don't.  Pages are sorted
by host and path, each is paired with the neighbour whose path is most like its own, and
the lines that both have in the same order are deleted.  What the markup says is used as
well: lines inside an article element stay even if a neighbour has them, and where there
is one, or a part is marked as navigation, form, advert or comments, the rest goes even if
no neighbour has it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import free_name, pieces

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas"}
#: Elements beside the main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
MAIN = {"article", "main"}
#: Elements that don't end a line.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark a part beside the main text.  Behind words such as "no" they describe the whole page.
MARKS = re.compile(
    r"(?:^|[\s\"'=_-])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|comments?|disqus|replies|share|social|related|login|search)(?=$|[\s\"'_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Lines that are compared at once; longer pages are compared in stretches of so many.
STRETCH = 4096


@dataclass
class Line:
    text: str
    main: bool  # inside an article element
    beside: bool  # in a part marked as beside the main text


def lines(page: str) -> list[Line]:
    """The page's blocks of text, white space folded and character references decoded."""
    out: list[Line] = []
    parts: list[str] = []
    main = 0
    aside = None  # the element that opened a part beside the text, and how many of its kind are open
    depth = at = 0

    def close():
        if text := " ".join(html.unescape("".join(parts)).split()):
            out.append(Line(text, main > 0, aside is not None))
        parts.clear()

    while tag := TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if not tag[1] and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in MAIN:
            if not tag[1] and aside and main == 0:
                aside = None  # a part that was never closed ends where the article begins
            main = max(0, main + (-1 if tag[1] else 1))
        if aside:
            if name == aside:
                depth += -1 if tag[1] else 1
                if not depth:
                    close()
                    aside = None
        elif not tag[1] and name not in VOID and name not in MAIN | {"html", "body"}:
            marked = any(MARKS.search(m.strip("\"'")) for m in NAMES.findall(tag[3]))
            if name in ASIDE or marked or name == "header" and not main:
                close()
                aside, depth = name, 1
    parts.append(page[at:])
    close()
    return out


def shared(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, with a machine word for many lines at once."""
    common = set(a) & set(b)
    here = [i for i, x in enumerate(a) if x in common]
    there = [x for x in b if x in common]
    # equal beginnings and ends are always in a longest one, and needn't lie in the same stretch
    same = next((k for k, (i, y) in enumerate(zip(here, there)) if a[i] != y), min(len(here), len(there)))
    found = set(here[:same])
    here, there = here[same:], there[same:]
    same = next((k for k, (i, y) in enumerate(zip(reversed(here), reversed(there))) if a[i] != y), min(len(here), len(there)))
    found.update(here[len(here) - same :])
    here, there = here[: len(here) - same], there[: len(there) - same]
    for start in range(0, max(len(here), len(there)), STRETCH):
        rows, columns = here[start : start + STRETCH], there[start : start + STRETCH]
        where: dict[str, int] = {}
        for j, x in enumerate(columns):
            where[x] = where.get(x, 0) | 1 << j
        full = (1 << len(columns)) - 1
        # a zero at j in steps[i] says that with column j the first i rows have a longer subsequence
        steps = [full]
        for i in rows:
            v = steps[-1]
            u = v & where.get(a[i], 0)
            steps.append((v + u | v - u) & full)
        j = len(columns)
        for k in range(len(rows), 0, -1):
            v = ~steps[k] & (1 << j) - 1
            if not v:
                break
            j = v.bit_length()  # the last column that counts
            if where.get(a[rows[k - 1]], 0) >> j - 1 & 1:
                found.add(rows[k - 1])
                j -= 1
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The page's lines less those that the neighbour has too, or the markup rules out."""
    outside = [i for i, x in enumerate(page) if not x.main]
    others = [x.text for x in neighbour or [] if not x.main]
    repeated = {outside[k] for k in shared([page[i].text for i in outside], others)}
    has_main = any(x.main and not x.beside for x in page)
    left = (x for i, x in enumerate(page) if i not in repeated)
    return "\n".join(x.text for x in left if not x.beside and (x.main or not has_main))


def extract(pages: DataFrame, result: str = "text") -> DataFrame:
    """``pages`` (url, html) with the main text of each, lines joined by a line end; html is left out.

    Null and empty html give an empty text.  Rows are handled one by one: pages without url, or with
    one that others have too, are compared like any other.  A page that is alone on its host, or
    in its part of the sorted pages, is judged by its markup alone.  A column ``result`` is replaced.
    """
    host, path = free_name(pages, "host"), free_name(pages, "path")
    address = F.coalesce("url", F.lit(""))
    located = pages.withColumns(
        {
            host: F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][\w+.-]*:)?(?://)?([^/?#]*)", 1)),
            path: F.regexp_extract(address, r"^(?:[A-Za-z][\w+.-]*:)?(?://)?[^/?#]*([^#]*)", 1),
        }
    )
    kept = [c for c in pages.columns if c.lower() not in ("html", result.lower())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page waits for the next one, to be compared with the nearer of its two neighbours."""
        before = waiting = None  # (host, path, lines)

        def nearest(page, *others):
            near = [o for o in others if o and o[0] == page[0]]
            return max(near, key=lambda o: len(commonprefix([o[1], page[1]])), default=(None,) * 3)[2]

        held: tuple[pa.RecordBatch, list[str]] | None = None

        def finish(batch, texts):
            columns = [batch.column(c) for c in kept]
            return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*kept, result])

        for batch in pieces(batches, "html"):
            texts: list[str] = []
            rows = zip(*(batch.column(c).to_pylist() for c in (host, path, "html")))
            for h, p, source in rows:
                page = (h, p, lines(source or ""))
                if waiting:
                    (held[1] if held and len(held[1]) < held[0].num_rows else texts).append(
                        main_text(waiting[2], nearest(waiting, before, page))
                    )
                    if held and len(held[1]) == held[0].num_rows:
                        yield finish(*held)
                        held = None
                before, waiting = waiting, page
            if batch.num_rows:
                held = (batch, texts)
        if held:
            held[1].append(main_text(waiting[2], nearest(waiting, before)))
            yield finish(*held)

    schema = StructType([f for f in pages.schema.fields if f.name in kept]).add(result, "string")
    return located.repartitionByRange(host, path).sortWithinPartitions(host, path).mapInArrow(run, schema)
