"""Main text of web pages, by a vote among the pages of a host.

Pages of one host share a template, though a single page may mislead.  Each page scores its
containers by the text in them and climbs from the best one to the container that holds the
rest of the article, such as a title beside it.  It votes for that one's path: the tags and
classes from the root down, with digits generalised.  The text is then taken from the path that won on
the page's host.  A page without that path, or with nothing in it, uses its own best
container.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, stored, with_python

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold other blocks; only these can be the main container.
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr th caption pre hr address "
    "figure figcaption nav header footer aside form fieldset details summary title br".split())
#: Elements whose content is never part of an article.
OUTSIDE = frozenset("head nav footer aside script style noscript template iframe object svg "
                    "button select textarea menu dialog".split())
#: Class and id names of parts beside the article, as the last word of a name ("site-footer") or
#: the first before a word for a box ("nav-list").  "has-sidebar" speaks of the layout instead.
BOXES = r"(?:area|bar|block|box|buttons?|container|content|footer|form|header|icons|inner|items?|left|links|list|main|right|section|wrap|wrapper|\d+)"
PARTS = (r"(?:ads?|advert\w*|sponsor(?:ed|s)?|banner|promo(?:tion)?|popup|modal|cookies?|consent|notices?|alert|nav|navbar"
         r"|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|respond|share|sharing|social"
         r"|related|newsletter|subscribe|login|search)")
BESIDE = re.compile(r"(?!(?:has|no|with|without|is|category|tag|type|format)[_-])(?:[a-z0-9]+[_-]+)*"
                    + PARTS + "(?:[_-]+" + BOXES + ")*", re.I)
#: Elements that such names never exclude.
WHOLE = frozenset("html body main article".split())
CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Page(HTMLParser):
    """The blocks of text of a page, by the path of their container.

    Paths are numbers; each follows that of the path around it, so one turn over them in
    reverse order sums up what lies below each.  Number 0 is the page without any container.
    A form is excluded only if it doesn't hold most of the page's text: some pages lie in one.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.numbers = [""], [0], {}
        self.zones: list[int | None] = [None]  # the zone around each; the first is the article's
        self.open: list[tuple[str, int, int | None]] = [("", 0, 0)]  # tag, path, zone; None: excluded
        self.found: list[tuple[int, str, int, bool]] = []  # path, text, zone, whether in a link
        self.in_link = 0
        self.feed(html)
        self.close()
        self.texts = self.inside()

    def parse_html_declaration(self, i: int) -> int:
        """Unknown declarations such as ``<![if IE]>`` are comments."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.found.append((-1, " ", 0, False))
            for at in range(len(self.open) - 1, 0, -1):
                if tag in CLOSED_BY.get(self.open[at][0], ()):
                    self.leave(at)
                    break
                if self.open[at][0] in CONTAINERS | {"ul", "ol", "table", "dl"}:
                    break
        if tag in VOID:
            return
        _, path, zone = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
        if tag in WHOLE:
            names = []
        in_article = tag == "header" and any(self.within(path, x) for x in ("article", "main"))
        if tag in OUTSIDE or any(map(BESIDE.fullmatch, names)) or tag == "header" and not in_article:
            zone = None
        elif zone is not None and tag in ("form", "fieldset"):
            self.zones.append(zone)
            zone = len(self.zones) - 1
        if tag in CONTAINERS:
            classes = sorted((dict(attrs).get("class") or "").split())
            name = ".".join([tag, *(re.sub(r"\d+", "#", c).replace("/", "|") for c in classes)])
            number = self.numbers.setdefault((path, name), len(self.names))
            if number == len(self.names):
                self.names.append(name)
                self.parents.append(path)
            path = number
        self.in_link += tag == "a"
        self.open.append((tag, path, zone))

    def within(self, path: int, tag: str) -> bool:
        """Whether a path has an element of this kind."""
        while path and self.names[path].partition(".")[0] != tag:
            path = self.parents[path]
        return path > 0

    def leave(self, at: int) -> None:
        self.in_link = max(0, self.in_link - sum(x[0] == "a" for x in self.open[at:]))
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.found.append((-1, " ", 0, False))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break

    def handle_data(self, data: str) -> None:
        _, path, zone = self.open[-1]
        if zone is not None:
            self.found.append((path, data, zone, self.in_link > 0))

    def inside(self) -> list[tuple[int, str, bool]]:
        """The texts outside excluded zones; breaks between blocks have the path -1."""
        sizes = [0] * len(self.zones)
        for path, text, zone, link in self.found:
            sizes[zone] += 0 if link else len(text.strip())
        for zone in range(len(sizes) - 1, 0, -1):
            sizes[self.zones[zone]] += sizes[zone]
        kept = [True] * len(sizes)
        for zone in range(1, len(sizes)):
            kept[zone] = kept[self.zones[zone]] and 2 * sizes[zone] > sizes[0]
        return [(path, text, link) for path, text, zone, link in self.found if kept[zone]]

    def best(self) -> int:
        """The container of the article: the one with the most text, or one around it.

        Text of inner containers counts half, and text in links counts against.  A page
        without text has none, the path 0.
        """
        scores, sizes, links = ([0.0] * len(self.names) for _ in range(3))
        for path, text, link in self.texts:
            if path >= 0:
                size = len(text.strip())
                sizes[path] += size
                links[path] += size * link
                scores[path] += size - 2 * len(text) * link
        for path in range(len(scores) - 1, 0, -1):
            parent = self.parents[path]
            sizes[parent] += sizes[path]
            links[parent] += links[path]
            if parent and scores[path] > 0:
                scores[parent] += scores[path] / 2
        path = max(range(len(scores)), key=lambda p: (scores[p], p))
        return self.around(path if scores[path] > 0 else 0, sizes, links)

    def around(self, path: int, sizes: list[float], links: list[float]) -> int:
        """The container that holds the whole article of which ``path`` is a part.

        That is the article or else the main element around it.  Without these, it is the
        furthest container up to which each one adds text that is not mostly links.
        """
        above = [path]
        while above[-1]:
            above.append(self.parents[above[-1]])
        for tag in ("article", "main"):
            of_tag = [p for p in above if self.names[p].partition(".")[0] == tag]
            if of_tag:
                return of_tag[-1]
        whole = path
        for inner, outer in zip(above, above[1:]):
            added = sizes[outer] - sizes[inner]
            if 2 * (links[outer] - links[inner]) > added:
                break
            if added:
                whole = outer
        return whole

    def name(self, path: int) -> str:
        """The tags and classes from the root down to a path."""
        names = []
        while path:
            names.append("/" + self.names[path])
            path = self.parents[path]
        return "".join(reversed(names))

    def find(self, name: str) -> int:
        """The path of this name, 0 if the page has none."""
        path = 0
        for part in name.split("/")[1:]:
            path = self.numbers.get((path, part), 0)
            if not path:
                break
        return path

    def text(self, path: int) -> str:
        """The text below a path, with one space for white space and between blocks."""
        below = [p == path for p in range(len(self.names))]
        for p in range(path + 1, len(below)):
            below[p] = below[self.parents[p]] or p == path
        return " ".join("".join(t for p, t, _ in self.texts if p < 0 or below[p]).split())


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Replace the html column by the page's main ``text`` and its length ``n_chars``.

    Null and empty pages have an empty text.  Pages without a host only use their own best
    container.  Columns of ``pages`` named like the results give way.
    """
    def vote_of(page: Page) -> str:
        return page.name(page.best())

    def vote():
        return lambda values: [[vote_of(Page(v)) if v else None for v in values]]

    def extract():
        def one(html: str | None, path: str | None) -> str:
            page = Page(html or "")
            winner = page.find(path or "")
            return winner and page.text(winner) or page.text(page.best())
        return lambda values: [[one(v["html"], v["path"]) for v in values]]

    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    votes = (with_python(pages.select(host.alias("host"), F.col(html).alias("html")), "html",
                         "path string", vote)
             .where("host != '' and path != ''").groupBy("host", "path").count())
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    winners = stored(votes.groupBy("host").agg(
        F.max_by("path", F.struct("count", "path")).alias("_path")), "main_text")
    others = [c for c in pages.columns if c.lower() not in ("text", "n_chars", html.lower())]
    found = pages.join(winners.withColumnRenamed("host", "_host"), host == F.col("_host"), "left")
    page = F.struct(F.col(html).alias("html"), F.col("_path").alias("path")).alias("_page")
    return with_python(found.select(*others, page), "_page", "text string", extract).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
