"""Main text of web pages, found by what the pages of one host have in common.

A page is read into blocks of text, each in its nest of containers. Every
container gets a score for the text in and under it, and each page votes for
the best one, by its path of tags and classes with numbers left out. The
votes of a host settle which paths hold its articles, so a page with little
text of its own still finds it in the right place. The second reading
takes the blocks under those paths.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.lookup import bounded_broadcast
from staylens.sources.tables import read_table
from staylens.workspace import materialize

TAG = re.compile(r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']++|"[^"<]*"|'[^'<]*')*+>|[^>]*>)""")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style title textarea noscript template iframe svg select".split())
CONTAINERS = set("html body main article section div center td".split())
BLOCKS = CONTAINERS | set("""address aside blockquote dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split())
# An element that is open when another of its group starts ends there.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

SKIPPED_TAGS = set("nav footer aside form button dialog menu".split())
# Words in class, id or role that mark what isn't part of an article.
SKIPPED_NAMES = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo
    related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Tags and words of parts that often have more text than the article. The others also name the layout around an article.
TALKATIVE = set("""nav footer aside button dialog menu header comment comments complementary consent contentinfo cookie cookies disclaimer
    gdpr modal newsletter notice notices popup related replies""".split())
# The ids of these are link targets, made from the words of a heading.
ANCHORS = set("h1 h2 h3 h4 h5 h6 p a span".split())

# Least share of a host's votes that a path needs. At most ten paths of a host can have it.
LEAST_SHARE = 0.1
# Characters from which text counts as an article though its element is named like something else.
LONG_TEXT = 200


@dataclass(slots=True)
class Part:
    """An element that looks like no part of the article."""

    at: int
    parent: int
    before: int
    container: int
    talkative: bool


class Page:
    """Containers and text blocks of one page."""

    def __init__(self, html: str):
        self.wanted: set[int] = set()
        self.read(html)
        if wanted := self.wrongly_skipped():
            self.wanted = wanted
            self.read(html)
        # For each container the characters in and under it, and how many of them are outside links.
        self.sizes = [[0, 0] for _ in self.keys]
        for container, text, chars in self.blocks:
            self.sizes[container][0] += len(text)
            self.sizes[container][1] += chars
        for place in range(len(self.keys) - 1, 0, -1):
            above, own = self.sizes[self.parents[place]], self.sizes[place]
            above[0] += own[0]
            above[1] += own[1]

    def wrongly_skipped(self) -> set[int]:
        """Where the skipped elements start that hold the page's article.

        Such an element has the main element, the longest article element or
        most of the text in it. Only text outside links counts.
        """
        kept = Counter({article: chars for (part, article), chars in self.chars.items() if not part})
        if 2 * sum(chars for article, chars in kept.items() if article) >= self.chars.total():
            return set()
        own: list[Counter[int]] = [Counter() for _ in self.parts]
        for (part, article), chars in self.chars.items():
            own[part][article] += chars
        under = [Counter(chars) for chars in own]
        for place in range(len(self.parts) - 1, 0, -1):
            under[self.parts[place].parent].update(under[place])
        whole = {0}
        for place, part in enumerate(self.parts[1:], 1):
            if part.parent not in whole:
                continue
            longest = max((chars for article, chars in kept.items() if article), default=0)
            inner = {article: chars for article, chars in under[place].items() if article > part.before}
            if inner:
                most = max(inner.values())
                holds = not self.mains.isdisjoint(inner) or (not longest and most > kept.total() if part.talkative else most > longest)
            elif part.talkative:
                holds = not kept.total() and under[place].total() >= LONG_TEXT
            else:
                holds = under[place].total() > kept.total() and (not longest or self.articles[part.container] > 0)
            if holds:
                whole.add(place)
                kept.update(own[place])
        return {self.parts[place].at for place in whole if place}

    def read(self, html: str) -> None:
        # For each container its path, its parent, and the outermost main or article element around it, if any.
        self.keys, self.parents, self.articles = [0], [0], [0]
        self.mains: set[int] = set()
        self.frames: set[int] = set()
        self.blocks: list[tuple[int, str, int]] = []
        # Skipped elements (the first stands for the rest of the page), and the characters outside links by skipped and article element.
        self.parts = [Part(0, 0, 0, 0, False)]
        self.chars: Counter[tuple[int, int]] = Counter()
        # Open elements: tag, container, the skipped element it is (in), whether it is (in) a link.
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        self.counts: dict[str, int] = {}
        self.text: list[str] = []
        self.linked = 0
        # No tag ends behind the last ">", and what was looked for once in vain isn't looked for again.
        at, last, never_closed = 0, html.rfind(">") + 1, set()
        while tag := TAG.search(html, at, last):
            self.say(html[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if tag[0] == "<!--":
                end = html.find("-->", at)
                at = len(html) if end < 0 else end + 3
            elif tag[1]:
                self.end(name)
            elif name in RAW:
                close = None if name in never_closed else re.compile(rf"</{name}\s*>", re.I).search(html, at)
                if not close:
                    never_closed.add(name)
                at = close.end() if close else len(html) if name in ("script", "style") else at
            elif name:
                self.start(name, tag[3], tag.start())
        self.say(html[at:].partition("<!--")[0])
        self.flush()

    def say(self, text: str) -> None:
        _, container, skipped, linked = self.open[-1]
        if not linked and (chars := len(text.strip())):
            self.chars[skipped, self.articles[container]] += chars
        if text and not skipped:
            self.text.append(unescape(text))
            self.linked += len(text) if linked else 0

    def flush(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1][1], text, max(len(text) - self.linked, 0)))
            self.text, self.linked = [], 0

    def start(self, name: str, attributes: str, at: int) -> None:
        if name in BLOCKS:
            self.flush()
            if self.counts.get("p"):
                self.close("p", CONTAINERS)
            for other in CLOSED_BY.get(name, ()):
                if self.counts.get(other):
                    self.close(other, {"ul", "ol", "dl", "table"})
        elif name == "br":
            self.say(" ")
        if name in VOID or attributes.endswith("/>"):
            return
        _, container, skipped, linked = self.open[-1]
        named = {kind.lower(): a or b or c for kind, a, b, c in NAMES.findall(attributes)} if "=" in attributes else {}
        if name not in ("html", "body", "main", "article") and at not in self.wanted:
            judged = [value for kind, value in named.items() if kind != "id" or name not in ANCHORS]
            words = {word.lower() for value in judged for part in value.split() if not part.startswith(("has-", "with-", "no-")) for word in WORDS.findall(part)}
            if name in SKIPPED_TAGS or not words.isdisjoint(SKIPPED_NAMES) or not self.articles[container] and (name == "header" or "header" in words):
                talkative = name in TALKATIVE or not words.isdisjoint(TALKATIVE - {"nav", "header", "menu"})
                self.parts.append(Part(at, skipped, len(self.keys) - 1, container, talkative))
                skipped = len(self.parts) - 1
        if name in CONTAINERS:
            step = f"{self.keys[container]}>{name}.{'.'.join(sorted(re.sub(r'[0-9]+', '#', named.get('class', '')).split()))}"
            self.keys.append(xxhash.xxh64_intdigest(step) >> 1)
            self.parents.append(container)
            place = len(self.keys) - 1
            self.articles.append(self.articles[container] or (place if name in ("main", "article") else 0))
            if name == "main":
                self.mains.add(place)
            elif name in ("html", "body"):
                self.frames.add(place)
            container = place
        self.open.append((name, container, skipped, linked or name == "a"))
        self.counts[name] = self.counts.get(name, 0) + 1

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.flush()
        if self.counts.get(name):
            self.close(name, set() if name in BLOCKS else BLOCKS)

    def close(self, name: str, within: set[str]) -> None:
        """End the innermost open ``name``, unless one of ``within`` is open inside of it."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == name:
                for tag, *_ in self.open[place:]:
                    self.counts[tag] -= 1
                del self.open[place:]
                return
            if self.open[place][0] in within:
                return

    def best(self) -> tuple[int, float]:
        """The container with the highest score: text outside links counts in full, and half as much with each level up."""
        scores = [0.0] * len(self.keys)
        for container, _, chars in self.blocks:
            value = float(chars)
            while value >= 1:
                scores[container] += value
                if not container:
                    break
                container, value = self.parents[container], value / 2
        place = max(range(len(scores)), key=scores.__getitem__)
        return self.whole(place), scores[place]

    def whole(self, place: int) -> int:
        """The container of the whole article, with headline and lead, of which ``place`` holds a part.

        That is the outermost main or article element, or else the last
        container on the way up to the body that adds text mostly outside links.
        """
        if self.articles[place]:
            return self.articles[place]
        found = above = place
        while (above := self.parents[above]) and above not in self.frames:
            added, outside = (more - less for more, less in zip(self.sizes[above], self.sizes[found], strict=True))
            if 2 * outside < added:
                break
            if added:
                found = above
        return found

    def under(self, paths: list[int]) -> str:
        """Blocks of the article that the first of ``paths`` on the page belongs to, or else of the page's own best container.

        Without a main or article element the article can be spread over
        containers of several paths, so those around the first one's or
        beside them count too.
        """
        present = set(self.keys)
        found = [path for path in paths if path in present]
        places = [place for place, key in enumerate(self.keys) if key == found[0]] if found else [self.best()[0]]
        if len(found) > 1:
            loose = {place for place in places if not self.articles[place]}
            beside, around = {self.parents[place] for place in loose}, set()
            for place in loose:
                while (place := self.parents[place]) and place not in self.frames and place not in around:
                    around.add(place)
            others = set(found[1:])
            places += [place for place, key in enumerate(self.keys) if key in others and place and place not in self.frames and (place in around or self.parents[place] in beside)]
        chosen = set(map(self.whole, places))
        inside: list[bool] = []
        for place, parent in enumerate(self.parents):
            inside.append(place in chosen or (place > 0 and inside[parent]))
        return "\n\n".join(text for container, text, _ in self.blocks if inside[container])


def vote(html: Column) -> Column:
    """Struct (path, score) of a page's best container."""

    @F.arrow_udf("path long, score double")
    def votes(pages: pa.Array) -> pa.Array:
        found = [(page.keys[place], score) for page in map(Page, texts(pages)) for place, score in [page.best()]]
        return pa.array([{"path": path, "score": score} for path, score in found], pa.struct([("path", pa.int64()), ("score", pa.float64())]))

    return votes(html)


def extract(html: Column, paths: Column) -> Column:
    """Main text of a page, given the paths that hold its host's articles, the most voted first."""

    @F.arrow_udf("string")
    def main_text(pages: pa.Array, wanted: pa.Array) -> pa.Array:
        return pa.array((Page(html).under(own or []) for html, own in zip(texts(pages), wanted.to_pylist(), strict=True)), pa.string())

    return main_text(html, paths)


def texts(pages: pa.Array) -> list[str]:
    return [html or "" for html in pages.to_numpy(zero_copy_only=False)]


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): for each host the container paths that its pages vote for, the most voted first.

    A page's vote weighs as much as the text it speaks for, up to a
    thousand characters, so near-empty pages don't decide.
    """
    votes = pages.select("host", vote(F.col("html")).alias("vote")).where("vote.score > 0")
    counted = votes.groupBy("host", F.col("vote.path").alias("path")).agg(F.sum(F.least("vote.score", F.lit(1000.0))).alias("votes"))
    totals = counted.groupBy("host").agg(F.sum("votes").alias("total"))
    strong = counted.join(totals, "host").where(F.col("votes") >= LEAST_SHARE * F.col("total"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return strong.groupBy("host").agg(ranked["path"].alias("paths"))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line; white space inside a block is one
    space. NULL and empty pages have an empty text. Pages without a readable
    host vote among themselves.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    paths = bounded_broadcast(materialize(host_paths(hosted)), 1_000_000)
    return hosted.join(paths, "host", "left").select("page_id", "url", extract(F.col("html"), F.col("paths")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
