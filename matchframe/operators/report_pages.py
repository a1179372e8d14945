"""Match reports and season statistics from stored HTML pages.

``parsed_pages`` reads each page once, on the executors, into one row: the league link, the teams of the
scorebox, the lineups, the events and all rows of its statistics tables, also of those inside HTML comments.
Everything else is DataFrame code over that row, so one parse can be written once and feed any number of
tables. ``load_match_reports`` does that and keeps the tables up to date from batch to batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.ingest import BatchLog
from matchframe.operators.prepare import latest_per_key
from matchframe.operators.storage import KeyedTable

PAGES_PER_BATCH = 50
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose text holds no tags.
RAW_TAGS = {"script", "style"}
TEXT_TAGS = {"title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext"}
#: A comment, a document type or a tag.
TOKEN = re.compile(
    r"""<!--(?!-?>)(.*?)-->|<!(?i:doctype)[^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*+)([^<>"']*+(?:(?:"[^"]*"|'[^']*')[^<>"']*+)*+)>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""\s+([^\s"'<>/=]+)(?:="([^"]*)"|='([^']*)'|=([^\s"'<>/=`]+))?""")
ATTRIBUTES = re.compile(rf"(?:{ATTRIBUTE.pattern})*\s*(/?)")
_WITHIN = r"""(?:\s++[^\s"'<>/=]++(?:="[^"]*+"|='[^']*+'|=[^\s"'<>/=`]++)?+)*+\s*+"""
_INLINE = rf"[^<]*+(?:</?(?:a|abbr|b|em|i|small|span|strong|sup)(?=[\s>]){_WITHIN}>[^<]*+)*+"
_CELL = rf"<(?P<cell>t[dh])(?=[\s>])({_WITHIN})>({_INLINE})</(?P=cell)>"
#: A table cell that holds text and inline elements only.
CELL = re.compile(_CELL)
#: The next part of a table of such cells: its caption, the bounds of a section, a whole row or the table's end.
PART = re.compile(
    rf"[^<]*+(?:<tr(?=[\s>])(?P<row>{_WITHIN})>(?P<cells>(?:[^<]*+{_CELL})*+)[^<]*+</tr>|<(?P<closing>/?)(?P<section>thead|tbody|tfoot)(?=[\s>]){_WITHIN}>"
    rf"|<caption(?=[\s>]){_WITHIN}>[^<]*+</caption>|(?P<end></table>))"
)
STATISTICS = ("stats_", "shots_")
#: Elements that may hold a statistics table kept as rows of text, unless they have one of these names and are read themselves.
BLOCKS, READ_BLOCKS = {"page", "html", "body", "div", "main", "section"}, {"scorebox", "lineup", "events_wrap"}
#: The tag of such a row, which no page can have.
TEXT_ROW = "row of text"
FOOTER = re.compile(r"\d+ Players")
TEXT = pa.string()
TEXTS = pa.map_(TEXT, TEXT)


def _list(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(list(fields.items())))


PARSED = pa.schema(
    {
        "league_link": TEXT,
        "teams": _list(link=TEXT, name=TEXT, score=TEXT),
        "lineups": _list(team=pa.int32(), number=TEXT, player=TEXT, link=TEXT, starter=pa.bool_()),
        "events": _list(side=TEXT, minute=TEXT, score=TEXT, player1=TEXT, player2=TEXT, event_type=TEXT, links=pa.list_(TEXT)),
        "rows": _list(table=TEXT, stats=TEXTS, links=TEXTS),
    }
)
PARSED_SQL = {
    "league_link": "string",
    "teams": "array<struct<link:string,name:string,score:string>>",
    "lineups": "array<struct<team:int,number:string,player:string,link:string,starter:boolean>>",
    "events": "array<struct<side:string,minute:string,score:string,player1:string,player2:string,event_type:string,links:array<string>>>",
    "rows": "array<struct<table:string,stats:map<string,string>,links:map<string,string>>>",
}


class _Attributes(HTMLParser):
    """The attributes of a single tag."""

    found: dict[str, str] = {}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.found = {name: value or "" for name, value in attrs}


@lru_cache(maxsize=10_000)
def _attributes(text: str) -> tuple[dict[str, str], bool] | None:
    """The attributes of a tag and if it closes itself; None if they are not written in a usual way."""
    usual = ATTRIBUTES.fullmatch(text)
    if not usual:
        return None
    if "&" not in text:
        found = {name.lower(): double or single or bare for name, double, single, bare in ATTRIBUTE.findall(text)}
    else:
        tag = _Attributes()
        tag.feed(f"<a{text}>")
        found = tag.found
    return found, bool(usual[usual.re.groups])


class _PageTree(HTMLParser):
    """The elements of a page. A comment that holds a table is read like the page around it.

    Pages of usual markup are split by one regular expression, which takes a fraction of the time that
    ``HTMLParser`` needs. That reads all pages with anything else, such as a stray bracket.
    Most elements of a report are cells of its statistics tables. If these hold text and inline elements only, the
    table has no elements but one for each row below its head, with the cells' markup as text.
    """

    def __init__(self, page: str, in_read_block: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.in_read_block = in_read_block
        self._clear()
        if not self._read(page):
            self._clear()
            self.feed(page)
            self.close()

    def _clear(self) -> None:
        self.root = Element("page")
        self.open = [self.root]

    def _read(self, page: str) -> bool:
        """Read a page of usual markup; False if it holds anything else."""
        done, tokens = 0, TOKEN.finditer(page)
        while token := next(tokens, None):
            start, end = token.span()
            if start < done:
                # within a script; a token that also reaches beyond it is none
                if end > done:
                    return False
                continue
            if start > done and not self._plain_text(page[done:start]):
                return False
            done = end
            comment, closing, name, attributes = token.groups()
            if comment:
                self.handle_comment(comment)
            if not name:
                continue
            name, read = name.lower(), _attributes(attributes)
            if read is None:
                return False
            if closing:
                self.handle_endtag(name)
                continue
            attributes, alone = read
            self._open_tag(name, attributes)
            if name == "table" and not alone and attributes.get("id", "").startswith(STATISTICS) and (after := self._read_rows(page, end)):
                done, tokens = after, TOKEN.finditer(page, after)
                continue
            if alone:
                self.handle_endtag(name)
            if name in RAW_TAGS:
                close = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(page, end)
                if alone or not close or f"</{name}" in page[end : close.start()].lower() or "<!--" in page[end : close.start()]:
                    return False
                if close.start() > end:
                    self.handle_data(page[end : close.start()])
                done = close.start()
            elif name in TEXT_TAGS and (alone or not page[page.find("<", end) :][: len(name) + 2].lower() == f"</{name}"):
                return False
        return self._plain_text(page[done:])

    def _is_read_block(self) -> bool:
        """If the open elements are more than blocks around tables."""
        names = ({node.get("id"), *node.get("class", "").split()} for node in self.open)
        return self.in_read_block or any(node.tag not in BLOCKS or READ_BLOCKS & own for node, own in zip(self.open, names, strict=True))

    def _read_rows(self, page: str, start: int) -> int | None:
        """Keep the rows of the table just opened as text, and return where it ends; None if it holds anything else."""
        table, sections, rows, end = self.open.pop(), [], [], start
        plain = not self._is_read_block()
        while plain and (part := PART.match(page, end)):
            end = part.end()
            if part["end"]:
                # a link to a league or the events' id may be looked for in the whole page
                if "/comps/" in page[start:end] or "events_wrap" in page[start:end]:
                    break
                for attributes, cells in rows:
                    SubElement(table, TEXT_ROW, attributes).text = cells
                return end
            if part["section"] and not part["closing"]:
                sections.append(part["section"])
            elif part["section"] in sections:
                del sections[len(sections) - 1 - sections[::-1].index(part["section"]) :]
            elif part["cells"] and "thead" not in sections:
                rows.append((_attributes(part["row"])[0], part["cells"]))
        self.open.append(table)
        return None

    def _plain_text(self, text: str) -> bool:
        if "<" in text:
            return False
        if text:
            self.handle_data(unescape(text) if "&" in text else text)
        return True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._open_tag(tag, {name: value or "" for name, value in attrs})

    def _open_tag(self, tag: str, attributes: dict[str, str]) -> None:
        node = SubElement(self.open[-1], tag, attributes)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()
            return
        for depth in reversed(range(1, len(self.open))):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if len(here):
            here[-1].tail = (here[-1].tail or "") + data
        else:
            here.text = (here.text or "") + data

    def handle_comment(self, data: str) -> None:
        if "<table" in data:
            self.open[-1].append(_PageTree(data, self._is_read_block()).root)


def _has_class(node: Element, name: str) -> bool:
    return name in node.get("class", "").split()


def _text(node: Element | None) -> str | None:
    """Trimmed text of an element, without flag icons."""
    if node is None:
        return None
    if not len(node):
        return (node.text or "").strip()
    parts = [node.text or ""]
    for child in node:
        if not _has_class(child, "f-i"):
            parts.append(_text(child) if len(child) else child.text or "")
        parts.append(child.tail or "")
    return "".join(parts).strip()


def _link(node: Element) -> str | None:
    return next((a.get("href") for a in node.iter("a") if a is not node and "href" in a.keys()), None) if len(node) else None


def _with_class(root: Element, name: str) -> list[Element]:
    return [node for node in root.iter("div") if _has_class(node, name)]


def _teams(root: Element) -> Iterator[dict]:
    for box in _with_class(root, "scorebox")[:1]:
        for side in box:
            team = next((a for a in side.iter("a") if "/squads/" in a.get("href", "")), None)
            if team is not None:
                yield {"link": team.get("href"), "name": _text(team), "score": _text(next(iter(_with_class(side, "score")), None))}


def _lineups(root: Element) -> Iterator[dict]:
    for team, block in enumerate(_with_class(root, "lineup")):
        lines = [[_text(cell) for cell in row] for row in block.iter("tr")]
        bench = next((k for k, line in enumerate(lines) if line == ["Bench"]), None)
        for k, row in enumerate(block.iter("tr")):
            cells = row.findall("td")
            if len(cells) > 1 and lines[k][1]:
                starter = None if bench is None else k < bench
                yield {"team": team, "number": lines[k][0], "player": lines[k][1], "link": _link(cells[1]), "starter": starter}


def _events(root: Element) -> Iterator[dict]:
    wrap = next((node for node in root.iter() if node.get("id") == "events_wrap"), None)
    for event in _with_class(wrap, "event") if wrap is not None else ():
        parts = event.findall("div")
        icon = next(iter(_with_class(event, "event_icon")), None)
        if len(parts) < 2 or icon is None:
            continue
        names = [part for part in parts[1].findall("div") if part is not icon]
        yield {
            "side": "home" if _has_class(event, "a") else "away",
            "minute": (parts[0].text or "").strip(),
            "score": _text(parts[0].find("small")),
            "player1": _text(names[0].find("div")) if names else None,
            "player2": _text(names[0].find("small/a")) if names else None,
            "event_type": next((name for name in icon.get("class").split() if name != "event_icon"), None),
            "links": [a.get("href") for a in event.iter("a") if a.get("href")],
        }


@lru_cache(maxsize=10_000)
def _stat(attributes: str) -> str | None:
    return _attributes(attributes)[0].get("data-stat")


@lru_cache(maxsize=10_000)
def _inline(markup: str) -> tuple[str, str | None]:
    """Text and link of a cell with inline elements or character references."""
    cell = _PageTree(markup).root
    return _text(cell), _link(cell)


def _cells(row: Element) -> dict[str, tuple[str, str | None]]:
    """Text and link of a row's cells by ``data-stat``."""
    if row.tag != TEXT_ROW:
        return {cell.get("data-stat"): (_text(cell), _link(cell)) for cell in row if cell.get("data-stat")}
    found = {}
    for _, attributes, markup in CELL.findall(row.text):
        if stat := _stat(attributes):
            found[stat] = _inline(markup) if "<" in markup or "&" in markup else (markup.strip(), None)
    return found


def _rows(root: Element) -> Iterator[dict]:
    """Rows of the statistics tables by ``data-stat``, without headers, spacers, footers and empty rows."""
    for table in root.iter("table"):
        name = table.get("id", "")
        if not name.startswith(STATISTICS):
            continue
        heads = {row for head in table.iter("thead") for row in head.iter("tr")}
        for row in table.findall(TEXT_ROW) or table.iter("tr"):
            if row in heads or _has_class(row, "thead") or _has_class(row, "spacer"):
                continue
            cells = _cells(row)
            stats = [(stat, text) for stat, (text, _) in cells.items()]
            if any(text for _, text in stats) and not FOOTER.fullmatch(stats[0][1]):
                yield {"table": name, "stats": stats, "links": [(stat, link) for stat, (_, link) in cells.items() if link]}


def _league_link(root: Element) -> str | None:
    return next((a.get("href") for a in root.iter("a") if "/comps/" in a.get("href", "")), None)


def parse_page(page: str, fields: Sequence[str] = PARSED.names) -> dict:
    """``fields`` of ``PARSED`` from one page; all lists are empty for text that is no such page."""
    root = _PageTree(page).root
    lists = {"teams": _teams, "lineups": _lineups, "events": _events, "rows": _rows}
    return {name: list(lists[name](root)) if name in lists else _league_link(root) for name in fields}


def parsed_pages(pages: DataFrame, fields: Sequence[str] = PARSED.names) -> DataFrame:
    """One row per page: ``url``, ``fetched_at`` and those ``fields`` of what ``parse_page`` finds."""
    schema = pa.schema([PARSED.field(name) for name in fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                part = batch.slice(start, PAGES_PER_BATCH)
                found = pa.RecordBatch.from_pylist([parse_page(page or "", fields) for page in part.column(2).to_pylist()], schema=schema)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *found.columns], names=["url", "fetched_at", *fields])

    source = pages.select("url", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "html")
    return source.mapInArrow(parse, "url string, fetched_at timestamp_ntz, " + ", ".join(f"{name} {PARSED_SQL[name]}" for name in fields))


def segment(link: Column | str, after: str) -> Column:
    """The part of an address that follows ``/after/``; null if there is none."""
    return F.nullif(F.regexp_extract(link, f"/{after}/([^/?#]+)", 1), F.lit(""))


def number(text: Column, kind: str) -> Column:
    """A cell as a number without thousands commas; null if empty or unreadable."""
    return F.regexp_replace(text, ",", "").try_cast(kind)


def latest_good(pages: DataFrame, key: Column) -> DataFrame:
    """Per key the latest fetch that succeeded and has a body. Pages without a key are left out."""
    good = pages.filter((F.col("status") == 200) & (F.col("html") != "")).withColumn("_key", key)
    return latest_per_key(good.filter(F.col("_key").isNotNull()), ["_key"], "fetched_at", ("url",)).drop("_key")


def parsed_reports(pages: DataFrame, fields: Sequence[str] = PARSED.names) -> DataFrame:
    """The latest good report of every match with its ``match_id``; ``fields`` are those to parse."""
    match_id = segment("url", "matches")
    return parsed_pages(latest_good(pages, match_id), fields).withColumn("match_id", match_id)


def league_and_season() -> tuple[Column, Column]:
    """The league id and season that a report links to."""
    parts = [F.regexp_extract("league_link", "/comps/([^/]+)/([^/?#]+)", k) for k in (1, 2)]
    return parts[0].try_cast("bigint").alias("league_id"), F.nullif(parts[1], F.lit("")).alias("season_id")


PLAYER_STATS = {
    "position": "string",
    "age": "string",
    **dict.fromkeys(
        (
            "minutes goals assists pens_made pens_att shots shots_on_target cards_yellow cards_red touches tackles interceptions blocks"
            " passes_completed passes progressive_passes carries take_ons take_ons_won fouls fouled"
        ).split(),
        "bigint",
    ),
    "xg": "double",
}


def _cell(row: str, stat: str, kind: str = "string") -> Column:
    text = F.col(f"{row}.stats")[stat]
    return F.nullif(text, F.lit("")) if kind == "string" else number(text, kind)


def player_match_stats(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per player row of the reports' player tables, typed; empty and unreadable cells are null.

    ``keep`` names further columns of ``reports`` to carry along."""
    rows = reports.select("match_id", *keep, "teams", F.explode("rows").alias("row"))
    rows = rows.withColumn("team_id", F.regexp_extract("row.table", "^stats_(.+)_summary$", 1)).filter("team_id <> ''")
    team = F.filter("teams", lambda t: segment(t["link"], "squads") == F.col("team_id"))
    return rows.select(
        "match_id",
        *keep,
        "team_id",
        F.get(team, 0)["name"].alias("team_name"),
        segment(F.col("row.links")["player"], "players").alias("player_id"),
        _cell("row", "player").alias("player"),
        _cell("row", "shirtnumber", "int").alias("shirt_number"),
        _cell("row", "nationality").alias("nationality"),
        *[_cell("row", stat, kind).alias(stat) for stat, kind in PLAYER_STATS.items()],
    )


def lineups(reports: DataFrame) -> DataFrame:
    """One row per listed player: starter or bench, with position and minutes from the team's player table.

    The table's row is the one with the same name and shirt number; players may share a name.
    """
    listed = reports.select("match_id", "teams", "rows", F.explode("lineups").alias("line"))
    listed = listed.withColumn("team", F.get("teams", F.col("line.team"))).withColumn("team_id", segment("team.link", "squads"))
    table = F.concat(F.lit("stats_"), "team_id", F.lit("_summary"))

    def same(row: Column) -> Column:
        named = (row["table"] == table) & (row["stats"]["player"] == F.col("line.player"))
        return named & row["stats"]["shirtnumber"].eqNullSafe(F.col("line.number"))

    return listed.withColumn("row", F.get(F.filter("rows", same), 0)).select(
        "match_id",
        "team_id",
        F.col("team.name").alias("team_name"),
        segment("line.link", "players").alias("player_id"),
        F.col("line.player").alias("player"),
        number(F.col("line.number"), "int").alias("shirt_number"),
        F.col("line.starter").alias("is_starter"),
        _cell("row", "position").alias("position"),
        F.coalesce(_cell("row", "minutes", "int"), F.lit(0)).alias("minutes"),
    )


def split_minute(text: Column) -> tuple[Column, Column]:
    """Minute and added time of ``45+2``; without a plus the added time is null."""
    parts = F.split(F.regexp_replace(text, "[^0-9+]", ""), r"\+")
    return F.get(parts, F.lit(0)).try_cast("int"), F.get(parts, F.lit(1)).try_cast("int")


def shot_events(reports: DataFrame) -> DataFrame:
    """One row per row of the reports' shot tables. Equal rows are separate shots."""
    rows = reports.select("match_id", F.explode("rows").alias("row")).filter("row.table = 'shots_all'")
    minute, added_time = split_minute(F.col("row.stats")["minute"])
    texts = {"outcome": "outcome", "body_part": "body_part", "notes": "notes", "creator": "sca_1_player", "creator_action": "sca_1_type"}
    texts = {name: _cell("row", stat).alias(name) for name, stat in texts.items()}
    return rows.select(
        "match_id",
        minute.alias("minute"),
        added_time.alias("added_time"),
        segment(F.col("row.links")["player"], "players").alias("player_id"),
        _cell("row", "player").alias("player"),
        _cell("row", "team").alias("team"),
        _cell("row", "xg_shot", "double").alias("xg"),
        texts["outcome"],
        _cell("row", "distance", "int").alias("distance"),
        *[texts[name] for name in ("body_part", "notes", "creator", "creator_action")],
    )


def match_events(reports: DataFrame) -> DataFrame:
    """Goals, cards and substitutions: ``seq`` (order on the page), side, minute and added time, the score after it,
    scorer and assistant (or the player who came on and the one who left) and the kind of event."""
    events = reports.select("match_id", "url", F.posexplode("events").alias("seq", "event"))
    minute, added_time = split_minute(F.col("event.minute"))
    return events.select(
        "match_id",
        "url",
        "seq",
        "event.side",
        minute.alias("minute"),
        F.coalesce(added_time, F.lit(0)).alias("added_time"),
        "event.score",
        "event.player1",
        "event.player2",
        "event.event_type",
    )


#: Totals of a team's player rows, by the name that the statistics tables use.
TEAM_TOTALS = {
    "ttl_gls": "goals",
    "ttl_ast": "assists",
    "ttl_sh": "shots",
    "ttl_sot": "shots_on_target",
    "ttl_pass_cmp": "passes_completed",
    "ttl_pass_att": "passes",
    "ttl_tkl": "tackles",
    "ttl_int": "interceptions",
    "ttl_yellow_cards": "cards_yellow",
    "ttl_red_cards": "cards_red",
    "ttl_xg": "xg",
}


def report_fault(teams: Column, rows: Column) -> Column:
    """Why a report can't be loaded; null if it names two teams and has a player table for each."""
    tables = F.transform(teams, lambda t: F.concat(F.lit("stats_"), segment(t["link"], "squads"), F.lit("_summary")))
    held = F.forall(tables, lambda table: F.exists(rows, lambda row: row["table"] == table))
    return F.when(F.size(teams) != 2, "scorebox without two teams").when(~F.coalesce(held, F.lit(False)), "no player table for a team")


def report_teams(reports: DataFrame) -> DataFrame:
    """Two rows per complete report: each team with its score and the totals of its player rows."""
    sides = reports.select("*", F.posexplode("teams").alias("_side", "team")).withColumn("team_id", segment("team.link", "squads"))
    own = F.filter("rows", lambda row: row["table"] == F.concat(F.lit("stats_"), "team_id", F.lit("_summary")))

    def total(stat: str) -> Column:
        kind = PLAYER_STATS[stat]
        return F.aggregate("own", F.lit(0).cast(kind), lambda held, row: held + F.coalesce(number(row["stats"][stat], kind), F.lit(0).cast(kind)))

    return sides.withColumn("own", own).select(
        "match_id",
        *league_and_season(),
        "team_id",
        F.col("team.name").alias("team_name"),
        F.when(F.col("_side") == 0, "home").otherwise("away").alias("home_away"),
        number(F.col("team.score"), "int").alias("score"),
        F.size("own").cast("bigint").alias("players_count"),
        *[total(stat).alias(name) for name, stat in TEAM_TOTALS.items()],
        "fetched_at",
    )


@dataclass
class ReportLoad:
    """The stored tables after a batch, and how many reports it loaded and quarantined."""

    matches: DataFrame
    teams: DataFrame
    events: DataFrame
    quarantine: DataFrame
    loaded: int
    quarantined: int


def load_match_reports(spark: SparkSession, pages: DataFrame, root: str) -> ReportLoad:
    """Load new match reports into the match, team-statistics and event tables under ``root``.

    Fetches that an earlier batch has seen are skipped. Of the others the latest good one of each match is
    parsed once and written, and feeds all tables; incomplete reports go to the quarantine with their address
    and the reason. A later fetch replaces the match's rows and its events. One log row commits the batch.
    """
    log = BatchLog(spark, root)
    entries, last = log.entries(), log.latest() or {}
    fetches = pages.select("url", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "status", "html")
    if entries is not None:
        seen = spark.read.parquet(*[row["ledger"] for row in entries.select("ledger").collect()])
        fetches = fetches.join(seen, ["url", "fetched_at"], "left_anti")
    folders = {name: log.new_folder(name) for name in ("parsed", "ledger", "quarantine")}
    parsed_reports(fetches).withColumn("fault", report_fault(F.col("teams"), F.col("rows"))).write.parquet(folders["parsed"])
    reports = spark.read.parquet(folders["parsed"])
    fetches.select("url", "fetched_at").write.parquet(folders["ledger"])
    faulty = reports.filter("fault is not null").select("url", "match_id", "fetched_at", F.col("fault").alias("reason"))
    faulty.write.parquet(folders["quarantine"])

    good = reports.filter("fault is null")
    teams = report_teams(good)
    side = lambda name: F.max_by(F.struct("team_id", "team_name", "score"), F.col("home_away") == name).alias(name)
    matches = teams.groupBy("match_id", "league_id", "season_id", "fetched_at").agg(side("home"), side("away"))
    matches = matches.select(
        "match_id",
        "league_id",
        "season_id",
        *[F.col(f"{name}.{field}").alias(f"{name}_{field}") for name in ("home", "away") for field in ("team_id", "team_name", "score")],
        "fetched_at",
    )
    tables = {
        "matches": (KeyedTable(spark, f"{root}/matches", ("match_id",), "fetched_at"), matches),
        "teams": (KeyedTable(spark, f"{root}/teams", ("match_id", "team_id"), "fetched_at"), teams),
        # a match's events are one row, so that a later report replaces them as a whole
        "events": (KeyedTable(spark, f"{root}/events", ("match_id",), "fetched_at"), good.select("match_id", "url", "events", "fetched_at")),
    }
    versions = {name: table.merge(last.get(name), rows) for name, (table, rows) in tables.items()}
    counts = reports.agg(F.count_if(F.col("fault").isNull()), F.count_if(F.col("fault").isNotNull())).first()
    log.commit({**versions, **folders})
    stored = {name: table.read(versions[name]) for name, (table, _) in tables.items()}
    quarantine = spark.read.parquet(*[row["quarantine"] for row in log.entries().select("quarantine").collect()])
    return ReportLoad(stored["matches"], stored["teams"], match_events(stored["events"]), quarantine, *counts)


#: Columns of a season's statistics tables, by table family.
SEASON_STATS = {
    "standard": "games goals assists pens_made pens_att cards_yellow cards_red xg xg_assist",
    "keeper": "gk_goals_against gk_shots_on_target_against gk_saves gk_clean_sheets gk_pens_att gk_pens_saved",
    "keeper_adv": "gk_crosses gk_crosses_stopped gk_def_actions_outside_pen_area",
    "shooting": "goals shots shots_on_target xg",
    "passing": "passes_completed passes assisted_shots passes_into_penalty_area progressive_passes",
    "passing_types": "passes_live passes_dead through_balls crosses throw_ins corner_kicks",
    "gca": "sca gca",
    "defense": "tackles tackles_won blocks interceptions clearances errors",
    "possession": "touches take_ons take_ons_won carries passes_received",
    "playing_time": "games games_subs",
    "misc": "fouls fouled offsides own_goals ball_recoveries aerials_won aerials_lost",
}


def team_season_pages(pages: DataFrame) -> DataFrame:
    """One row per league, season, team and side (for, against) from all statistics tables of a season's page.

    Tables and columns that a season lacks give null, as do empty and unreadable cells. Rows without a
    link to the team, such as repeated headers, are skipped.
    """
    parsed = parsed_pages(latest_good(pages, F.col("url")), ["rows"]).select("url", F.explode("rows").alias("row"))
    families = "|".join(SEASON_STATS)
    name = f"^stats_squads_({families})_(for|against)$"
    rows = parsed.select(
        F.regexp_extract("url", "/comps/([^/]+)/([^/?#]+)", 1).try_cast("bigint").alias("league_id"),
        F.regexp_extract("url", "/comps/([^/]+)/([^/?#]+)", 2).alias("season_id"),
        segment(F.col("row.links")["team"], "squads").alias("team_id"),
        F.regexp_extract("row.table", name, 2).alias("side"),
        F.regexp_extract("row.table", name, 1).alias("family"),
        "row.stats",
    ).filter("family <> '' and team_id is not null")

    def stat(family: str, column: str) -> Column:
        kind = "double" if column.startswith("xg") else "bigint"
        return F.max(F.when(F.col("family") == family, number(F.col("stats")[column], kind))).alias(f"{family}_{column}")

    columns = [stat(family, column) for family, names in SEASON_STATS.items() for column in names.split()]
    team = F.max(F.trim(F.regexp_replace(F.col("stats")["team"], r"^vs\s+", ""))).alias("team_name")
    return rows.groupBy("league_id", "season_id", "team_id", "side").agg(team, *columns)
