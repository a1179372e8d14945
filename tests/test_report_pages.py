"""Match reports and season pages against a separate reading of the same pages with patterns."""

import datetime
import html
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from matchframe.operators import player_seasons as ps
from matchframe.operators import report_pages as rp
from matchframe.plans import pages as jobs


def latest(name, scale, key):
    """Latest good body per key; a tie of different bodies gives None."""
    found = {}
    for page in pd.read_parquet(f"{data_dir(scale)}/{name}.parquet").itertuples():
        if page.status == 200 and page.html:
            match = re.search(key, page.url)[1]
            at, bodies = found.get(match, (page.fetched_at, set()))
            if page.fetched_at >= at:
                found[match] = page.fetched_at, {page.html} | (bodies if page.fetched_at == at else set())
    return {match: bodies.pop() if len(bodies) == 1 else None for match, (_, bodies) in found.items()}


def plain(cell):
    return html.unescape(re.sub(r'<span class="f-i.*?</span>|<[^>]+>', "", cell, flags=re.S)).strip()


def stat_rows(page, table):
    """Cells by name of each body row that isn't a header, spacer or footer."""
    for name, body in re.findall(r'<table[^>]* id="([^"]+)"[^>]*>(.*?)</table>', page, re.S):
        if re.fullmatch(table, name):
            body = re.sub(r"<thead>.*?</thead>|<tfoot>.*?</tfoot>", "", body, flags=re.S)
            for row in re.findall(r"<tr>(.*?)</tr>", body, re.S):
                yield name, dict(re.findall(r'<t[hd] data-stat="([^"]+)"[^>]*>(.*?)</t[hd]>', row, re.S))


def numeric(text, kind=int):
    try:
        return kind(plain(text).replace(",", ""))
    except ValueError:
        return None


def link(cell, part):
    found = re.search(f'href="/en/{part}/([^/"]+)', cell or "")
    return found and found[1]


def scorebox(page):
    box = re.search(r'<div class="scorebox">.*?scorebox_meta', page, re.S)[0]
    return [(team, plain(name), int(score)) for team, name, score in re.findall(r'/squads/([^/]+)/[^>]*>(.*?)</a>.*?class="score">(\d+)<', box, re.S)]


def rows_of(frame, columns):
    return Counter(tuple(row) for row in frame.select(*columns).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def reports(request):
    pages = latest("match_pages", request.param, "/matches/([^/]+)")
    if None in pages.values():
        pages = {match: page for match, page in pages.items() if page}
    return request.param, pages


def test_player_rows_and_shots(spark, reports):
    scale, pages = reports
    players, shots = Counter(), Counter()
    for match, page in pages.items():
        names = {team: name for team, name, _ in scorebox(page)}
        for table, cells in stat_rows(page, "stats_.+_summary"):
            team = table.split("_")[1]
            players[match, team, names[team], link(cells["player"], "players"), plain(cells["player"]), numeric(cells["shirtnumber"]), plain(cells["nationality"]) or None, plain(cells["age"]) or None, numeric(cells["touches"]), numeric(cells["xg"], float)] += 1
        for _, cells in stat_rows(page, "shots_all"):
            if any(map(plain, cells.values())):
                minute, _, added = plain(cells["minute"]).partition("+")
                shots[match, numeric(minute), numeric(added), link(cells["player"], "players"), plain(cells["team"]) or None, numeric(cells["xg_shot"], float), plain(cells["notes"]) or None, plain(cells["sca_1_player"]) or None] += 1
    chosen = F.col("match_id").isin(*pages)
    columns = ["match_id", "team_id", "team_name", "player_id", "player", "shirt_number", "nationality", "age", "touches", "xg"]
    assert players and rows_of(jobs.player_match_stats(spark, data_dir(scale)).filter(chosen), columns) == players
    columns = ["match_id", "minute", "added_time", "player_id", "team", "xg", "notes", "creator"]
    assert shots and rows_of(jobs.shot_events(spark, data_dir(scale)).filter(chosen), columns) == shots


def test_lineups(spark, reports):
    scale, pages = reports
    listed = Counter()
    for match, page in pages.items():
        played = {(table.split("_")[1], plain(cells["player"]), plain(cells["shirtnumber"])): cells for table, cells in stat_rows(page, "stats_.+_summary")}
        for (team, _, _), block in zip(scorebox(page), re.findall(r'<div class="lineup".*?</table>', page, re.S), strict=True):
            start, bench, _ = block.partition(">Bench<")
            for at, number, player in [(m.start(), m[1], m[2]) for m in re.finditer(r"<tr><td>(\d*)</td><td>(.*?)</td></tr>", block)]:
                cells = played.get((team, plain(player), number), {})
                starter = at < len(start) if bench else None
                listed[match, team, link(player, "players"), numeric(number), starter, plain(cells.get("position", "")) or None, numeric(cells.get("minutes", "")) or 0] += 1
    columns = ["match_id", "team_id", "player_id", "shirt_number", "is_starter", "position", "minutes"]
    assert listed and rows_of(jobs.lineups(spark, data_dir(scale)).filter(F.col("match_id").isin(*pages)), columns) == listed


def test_loaded_reports_hold_the_totals_of_their_players(spark, reports):
    scale, pages = reports
    expected = Counter()
    for match, page in pages.items():
        own = defaultdict(list)
        for table, cells in stat_rows(page, "stats_.+_summary"):
            own[table.split("_")[1]].append(cells)
        box = scorebox(page)
        if all(team in own for team, _, _ in box):
            league, season = re.search(r"/comps/(\d+)/([^/]+)/", page).groups()
            for side, (team, name, score) in zip(("home", "away"), box, strict=True):
                sums = [sum(numeric(cells[stat]) or 0 for cells in own[team]) for stat in ("goals", "tackles", "passes")]
                expected[match, int(league), season, team, name, side, score, len(own[team]), *sums] += 1
    columns = ["match_id", "league_id", "season_id", "team_id", "team_name", "home_away", "score", "players_count", "ttl_gls", "ttl_tkl", "ttl_pass_att"]
    assert expected and rows_of(jobs.load_match_reports(spark, data_dir(scale)).filter(F.col("match_id").isin(*pages)), columns) == expected


def test_season_pages(spark):
    expected = {}
    for scale in ("sf0.001", "sf0.01"):
        expected = {}
        for url, page in latest("season_pages", scale, "(.*)").items():
            league, season = re.search("/comps/([^/]+)/([^/]+)", url).groups()
            for table, cells in stat_rows(page, "stats_squads_.+"):
                family, side = re.fullmatch("stats_squads_(.+)_(for|against)", table).groups()
                if link(cells.get("team"), "squads"):
                    own = expected.setdefault((int(league), season, link(cells["team"], "squads"), side), {})
                    own["team_name"] = plain(cells["team"]).removeprefix("vs ")
                    own |= {f"{family}_{stat}": numeric(text, float) for stat, text in cells.items() if stat != "team"}
        got = [row.asDict() for row in jobs.team_season_pages(spark, data_dir(scale)).collect()]
        assert len(got) == len(expected) > 0
        for row in got:
            own = expected[row.pop("league_id"), row.pop("season_id"), row.pop("team_id"), row.pop("side")]
            assert row == {name: own.get(name) for name in row}


def test_reports_load_once_and_later_fetches_replace(spark, tmp_path):
    # made-up reports of two matches, one of them fetched too early and again later
    def page(goals, teams="ab", event="goal"):
        box = "".join(f'<div><a href="/en/squads/{t}/x">Team {t}</a><div class="score">{goals}</div></div>' for t in teams)
        event = f'<div class="event a"><div>9<small><span>1:0</span></small></div><div><div class="event_icon {event}"></div><div><div><a>P</a></div></div></div></div>'
        tables = "".join(f'<!-- <table id="stats_{t}_summary"><tr><th data-stat="player">P</th><td data-stat="goals">{goals}</td><td data-stat="xg">x</td></tr></table> -->' for t in teams if goals)
        return f'<a href="/en/comps/7/2023-2024/x">L</a><div class="scorebox">{box}</div><div id="events_wrap">{event}</div>{tables}'

    def fetch(match, day, body, status=200):
        return f"https://stats.example.org/en/matches/{match}/x", datetime.datetime(2024, 1, day), status, body

    def load(*rows):
        return rp.load_match_reports(spark, spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, status int, html string"), str(tmp_path))

    first = [fetch("m1", 1, page(2)), fetch("m2", 1, page(0)), fetch("m3", 1, page(1, "a")), fetch("m3", 2, "", 429), fetch("m1", 0 + 1, None)]
    run = load(*first)
    assert (run.loaded, run.quarantined) == (1, 2)
    assert {(r.match_id, r.reason) for r in run.quarantine.collect()} == {("m2", "no player table for a team"), ("m3", "scorebox without two teams")}
    assert [(r.match_id, r.home_team_id, r.away_score, r.league_id) for r in run.matches.collect()] == [("m1", "a", 2, 7)]

    again = load(*first)
    assert (again.loaded, again.quarantined) == (0, 0)
    later = load(*first, fetch("m2", 3, page(3)), fetch("m1", 3, page(4, event="own_goal")))
    assert (later.loaded, later.quarantined) == (2, 0)
    assert sorted((r.match_id, r.team_id, r.ttl_gls, r.ttl_xg) for r in later.teams.collect()) == [("m1", "a", 4, 0.0), ("m1", "b", 4, 0.0), ("m2", "a", 3, 0.0), ("m2", "b", 3, 0.0)]
    assert sorted((r.match_id, r.event_type) for r in later.events.collect()) == [("m1", "own_goal"), ("m2", "goal")]
    assert later.quarantine.count() == 2


def test_player_seasons(spark, reports):
    scale, pages = reports
    totals, on, team_totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for match, page in pages.items():
        season = re.search(r"/comps/(\d+)/([^/]+)/", page).groups()
        season = int(season[0]), season[1]
        tables = set()
        for table, cells in stat_rows(page, "stats_.+_summary"):
            tables.add(table.split("_")[1])
            key = *season, table.split("_")[1], link(cells["player"], "players")
            totals[key].update(matches=1, **{stat: numeric(cells[stat]) or 0 for stat in ("minutes", "goals", "passes")})
        box = scorebox(page)
        if not all(team in tables for team, _, _ in box):
            continue
        events = re.findall(r'<div class="event ([ab])">(.*?)(?=<div class="event |</div></div><(?:table|!--)|$)', page, re.S)
        for (team, _, _), letter, block in zip(box, "ab", re.findall(r'<div class="lineup".*?</table>', page, re.S), strict=True):
            start, bench, _ = block.partition(">Bench<")
            if not bench:
                continue
            now = set(re.findall("/players/([^/]+)/", start))
            ever, goals = set(now), defaultdict(Counter)
            for side, event in events:
                kind, who = re.search(r"event_icon (\w+)", event)[1], re.findall("/players/([^/]+)/", event)
                if kind in ("goal", "penalty_goal", "own_goal"):
                    name = "for" if side == letter else "against"
                    team_totals[*season, team][name] += 1
                    for player in now:
                        goals[player][name] += 1
                elif kind == "red_card":
                    now.discard(who[0])
                elif kind == "substitute_in":
                    now.discard(who[1])
                    if side == letter:
                        now.add(who[0])
                        ever.add(who[0])
            team_totals[*season, team]["matches"] += 1
            for player in ever:
                on[*season, team, player].update(matches=1, **goals[player])
    if scale == "odd":
        return  # tied fetches of some matches differ there, and any of them may count
    keys = ["league_id", "season_id", "team_id", "player_id"]
    got = {tuple(r[k] for k in keys): r for r in jobs.player_season_stats(spark, data_dir(scale)).collect()}
    assert got.keys() == totals.keys()
    for key, own in totals.items():
        row = got[key]
        assert (row.matches, row.minutes, row.goals, row.passes) == (own["matches"], own["minutes"], own["goals"], own["passes"])
        assert row.goals_per_90 == (pytest.approx(90 * row.goals / row.minutes) if row.minutes else None)
    got = {tuple(r[k] for k in keys): tuple(r)[5:] for r in jobs.player_impact(spark, data_dir(scale)).collect()}
    expected = {}
    for (*team, player), own in on.items():
        whole = team_totals[tuple(team)]
        expected[*team, player] = (own["matches"], whole["matches"], own["for"], own["against"], whole["for"] - own["for"], whole["against"] - own["against"])
    assert got == expected


def test_players_are_followed_within_their_report(spark):
    # made-up reports: players listed twice, under two names, without a link or coming on again, and a team named twice
    def line(team, player, starter, name=None):
        return team, "1", name or player.upper(), player and f"/en/players/{player}/x", starter

    def event(side, kind, *players, name=None):
        return side, "9", "1:0", name or players[0].upper(), None, kind, [f"/en/players/{player}/x" for player in players]

    def report(match, teams, lineups, events):
        box = [(f"/en/squads/{team}/x", team, "1") for team in teams]
        tables = [(f"stats_{team}_summary", {}, {}) for team in teams]
        return f"x/matches/{match}/x", datetime.datetime(2024, 1, 1), "/en/comps/7/2023-2024/x", box, lineups, events, tables, match

    twice = [line(0, "p", True), line(0, "p", True, "P again"), line(0, None, True, "Nobody"), line(0, "q", False), line(1, "r", True), line(1, "s", False)]
    first = [event("home", "goal", "p"), event("home", "substitute_in", "q", "p", name="Q2"), event("away", "goal", "r")]
    first += [event("home", "substitute_in", "p", "q"), event("away", "red_card", "r"), event("home", "own_goal", "r")]
    same = [line(0, "p", True), line(0, "q", False), line(1, "p", True), line(1, "z", True), line(1, "q", False)]
    no_bench = [line(0, "p", None), line(1, "r", True), line(1, "s", False)]
    rows = [
        report("m1", "ab", twice, first),
        report("m2", "ab", no_bench, [event("home", "goal", "p")]),
        report("m3", "aa", same, [event("home", "goal", "p")]),
        report("m4", "ab", [], []),
    ]
    schema = ", ".join(["url string, fetched_at timestamp_ntz", *(f"{name} {kind}" for name, kind in rp.PARSED_SQL.items()), "match_id string"])
    impact = ps.player_impact(spark.createDataFrame(rows, schema))
    assert sorted(tuple(row)[2:] for row in impact.collect()) == [
        ("a", "p", "P again", 2, 3, 3, 0, 0, 2),
        ("a", "q", "Q2", 1, 3, 0, 1, 3, 1),
        ("a", "z", "Z", 1, 3, 0, 1, 3, 1),
        ("b", "r", "R", 2, 2, 1, 2, 0, 1),
    ]
    # events are not moved with every player, only sums for a season
    assert "hashpartitioning(match_id" not in impact._jdf.queryExecution().executedPlan().toString()


#: Made up for the test: markup as pages have it, and markup that only the standard parser reads.
USUAL = (
    "<!DOCTYPE html><title>A &amp; B</title><script>if (1<2) x = '</b>'</script><div class=scorebox><div><a href='/en/squads/q?a=1&b=2'>Q</a><br>"
    "<div class='score'>2</div></div></div><!-- <table id='shots_all'><tr><td data-stat='player'><A HREF='/en/players/p'>P</a> &eacute;</td></tr></table> -->"
)
ODD = ("<div class='lineup'><tr><td>1 < 2<td>x</div>", "<!-->" + USUAL, USUAL + "<script>", "<p a=b=c><a href=/en/comps/1/>" + USUAL, "<title><b>x</title>" + USUAL)


def test_usual_pages_are_read_like_the_standard_parser_does_but_without_it(monkeypatch):
    quick = [rp.parse_page(page) for page in (USUAL, *ODD)]
    assert quick[0]["teams"] == [{"link": "/en/squads/q?a=1&b=2", "name": "Q", "score": "2"}]
    with monkeypatch.context() as only_quick:
        only_quick.setattr(rp._PageTree, "feed", lambda *_: pytest.fail("the slow parser was used"))
        assert rp.parse_page(USUAL) == quick[0]
    monkeypatch.setattr(rp._PageTree, "_read", lambda *_: False)
    assert [rp.parse_page(page) for page in (USUAL, *ODD)] == quick


def test_rows_of_plain_tables_are_read_without_an_element_for_each_cell(monkeypatch):
    rows = '<tr><th data-stat="player"><a href="/p/1">Ana &amp; Co</a></th><td data-stat="goals"> 2 </td></tr>'
    flagged = '<tr class="x"><th data-stat="player">Bea</th><td data-stat="nation"><span class="f-i f-es">es</span> ESP</td></tr>'
    head, foot = '<thead><tr><th data-stat="player">Player</th></tr></thead>', '<tfoot><tr><th data-stat="player">2 Players</th></tr></tfoot>'
    table = f'<table id="stats_1_summary"><caption>All</caption>{head}<tbody>{rows}\n<tr class="spacer"><td></td></tr>{flagged}</tbody>{foot}</table>'
    pages = [table, f"<div><!-- {table} --></div>", f'<div class="lineup">{table}</div>', table.replace("Bea", "<p>Bea</p>"), table.replace("</thead>", "")]
    found = [rp.parse_page(page) for page in pages]
    assert found[0]["rows"] == [
        {"table": "stats_1_summary", "stats": [("player", "Ana & Co"), ("goals", "2")], "links": [("player", "/p/1")]},
        {"table": "stats_1_summary", "stats": [("player", "Bea"), ("nation", "ESP")], "links": []},
    ]
    assert not {node.tag for page in pages[:2] for node in rp._PageTree(page).root.iter()} & {"tr", "td", "th"}
    monkeypatch.setattr(rp._PageTree, "_read_rows", lambda *_: None)
    assert [rp.parse_page(page) for page in pages] == found
