"""Schedule pages to fixture rows: a hand-made page with every awkward case, and the stored pages
checked against the stored schedule."""

import os
import sys

import pytest
from oracle import data_dir
from pyspark.sql import functions as F
from matchframe.operators.prepare import latest_fixtures
from matchframe.plans import pages

HEAD = (
    "<tr><th>Wk</th><th>Day</th><th>Date</th><th>Time</th><th>Home</th><th>xG</th><th>Score</th><th>xG</th>"
    "<th>Away</th><th>Attendance</th><th>Venue</th><th>Match Report</th><th>Notes</th></tr>"
)


def _row(wk, date, time, home, hxg, score, axg, away, att, report):
    cells = [
        f'<th data-stat="gameweek">{wk}</th>',
        '<td data-stat="dayofweek">Sat</td>',
        f'<td data-stat="date">{date}</td>',
        f'<td data-stat="start_time">{time}</td>',
        f'<td data-stat="home_team"><a href="/en/squads/x">{home}</a></td>',
        f'<td data-stat="home_xg">{hxg}</td>',
        f'<td data-stat="score">{score}</td>',
        f'<td data-stat="away_xg">{axg}</td>',
        f'<td data-stat="away_team"> {away} </td>',
        f'<td data-stat="attendance">{att}</td>',
        '<td data-stat="venue">Ground</td>',
        f'<td data-stat="match_report"><a href="{report}">Report</a></td>',
        '<td data-stat="notes"></td>',
    ]
    return "<tr>" + "".join(cells) + "</tr>"


def _page():
    # Made-up schedule page for the test: a visible and a commented table, a repeated header, a
    # spacer, a blank date, a hyphen score, an unplayed match and an unrelated table.
    rows1 = (
        _row(1, "2024-08-10", "15:00", "Alpha", "1.2", "2–1", "0.7", "Beta", "12,345", "/en/matches/aaa111/Alpha-Beta")
        + '<tr class="thead">' + HEAD + "</tr>"
        + '<tr class="spacer partial_table"><td colspan="13"></td></tr>'
        + _row(1, "", "17:30", "Gamma", "", "0-0", "", "Delta", "", "/en/matches/bbb222/Gamma-Delta")
        + _row(2, "2024-08-17", "", "Beta", "", "", "", "Alpha", "", "/en/stathead/matchup/teams/x/y")
    )
    rows2 = _row(5, "2024-09-01", "12:00", "Eps", "2.0", "1–3", "2.5", "Zeta", "900", "/en/matches/ccc333/Eps-Zeta")
    visible = f'<table id="sched_2024-2025_77_1"><thead>{HEAD}</thead><tbody>{rows1}</tbody></table>'
    hidden = f'<!-- <table id="sched_2024-2025_77_2"><thead>{HEAD}</thead><tbody>{rows2}</tbody></table> -->'
    other = '<table id="stats_squads"><tr><td data-stat="home_team">NotAFixture</td></tr></table>'
    return f"<html><body>{visible}<div>{hidden}</div>{other}</body></html>"


@pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), reason="needs the sf0.1 tables"
)
def test_stored_pages_agree_with_schedule(spark):
    d = data_dir("sf0.1")
    rows = pages.ingest_schedule_pages(spark, d)
    deliveries = spark.read.parquet(f"{d}/fixtures.parquet")
    played = rows.filter(F.col("match_id").isNotNull())
    assert played.join(latest_fixtures(deliveries), "match_id", "left_anti").count() == 0
    joined = played.join(deliveries.select("match_id", "home_team_score", "away_team_score"), "match_id")
    same = (F.col("home_goals") == F.col("home_team_score")) & (F.col("away_goals") == F.col("away_team_score"))
    per_match = joined.groupBy("match_id").agg(F.max(same).alias("agrees"))
    # Every page score is one of the schedule's deliveries; a delivery without a score gives null.
    assert per_match.filter(F.col("agrees") == F.lit(False)).count() == 0
    assert per_match.filter(F.col("agrees")).count() >= 0.99 * played.count()
    assert rows.groupBy("league_id", "season_id", "home_team", "away_team").count().filter("count > 1").count() == 0


# A made-up match report page for the test: two teams, a goal with an assist, a card in added
# time, a substitution, and an event at minute 9 that sorts after 45+2 as text but not as a number.
EVENT_PAGE = """<html><body><div class="scorebox">A v B</div>
<div id="events_wrap"><div class="event_header">Kick off</div>
<div>
 <div class="event a"><div>9&rsquo;<br/><small><span>1:0</span></small></div>
  <div><div class="event_icon goal"></div><div><div><a href="/en/players/x1/">Ana Ruiz</a></div>
   <small>Assist: <a href="/en/players/x2/">Bea Cruz</a></small></div></div></div>
 <div class="event b"><div>45+2&rsquo;<br/><small><span>1:0</span></small></div>
  <div><div class="event_icon yellow_card"></div><div><div><a href="/en/players/y1/">Cleo Diaz</a></div></div></div></div>
 <div class="event b"><div>60&rsquo;<br/><small><span>1:0</span></small></div>
  <div><div class="event_icon substitute_in"></div><div><div><a>Dora Eng</a></div>
   <small>for <a href="/en/players/y3/">Eva Fox</a></small></div></div></div>
</div></div></body></html>"""


def test_match_events_from_report_page(spark):
    from matchframe.operators import report_pages as rp

    pages = spark.createDataFrame(
        [("https://stats.example.org/en/matches/abc12345/A-B", EVENT_PAGE), ("https://stats.example.org/en/comps/1/", "<p>no events</p>")],
        ["url", "html"],
    ).selectExpr("*", "200 AS status", "timestamp_ntz'2024-01-01 00:00:00' AS fetched_at")
    ev = rp.match_events(rp.parsed_reports(pages)).orderBy("minute", "added_time").toPandas()
    assert list(ev.minute) == [9, 45, 60] and list(ev.added_time) == [0, 2, 0]
    assert list(ev.side) == ["home", "away", "away"]
    assert list(ev.event_type) == ["goal", "yellow_card", "substitute_in"]
    assert ev.player1.iloc[0] == "Ana Ruiz" and ev.player2.iloc[0] == "Bea Cruz"
    assert ev.player2.iloc[1] is None and ev.player2.iloc[2] == "Eva Fox"
    assert set(ev.match_id) == {"abc12345"} and list(ev.score) == ["1:0", "1:0", "1:0"]


# A made-up player table for the test: a repeated header row, a spacer, a totals footer and an
# empty row, with thousands commas in one number.
PLAYER_PAGE = """<html><body><table id="stats_standard_9"><thead><tr><th data-stat="player">Player</th>
<th data-stat="nationality">Nation</th><th data-stat="minutes">Min</th><th data-stat="goals">Gls</th></tr></thead>
<tbody>
<tr><th data-stat="player"><a href="/en/players/p1/">Ana Ruiz</a></th><td data-stat="nationality">es ESP</td><td data-stat="minutes">1,234</td><td data-stat="goals">7</td></tr>
<tr class="thead"><th data-stat="player">Player</th><td data-stat="nationality">Nation</td><td data-stat="minutes">Min</td><td data-stat="goals">Gls</td></tr>
<tr class="spacer"><td data-stat="player"></td></tr>
<tr><th data-stat="player">Bea Cruz</th><td data-stat="nationality"></td><td data-stat="minutes">90</td><td data-stat="goals"></td></tr>
<tr><th data-stat="player"></th><td data-stat="nationality"></td><td data-stat="minutes"></td><td data-stat="goals"></td></tr>
<tr><th data-stat="player">Squad Total</th><td data-stat="nationality"></td><td data-stat="minutes">1,324</td><td data-stat="goals">7</td></tr>
</tbody></table></body></html>"""
