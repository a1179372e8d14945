"""Column expressions shared by the jobs: season codes, numeric coercion, scores, keys, names.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_long(c) -> Column:
    """``2019-20`` becomes ``2019-2020``; ``2019-2020`` and anything else pass through."""
    c = _col(c)
    start = F.regexp_extract(c, r"^(\d{4})-(\d{2})$", 1)
    return F.when(start != "", F.concat(start, F.lit("-"), (start.cast("int") + 1).cast("string"))).otherwise(c)


def season_from_year(c) -> Column:
    """A start year such as ``2017`` becomes ``2017-2018``."""
    y = _col(c).cast("int")
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def season_short(c) -> Column:
    """``2017-2018`` becomes ``2017-18``."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 5), F.substring(c, 8, 2))


def result_code(home_goals, away_goals) -> Column:
    """H, D or A from the two scores; null when either is null."""
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")


def coerce_count(c) -> Column:
    """A number or numeric text truncated to a whole number; null, ``NA`` and junk give 0."""
    return F.coalesce(F.expr(f"try_cast({_sql(c)} as double)").try_cast("long"), F.lit(0).cast("long"))


def coerce_double(c) -> Column:
    """A number or numeric text as a double; null, ``NA`` and junk give 0."""
    return F.coalesce(F.expr(f"try_cast({_sql(c)} as double)"), F.lit(0.0))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`" if "." not in c else c
    raise TypeError("pass a column name")


def safe_pct(num, den, zero=0.0) -> Column:
    """100 x num / den; ``zero`` when den is 0; null when an input is null."""
    n, d = _col(num), _col(den)
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(zero)).otherwise(
        100.0 * n / d
    )


def parse_score(c) -> Column:
    """Split ``2–1`` (en dash, or a hyphen) into an array of two ints; null when unreadable."""
    c = F.trim(_col(c))
    home = F.regexp_extract(c, "^(\\d+)\\s*[–-]\\s*(\\d+)$", 1)
    away = F.regexp_extract(c, "^(\\d+)\\s*[–-]\\s*(\\d+)$", 2)
    return F.when(home != "", F.array(home.cast("int"), away.cast("int")))


def surrogate_match_id(season, home_team, away_team, date) -> Column:
    """A stable match id from season, teams and date, for rows that lack one."""
    return F.substring(F.md5(F.concat_ws("|", _col(season), _col(home_team), _col(away_team), _col(date).cast("string"))), 1, 8)


def surrogate_team_id(name) -> Column:
    """A stable team id from a hash of the name."""
    return F.substring(F.md5(_col(name)), 1, 8)


def slugify(c) -> Column:
    """Keep letters, digits, space, ``-`` and ``_``; spaces become ``_``; ``%`` becomes ``pct``."""
    c = F.regexp_replace(_col(c), "%", "pct")
    c = F.regexp_replace(c, r"[^\p{L}\p{N} _-]", "")
    return F.regexp_replace(F.trim(c), " +", "_")
