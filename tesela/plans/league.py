"""Football league jobs: standings, scorers, history, transfers, fixtures.

Team names in the match log and the player log are typed by hand.  A text
resolves to the team whose name is equal after normalization (NFC, collapsed
spaces, trimmed, case ignored).  The normalization runs once per distinct
text, and the resulting text-to-team table is joined on the exact text.  The
``teams`` table has a fixed size (it does not grow with the logs), so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.text import canonical, with_canonical
from tesela.operators.asof import as_of
from tesela.operators.relational import once_per_key, top_k
from tesela.operators.scan import prefix_scan
from tesela.session import scratch_path
from tesela.sources.tables import read_table

WIN_POINTS, DRAW_POINTS = 3, 1


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teams").select("team_id", "name")


def resolve_texts(texts: DataFrame, teams: DataFrame, text_col: str = "team_text") -> DataFrame:
    """Map each distinct team text to a team id (null when none matches)."""
    keys = F.broadcast(teams.select("team_id", canonical("name").alias("_key")))
    distinct = texts.select(text_col).distinct().withColumn("_key", canonical(text_col))
    return distinct.join(keys, "_key", "left").select(text_col, "team_id")


def _matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per match_id (re-sent copies are dropped)."""
    return once_per_key(read_table(spark, root, "matches"), "match_id")


def resolved_matches(spark: SparkSession, root: str) -> DataFrame:
    """Played matches with both team texts resolved to team ids."""
    m = _matches(spark, root)
    teams = _teams(spark, root)
    texts = (m.select(F.col("home_team").alias("team_text"))
             .unionByName(m.select(F.col("away_team").alias("team_text"))))
    ids = resolve_texts(texts, teams)
    home = ids.select(F.col("team_text").alias("home_team"), F.col("team_id").alias("home_id"))
    away = ids.select(F.col("team_text").alias("away_team"), F.col("team_id").alias("away_id"))
    played = m.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    return played.join(home, "home_team", "left").join(away, "away_team", "left")


def standings(resolved: DataFrame, teams: DataFrame) -> DataFrame:
    """Points per team from resolved matches; every team listed, highest first."""
    counted = resolved.where(F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    hg, ag = F.col("home_goals"), F.col("away_goals")
    home_pts = F.when(hg > ag, WIN_POINTS).when(hg == ag, DRAW_POINTS).otherwise(0)
    away_pts = F.when(ag > hg, WIN_POINTS).when(hg == ag, DRAW_POINTS).otherwise(0)
    sides = counted.select(F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"), home_pts.cast("bigint").alias("pts")),
        F.struct(F.col("away_id").alias("team_id"), away_pts.cast("bigint").alias("pts")))))
    points = sides.groupBy("team_id").agg(F.sum("pts").alias("points"))
    return (F.broadcast(teams).join(points, "team_id", "left")
            .select("team_id", "name", F.coalesce("points", F.lit(0).cast("bigint")).alias("points"))
            .orderBy(F.desc("points"), F.col("team_id").cast("string").desc()))


def league_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole league job: resolve team names, score 3/1/0, write the table of
    every team and a report of played matches with an unresolved team."""
    teams = _teams(spark, root)
    resolved = resolved_matches(spark, root)
    out = out or scratch_path(spark, "league_standings")
    (resolved.where(F.col("home_id").isNull() | F.col("away_id").isNull())
     .select("match_id", "home_team", "away_team", "week",
             F.when(F.col("home_id").isNull(), F.lit("home team not found"))
             .otherwise(F.lit("away team not found")).alias("reason"))
     .write.parquet(f"{out}/unresolved_matches"))
    standings(resolved, teams).coalesce(1).write.parquet(f"{out}/standings")
    return (spark.read.parquet(f"{out}/standings")
            .orderBy(F.desc("points"), F.col("team_id").cast("string").desc()))


_RESOLVED_SQL = """
WITH t AS (SELECT team_id, name, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS k FROM teams),
m AS (SELECT DISTINCT ON (match_id) * FROM matches),
r AS (SELECT m.*, h.team_id AS home_id, a.team_id AS away_id, h.name AS home_name, a.name AS away_name FROM m
  JOIN t h ON h.k = lower(trim(regexp_replace(nfc_normalize(m.home_team), '\\s+', ' ', 'g')))
  JOIN t a ON a.k = lower(trim(regexp_replace(nfc_normalize(m.away_team), '\\s+', ' ', 'g')))
  WHERE m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL)
"""

LEAGUE_STANDINGS_SQL = _RESOLVED_SQL + """,
p AS (SELECT home_id AS team_id, CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS pts FROM r
      UNION ALL
      SELECT away_id, CASE WHEN away_goals > home_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END FROM r)
SELECT t.team_id, t.name, coalesce(sum(p.pts), 0)::BIGINT AS points FROM t LEFT JOIN p USING (team_id)
GROUP BY t.team_id, t.name ORDER BY points DESC, t.team_id::VARCHAR DESC
"""


def current_players(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per player: each field from the highest-seq row where it is set."""
    p = read_table(spark, root, "players")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
              for c in ("name", "age", "team", "position")]
    return p.groupBy("player_id").agg(*latest)


def top_scorers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` players with most goals from counted matches' scorer maps."""
    if n < 1:
        raise ValueError("n must be at least 1")
    counted = resolved_matches(spark, root).where(F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    goals = (counted.select(F.explode("scorers").alias("player_key", "goals"))
             .groupBy("player_key").agg(F.sum("goals").alias("goals")))
    players = current_players(spark, root).select(
        "player_id", "name", F.col("player_id").cast("string").alias("player_key"))
    totals = (players.join(goals, "player_key", "left")
              .select("player_id", "name", "player_key",
                      F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals")))
    best = top_k(totals, [F.desc("goals"), F.desc("player_key")], n)
    return best.select(F.col("rank").cast("int").alias("rank"), "player_id", "name", "goals")


TOP_SCORERS_SQL = _RESOLVED_SQL + """,
g AS (SELECT e.key AS k, sum(e.value) AS goals FROM (SELECT unnest(map_entries(scorers)) AS e FROM r) GROUP BY 1),
pl AS (SELECT player_id, max_by(name, seq) AS name FROM players WHERE name IS NOT NULL GROUP BY player_id),
tot AS (SELECT pl.player_id, pl.name, coalesce(g.goals, 0)::BIGINT AS goals FROM pl LEFT JOIN g ON g.k = pl.player_id::VARCHAR)
SELECT rank::INTEGER AS rank, player_id, name, goals FROM (
  SELECT *, row_number() OVER (ORDER BY goals DESC, player_id::VARCHAR DESC) AS rank FROM tot) WHERE rank <= 10
"""


def team_goals_by_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Goals per team, each credited to its scorer's team when the match was recorded.

    Goals of players without a team at that time, or whose team text names no
    team, are summed in one more row without a team.
    """
    counted = resolved_matches(spark, root).where(F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    goals = counted.select("recorded_at", F.explode("scorers").alias("player_key", "goals"))
    log = once_per_key(read_table(spark, root, "players"), "seq", ["player_id", "updated_at", "team"]).withColumn(
        "player_key", F.col("player_id").cast("string"))
    scored = goals.join(log.select("player_key").distinct(), "player_key", "left_semi")
    credited = as_of(scored, log, "player_key", "recorded_at", "updated_at", ["team"], tie="seq")
    per_text = credited.groupBy("team").agg(F.sum(F.coalesce("goals", F.lit(0))).alias("goals"))
    teams = _teams(spark, root)
    ids = resolve_texts(per_text, teams, "team")
    totals = per_text.join(ids, per_text["team"] == ids["team"], "left").groupBy("team_id").agg(F.sum("goals").alias("goals"))
    zero = F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals")
    every = F.broadcast(teams).join(totals, "team_id", "left").select("team_id", "name", zero)
    return every.unionByName(totals.where("team_id IS NULL").select("team_id", F.lit(None).cast("string").alias("name"), zero))


TEAM_GOALS_BY_SCORER_SQL = _RESOLVED_SQL + """,
pl AS (SELECT DISTINCT ON (seq) player_id::VARCHAR AS k, seq, updated_at, team FROM players),
g AS (SELECT row_number() OVER () AS n, recorded_at, e.key AS k, coalesce(e.value, 0) AS goals
      FROM (SELECT recorded_at, unnest(map_entries(scorers)) AS e FROM r)),
c AS (SELECT g.n, any_value(g.goals) AS goals, max_by(pl.team, (pl.updated_at, pl.seq)) AS team
      FROM g LEFT JOIN pl ON pl.k = g.k AND pl.updated_at <= g.recorded_at
      WHERE g.k IN (SELECT k FROM pl) GROUP BY g.n),
i AS (SELECT t.team_id, c.goals FROM c LEFT JOIN t ON t.k = lower(trim(regexp_replace(nfc_normalize(c.team), '\\s+', ' ', 'g')))),
s AS (SELECT team_id, sum(goals) AS goals FROM i GROUP BY team_id)
SELECT t.team_id, t.name, coalesce(s.goals, 0)::BIGINT AS goals FROM t LEFT JOIN s USING (team_id)
UNION ALL SELECT NULL, NULL, goals::BIGINT FROM s WHERE team_id IS NULL
"""


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Played, resolved matches with both team names, newest round first."""
    teams = F.broadcast(_teams(spark, root))
    r = resolved_matches(spark, root).where(F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    return (r.join(teams.select(F.col("team_id").alias("home_id"), F.col("name").alias("home")), "home_id")
            .join(teams.select(F.col("team_id").alias("away_id"), F.col("name").alias("away")), "away_id")
            .select("match_id", "home", "away", "week")
            .orderBy(F.desc("week"), F.col("match_id").cast("string").desc()))


MATCH_HISTORY_SQL = _RESOLVED_SQL + """
SELECT match_id, home_name AS home, away_name AS away, week FROM r ORDER BY week DESC, match_id::VARCHAR DESC
"""


def player_current_team(spark: SparkSession, root: str) -> DataFrame:
    """Every player's current record and the team id their team text resolves to."""
    players = current_players(spark, root)
    ids = resolve_texts(players.select(F.col("team").alias("team_text")), _teams(spark, root))
    return (players.join(ids, players.team == ids.team_text, "left")
            .select("player_id", "name", "age", "team", "team_id", "position"))


PLAYER_CURRENT_TEAM_SQL = """
WITH t AS (SELECT team_id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS k FROM teams),
p AS (SELECT player_id,
        max_by(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
        max_by(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
        max_by(team, seq) FILTER (WHERE team IS NOT NULL) AS team,
        max_by(position, seq) FILTER (WHERE position IS NOT NULL) AS position
      FROM players GROUP BY player_id)
SELECT p.player_id, p.name, p.age, p.team, t.team_id, p.position FROM p
LEFT JOIN t ON t.k = lower(trim(regexp_replace(nfc_normalize(p.team), '\\s+', ' ', 'g')))
"""


def transfer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of team in the player log, by date."""
    p = once_per_key(read_table(spark, root, "players"), "seq", ["player_id", "updated_at", "team"])
    p = with_canonical(p, "team", "_key").withColumn("_t", F.struct(F.col("team").alias("text"),
                                                                    F.col("_key").alias("key")))
    prev = prefix_scan(p, "_t", "last", "seq", "_prev", by=["player_id"], inclusive=False)
    moved = prev.where(F.col("_prev").isNotNull() & (F.col("_prev.key") != F.col("_t.key")))
    return (moved.select("player_id", "seq", "updated_at", F.col("_prev.text").alias("from_team"),
                         F.col("team").alias("to_team"))
            .orderBy("updated_at", "seq"))


TRANSFER_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) player_id, seq, updated_at, team,
             lower(trim(regexp_replace(nfc_normalize(team), '\\s+', ' ', 'g'))) AS k FROM players),
l AS (SELECT *, lag(team) OVER w AS from_team, lag(k) OVER w AS from_k FROM p
      WINDOW w AS (PARTITION BY player_id ORDER BY seq))
SELECT player_id, seq, updated_at, from_team, team AS to_team FROM l
WHERE from_k IS NOT NULL AND from_k <> k ORDER BY updated_at, seq
"""


def fixture_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Unplayed fixtures with rounds left until each (negative when overdue)."""
    m = _matches(spark, root)
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    current = m.where(played).agg(F.max("week")).scalar()
    fixtures = m.where(F.col("home_goals").isNull() & F.col("away_goals").isNull())
    return (fixtures.select("match_id", "home_team", "away_team", "week",
                            (F.col("week") - current).cast("int").alias("weeks_left"))
            .orderBy("weeks_left", "match_id"))


FIXTURE_SCHEDULE_SQL = """
WITH m AS (SELECT DISTINCT ON (match_id) * FROM matches)
SELECT match_id, home_team, away_team, week,
  (week - (SELECT max(week) FROM m WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL))::INTEGER AS weeks_left
FROM m WHERE home_goals IS NULL AND away_goals IS NULL ORDER BY weeks_left, match_id
"""


def team_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every team text in matches and players, its team id (or null) and how
    many loaded rows mention it."""
    m = read_table(spark, root, "matches")
    p = read_table(spark, root, "players")
    mentions = (m.select(F.col("home_team").alias("team_text"))
                .unionByName(m.select(F.col("away_team").alias("team_text")))
                .unionByName(p.select(F.col("team").alias("team_text")))
                .where(F.col("team_text").isNotNull())
                .groupBy("team_text").agg(F.count(F.lit(1)).alias("mentions")))
    ids = resolve_texts(mentions, _teams(spark, root))
    return mentions.join(ids, "team_text", "left").select("team_text", "team_id", "mentions")


TEAM_NAME_RESOLUTION_SQL = """
WITH t AS (SELECT team_id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS k FROM teams),
x AS (SELECT home_team AS team_text FROM matches UNION ALL SELECT away_team FROM matches
      UNION ALL SELECT team FROM players),
c AS (SELECT team_text, count(*) AS mentions FROM x WHERE team_text IS NOT NULL GROUP BY 1)
SELECT c.team_text, t.team_id, c.mentions FROM c
LEFT JOIN t ON t.k = lower(trim(regexp_replace(nfc_normalize(c.team_text), '\\s+', ' ', 'g')))
"""
