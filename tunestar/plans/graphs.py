"""Co-listening structure: artist transition PageRank and songs played together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.graph import pagerank
from tunestar.operators.pairs import pairs_within_groups
from tunestar.operators.sequences import with_neighbour
from tunestar.session import checkpoint_root


def artist_transitions(fact: DataFrame) -> DataFrame:
    """(src, dst, weight): consecutive plays of two different artists within a session.

    Plays are ordered by start_time then artist_id within each session.
    """
    checkpoint_root(fact.sparkSession)
    # Read twice by the chunked window (rows and chunk summaries): checkpointed once.
    f = fact.where(F.col("artist_id").isNotNull()).select(
        "session_id", "artist_id", "start_time", F.unix_millis("start_time").alias("_t")
    ).checkpoint()
    f = with_neighbour(f, ["session_id"], ["_t", "artist_id"], ["artist_id"], "_t", "next")
    moves = f.where(F.col("next_artist_id").isNotNull() & (F.col("next_artist_id") != F.col("artist_id")))
    return moves.groupBy(F.col("artist_id").alias("src"), F.col("next_artist_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def artist_co_listen_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    nodes = fact.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id")).distinct()
    ranks = pagerank(nodes, artist_transitions(fact), damping)
    return ranks.select(F.col("id").alias("artist_id"), "score")


def song_co_plays(fact: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Pairs of catalog songs (song_a < song_b) played together in at least ``min_sessions`` sessions.

    A song in fewer sessions cannot be in a frequent pair, so such songs are
    dropped before pairs are formed.
    """
    plays = fact.where(F.col("song_id").isNotNull()).select("session_id", "song_id").distinct()
    frequent = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
    kept = plays.join(frequent.select("song_id"), "song_id")
    pairs = pairs_within_groups(kept, "session_id", "song_id")
    return pairs.groupBy(F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b")).agg(
        F.count(F.lit(1)).alias("sessions")
    ).where(F.col("sessions") >= min_sessions)


SONG_CO_PLAYS_SQL = """
WITH plays AS (
    SELECT DISTINCT p.sessionId AS session_id, c.song_id
    FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
    WHERE p.page = 'NextSong' AND p.userId IS NOT NULL
)
SELECT a.song_id AS song_a, b.song_id AS song_b, COUNT(*) AS sessions
FROM plays a JOIN plays b ON a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
