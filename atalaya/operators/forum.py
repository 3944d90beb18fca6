"""What the forum says about each game: games with the same users, and words that stand out.

Rankings of words compare shares as exact fractions: a quotient with 25 decimal places tells any two apart whose
denominators have at most twelve digits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.operators import feeds

# Runs of letters and combining marks.
WORD = r"[\p{L}\p{M}]+"

# Parts into which games are dealt by their number; a prime, since many numbers are multiples of ten.
SHARES = 61
RELATED = {"appid": pa.int64(), "rank": pa.int32(), "related_appid": pa.int64(), "shared_users": pa.int64(), "similarity": pa.float64()}


def _fraction(part: str, whole: str) -> Column:
    return F.col(part).cast("decimal(12,0)") / F.col(whole).cast("decimal(24,0)")


def _closest(table: pa.Table, k: int, m: int) -> pa.Table:
    """The ``k`` closest games of each game in a share, from the whole lists of games of all its users."""
    share = table["share"][0].as_py()
    lengths = np.concatenate([pc.list_value_length(chunk).to_numpy() for chunk in table["games"].chunks])
    listed, users = (np.concatenate([chunk.flatten().to_numpy() for chunk in table[name].chunks]) for name in ("games", "users"))
    games, code = np.unique(listed, return_inverse=True)
    size = np.zeros(len(games), np.int64)
    size[code] = users
    ends = np.cumsum(lengths)
    starts = ends - lengths
    user = np.repeat(np.arange(len(lengths)), lengths)
    mine = np.flatnonzero(listed % SHARES == share)
    mine = mine[np.argsort(code[mine], kind="stable")]
    own, first = np.unique(code[mine], return_index=True)
    shared = np.zeros(len(games), np.int64)
    found = []
    for game, members in zip(own, np.split(user[mine], first[1:])):
        if len(members) < m:
            continue
        near = np.concatenate([code[starts[u]:ends[u]] for u in members])
        np.add.at(shared, near, 1)
        often = np.flatnonzero(shared >= m) if len(near) > len(games) else np.unique(near[shared[near] >= m])
        often = often[often != game]
        common = shared[often]
        shared[near] = 0
        either = size[game] + size[often] - common
        # Extended precision tells any two shares apart whose denominators have at most 31 bits.
        best = np.lexsort((games[often], -(common.astype(np.longdouble) / either)))[:k]
        found.append((np.full(len(best), games[game]), np.arange(1, len(best) + 1), games[often[best]], common[best],
                      common[best] / either[best]))
    columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * len(RELATED)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, RELATED.values())], list(RELATED))


def related_games(forum: DataFrame, k: int = 10, m: int = 2) -> DataFrame:
    """The ``k`` games whose forum users overlap most with each game's own.

    Only games with at least ``m`` users in common are related.  How often a user appears does not matter, so
    the feed shrinks to one row per user and game before users are matched; users of a single game drop out.
    Games are dealt into shares, and each share gets the whole lists of games of its users, so that pairs of games
    are counted where they arise and never stored.
    """
    members = forum.where("appid is not null").select("usuario_id", "appid").distinct()
    sizes = members.groupBy("appid").agg(F.count(F.lit(1)).alias("users"))
    lists = (members.where("usuario_id is not null").join(sizes, "appid").groupBy("usuario_id")
             .agg(F.collect_list(F.struct("appid", "users")).alias("of_user")).where(F.size("of_user") > 1)
             .select(F.col("of_user.appid").alias("games"), F.col("of_user.users").alias("users")))
    shares = F.array_distinct(F.transform("games", lambda game: F.pmod(game, F.lit(SHARES))))
    dealt = lists.select(F.explode(shares).alias("share"), "games", "users").repartition(SHARES, "share")
    return dealt.groupBy("share").applyInArrow(lambda table: _closest(table, k, m),
                                               "appid bigint, rank int, related_appid bigint, shared_users bigint, similarity double")


def forum_standout_words(forum: DataFrame, k: int = 10, m: int = 3) -> DataFrame:
    """The ``k`` words that are most over-represented in each game's comments.

    ``lift`` is the share of the game's comments that have the word, over that share in all comments.  Words in
    fewer than ``m`` of the game's comments, or with a lift of at most 1, do not count.  Within a game the lift
    orders words as their comments here over their comments everywhere do.
    """
    documents = feeds.distinct_documents(forum.select("_id", "appid", "comentario"))
    comments = documents.where("appid is not null and comentario is not null")
    per_game = comments.groupBy("appid").agg(F.count(F.lit(1)).alias("of_game"))
    total = per_game.agg(F.sum("of_game").alias("of_all"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("comentario"), F.lit(WORD), F.lit(0)))
    counts = comments.select("appid", F.explode(words).alias("word")).groupBy("appid", "word").agg(F.count(F.lit(1)).alias("comments"))
    everywhere = counts.groupBy("word").agg(F.sum("comments").alias("anywhere"))
    rated = counts.where(F.col("comments") >= m).join(everywhere, "word").join(per_game, "appid").join(F.broadcast(total))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    here, expected = product("comments", "of_all"), product("of_game", "anywhere")
    order = Window.partitionBy("appid").orderBy(_fraction("comments", "anywhere").desc(), F.desc("comments"), "word")
    return (rated.where(here > expected).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("appid", "rank", "word", "comments", (here.cast("double") / expected.cast("double")).alias("lift")))
