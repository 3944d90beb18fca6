"""Build the catalog star schema from a flat game catalog.

Input: one row per game with its attributes, its genres, its release date, and optionally
developers and publishers and a JSON metadata document whose fields fill gaps.  Lists of names
are arrays or comma-separated text.  Output: the fact table (one row per game and genre, with
the keys of the game's developers and publishers) and the game, genre, date, developer and
publisher dimensions.

Surrogate keys are 64-bit hashes of each dimension's natural key, so every executor
assigns the same key to the same value without a global numbering pass; dimensions are
``distinct`` aggregations with map-side combine.  The date dimension carries the decade
of the release year, and key 0 stands for an unknown date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FACT_MEASURES = ("price", "pct_pos_total", "num_reviews_total", "metacritic_score", "average_playtime_forever",
                 "median_playtime_forever", "peak_ccu", "required_age", "dlc_count", "achievements", "discount",
                 "estimated_owners")


@dataclass
class StarSchema:
    fact: DataFrame
    dim_juego: DataFrame
    dim_genero: DataFrame
    dim_fecha: DataFrame
    dim_desarrollador: DataFrame
    dim_publisher: DataFrame


def _key(*cols: Column) -> Column:
    """Positive 63-bit surrogate key of a natural key."""
    return F.abs(F.xxhash64(*cols)) % F.lit(9_000_000_000_000_000_000)


def _names(games: DataFrame, column: str) -> Column:
    """Distinct non-empty names of a list column, kept exactly as written."""
    names = F.col(column)
    if isinstance(games.schema[column].dataType, StringType):
        names = F.split(names, ",")
    named = F.filter(names, lambda s: s.isNotNull() & (s != F.lit("")))
    return F.array_distinct(F.coalesce(named, F.array().cast("array<string>")))


def real_date(text: Column | str) -> Column:
    """The date of text that is a real calendar date written yyyy-MM-dd; null for all other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def dimension_members(flat: DataFrame) -> DataFrame:
    """Every member of the five dimensions with its number of games, from one scan of a flat catalog.

    ``flat`` holds one row per game, with its release date as text.  Games without a real release
    date share the unknown date, whose member is null.
    """
    def member(dimension: str, text: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), text.alias("member"))

    def members(dimension: str, column: str) -> Column:
        return F.transform(_names(flat, column), lambda name: member(dimension, name))

    lists = [members("genero", "genres"), members("desarrollador", "developers"), members("publisher", "publishers")]
    single = F.array(member("juego", F.col("appid").cast("string")),
                     member("fecha", F.when(real_date("release_date").isNotNull(), F.col("release_date"))))
    return (flat.select(F.inline(F.concat(single, *lists)))
            .groupBy("dimension", "member").agg(F.count(F.lit(1)).alias("games")))


def star_schema_integrity(fact: DataFrame, dim_juego: DataFrame, dim_genero: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Per dimension: fact rows without a key or without a member, the games that a join with it loses
    altogether, and its members that no fact row uses."""
    keys = {"juego": (dim_juego, "juego_key"), "genero": (dim_genero, "genero_key"), "fecha": (dim_fecha, "fecha_key")}
    reports = []
    for name, (dimension, key) in keys.items():
        used = (fact.select(F.col("juego_key").alias("game"), F.col(key).alias("key"))
                .groupBy("game", "key").agg(F.count(F.lit(1)).alias("n")))
        members = dimension.select(F.col(key).alias("key"))
        found = F.coalesce("found", F.lit(False))
        games = (used.join(members.distinct().withColumn("found", F.lit(True)), "key", "left")
                 .groupBy("game").agg(F.sum("n").alias("n"),
                                      F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
                                      F.sum(F.when(F.col("key").isNotNull() & ~found, F.col("n"))).alias("orphan_rows"),
                                      F.max(found).alias("kept")))
        links = games.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(a) for c, a in (
                              ("n", "fact_rows"), ("null_keys", "null_keys"), ("orphan_rows", "orphan_rows"))],
                          F.count_if(F.col("game").isNotNull() & ~F.col("kept")).alias("lost_games"))
        unused = members.join(used.select("key"), "key", "left_anti").agg(F.count(F.lit(1)).alias("unused_members"))
        # Both sides are single rows.
        reports.append(links.crossJoin(unused).select(F.lit(name).alias("dimension"), "*"))
    return (reports[0].unionByName(reports[1]).unionByName(reports[2])
            .withColumn("ok", (F.col("null_keys") == 0) & (F.col("orphan_rows") == 0)))


def merge_game_dimension(dim_juego: DataFrame, delivery: DataFrame, fact: DataFrame) -> DataFrame:
    """The game dimension after a catalog delivery, one row per game of either side.

    A known game keeps the least of its keys.  New games get keys above all that the dimension and the
    fact table use, spaced as their store ids are: each key follows from the data alone, so a task that
    runs again gives the same one, and no global numbering is needed.  The delivery's name wins
    unless it is null.
    """
    per_key = fact.groupBy("juego_key").agg(F.count(F.lit(1)).alias("n"))
    known = (dim_juego.join(per_key, "juego_key", "left").groupBy("appid")
             .agg(F.min("juego_key").alias("kept_key"), F.min_by("name", "juego_key").alias("kept_name"),
                  F.count(F.lit(1)).alias("old_keys"), F.sum("n").alias("fact_rows")))
    delivered = delivery.select("appid", F.col("name").alias("new_name"), F.lit(True).alias("in_delivery"))
    greatest = dim_juego.select("juego_key").unionByName(fact.select("juego_key")).agg(F.max("juego_key")).first()[0] or 0
    least_appid = delivery.agg(F.min("appid")).first()[0] or 0
    new_key = F.col("appid") - F.lit(least_appid) + F.lit(greatest + 1)
    return known.join(delivered, "appid", "full").select(
        "appid", F.coalesce("kept_key", new_key).alias("juego_key"), F.coalesce("new_name", "kept_name").alias("name"),
        F.coalesce("old_keys", F.lit(0)).cast("bigint").alias("old_keys"),
        F.coalesce("in_delivery", F.lit(False)).alias("in_delivery"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"))


def with_kept_keys(fact: DataFrame, dim_juego: DataFrame, merged: DataFrame) -> DataFrame:
    """The fact table with each folded game key replaced by the one that its game kept."""
    folded = (dim_juego.select("appid", "juego_key").join(merged.select("appid", F.col("juego_key").alias("kept_key")), "appid")
              .where("juego_key != kept_key").select("juego_key", "kept_key"))
    return (fact.join(folded, "juego_key", "left")
            .withColumn("juego_key", F.coalesce("kept_key", "juego_key")).select(*fact.columns))


def build_star_schema(flat: DataFrame, metadata: DataFrame | None = None) -> StarSchema:
    """Fact and dimensions from a flat catalog (see the module docstring for its columns)."""
    games = flat
    if metadata is not None:
        meta = metadata.select("appid", F.col("metadata"))
        games = games.join(meta, "appid", "left")
        for c in FACT_MEASURES:
            if c in flat.columns:
                games = games.withColumn(c, F.coalesce(F.col(c), F.get_json_object("metadata", f"$.{c}")
                                                       .cast(flat.schema[c].dataType)))
        games = games.drop("metadata")
    for optional in ("developers", "publishers"):
        if optional not in games.columns:
            games = games.withColumn(optional, F.lit(None).cast("string"))

    games = games.withColumn("juego_key", _key(F.col("appid"), F.col("name")))
    games = games.withColumn("fecha_key", F.when(F.col("release_date").isNull(), F.lit(0))
                             .otherwise(F.date_format("release_date", "yyyyMMdd").cast("int")))

    dim_juego = games.select("juego_key", "appid", "name").distinct()
    dates = games.where(F.col("release_date").isNotNull()).select("fecha_key", F.col("release_date").alias("fecha")).distinct()
    dim_fecha = dates.select(
        "fecha_key", "fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
        F.concat((F.year("fecha") - F.pmod(F.year("fecha"), F.lit(10))).cast("string"), F.lit("s")).alias("decada"))
    dim_fecha = dim_fecha.unionByName(dim_fecha.sparkSession.createDataFrame(
        [(0, None, None, None, None)], "fecha_key int, fecha date, anio int, mes int, decada string"))

    def keys(column: str) -> Column:
        return F.transform(_names(games, column), lambda name: _key(name))

    genre_rows = games.select("juego_key", "fecha_key", keys("developers").alias("desarrollador_keys"),
                              keys("publishers").alias("publisher_keys"), *[c for c in FACT_MEASURES if c in games.columns],
                              F.explode_outer(_names(games, "genres")).alias("nombre_genero"))
    genre_rows = genre_rows.withColumn("genero_key", F.when(F.col("nombre_genero").isNotNull(),
                                                            _key(F.col("nombre_genero"))))
    dim_genero = genre_rows.where(F.col("genero_key").isNotNull()).select("genero_key", "nombre_genero").distinct()
    fact = genre_rows.drop("nombre_genero")

    def people(column: str, key: str, name: str) -> DataFrame:
        return (games.select(F.explode(_names(games, column)).alias(name)).distinct()
                .select(_key(F.col(name)).alias(key), name))

    return StarSchema(fact, dim_juego, dim_genero, dim_fecha,
                      people("developers", "desarrollador_key", "nombre_desarrollador"),
                      people("publishers", "publisher_key", "nombre_publisher"))
