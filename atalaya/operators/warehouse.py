"""Star-schema operators: catalog attribute rows, KPIs per dimension and the summary table.

KPI means are exact: a decimal sum divided by a count, rounded half up once.  Spark's
``avg`` on decimals rounds to six places before the final rounding, which can round twice.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_KEY = ("dimension", "categoria", "fecha_calculo")
SUMMARY_COLUMNS = ("dimension", "categoria", "total_juegos", "precio_promedio", "pct_pos_promedio",
                   "avg_playtime_promedio", "fecha_calculo")
MEASURES = ("total_juegos", "precio_promedio", "pct_pos_promedio", "avg_playtime_promedio")
# Column limits of the summary table: varchar(20), varchar(150), numeric(10,2), numeric(5,2).
DIMENSION_MAX_CHARS = 20
CATEGORY_MAX_CHARS = 150
CATALOG_COLUMNS = ("appid", "nombre_juego", "genero", "price", "metacritic_score", "pct_pos_total")


# ---------------------------------------------------------------- catalog

def catalog_star_view(dim_juego: DataFrame, fact: DataFrame, dim_genero: DataFrame) -> DataFrame:
    """Game, fact and genre joined into catalog attribute rows, one per joined fact row."""
    games = dim_juego.select("juego_key", "appid", F.col("name").alias("nombre_juego"))
    facts = fact.select("juego_key", "genero_key", "price", "metacritic_score", "pct_pos_total")
    genres = dim_genero.select("genero_key", F.col("nombre_genero").alias("genero"))
    return (games.join(facts, "juego_key").join(genres, "genero_key")
            .select("appid", "nombre_juego", "genero", F.col("price").cast("double").alias("price"),
                    "metacritic_score", "pct_pos_total"))


def catalog_one_row_per_game(star: DataFrame) -> DataFrame:
    """One deterministic row per appid: the greatest by (price, metacritic_score,
    pct_pos_total, genero, nombre_juego), nulls lowest, text by code point.

    A ``max`` over a struct is a hash aggregate with partial aggregation, so a game with
    many fact rows never concentrates in one task.
    """
    best = F.max(F.struct("price", "metacritic_score", "pct_pos_total", "genero", "nombre_juego"))
    return (star.groupBy("appid").agg(best.alias("b"))
            .select("appid", "b.nombre_juego", "b.genero", "b.price", "b.metacritic_score",
                    "b.pct_pos_total"))


# ---------------------------------------------------------------- KPIs

def _exact_mean(total: str, count: str, scale: int) -> Column:
    """``total / count`` rounded half up once, in whole numbers: a decimal quotient is already rounded."""
    units = f"abs(cast({total} * {10 ** scale} as decimal(36,0)))"
    rounded = F.expr(f"case when {count} > 0 then sign({total}) * ((2 * {units} + {count}) div (2 * {count})) end")
    return (rounded.cast("decimal(25,0)") / F.lit(10 ** scale).cast("decimal(5,0)")).cast(f"decimal(30,{scale})")


def _measure_sums(count: Column, merged: bool) -> list[Column]:
    """Sums and counts of the measures; ``merged`` adds up sums that were made before."""
    sources = {"price": F.col("price"), "pct": F.col("pct_pos_total").cast("decimal(20,0)"),
               "play": F.col("average_playtime_forever").cast("decimal(20,0)")}
    out = [count.alias("total_juegos")]
    for name, value in sources.items():
        out += [F.sum(f"s_{name}" if merged else value).alias(f"s_{name}"),
                (F.sum(f"n_{name}") if merged else F.count(value)).alias(f"n_{name}")]
    return out


def kpis_by_dimensions(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str, str]], narrow: bool = True) -> DataFrame:
    """Count of fact rows and exact means of price, positive share and playtime per dimension and category.

    ``dimensions`` maps a label to its table, the key that the facts share with it, and the column with
    the category.  The facts are scanned once: grouping sets add them up per key of each dimension, and
    only those sums are joined to the dimension tables.  A key that is null or unmatched drops a row
    from its own dimension, not from the others.  With ``narrow=False`` the means keep wide decimals so
    a batch can be validated before it is narrowed to the summary table's types.
    """
    keys = [key for _, key, _ in dimensions.values()]
    per_key = fact.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.grouping_id().alias("without"), *_measure_sums(F.count(F.lit(1)), merged=False))
    # grouping_id has a bit for each key that a set leaves out, the last key's being the lowest.
    everything = 2 ** len(keys) - 1
    label = F.coalesce(*(F.when(F.col("without") == everything - 2 ** (len(keys) - 1 - i), F.lit(name)) for i, name in enumerate(dimensions)))
    sums = per_key.select(label.alias("dimension"), F.coalesce(*(F.col(k).cast("long") for k in keys)).alias("key"),
                          *(c for c in per_key.columns if c not in (*keys, "without")))
    members = [dim.select(F.lit(name).alias("dimension"), F.col(key).cast("long").alias("key"), F.col(category).cast("string").alias("categoria"))
               for name, (dim, key, category) in dimensions.items()]
    joined = sums.join(reduce(DataFrame.unionByName, members), ["dimension", "key"])
    totals = joined.groupBy("dimension", "categoria").agg(*_measure_sums(F.sum("total_juegos"), merged=True))
    types = ("decimal(10,2)", "decimal(5,2)", "int") if narrow else ("decimal(38,2)", "decimal(38,2)", "bigint")
    return totals.select(
        "dimension", "categoria", F.col("total_juegos").cast("bigint").alias("total_juegos"),
        _exact_mean("s_price", "n_price", 2).cast(types[0]).alias("precio_promedio"),
        _exact_mean("s_pct", "n_pct", 2).cast(types[1]).alias("pct_pos_promedio"),
        _exact_mean("s_play", "n_play", 0).cast(types[2]).alias("avg_playtime_promedio"))


def narrow_summary(batch: DataFrame) -> DataFrame:
    """Cast a validated batch to the summary table's column types."""
    return batch.select("dimension", "categoria", F.col("total_juegos").cast("int").alias("total_juegos"),
                        F.col("precio_promedio").cast("decimal(10,2)").alias("precio_promedio"),
                        F.col("pct_pos_promedio").cast("decimal(5,2)").alias("pct_pos_promedio"),
                        F.col("avg_playtime_promedio").cast("int").alias("avg_playtime_promedio"),
                        "fecha_calculo")


def kpi_by_genre(fact: DataFrame, dim_genero: DataFrame, narrow: bool = True) -> DataFrame:
    """KPIs per genre name; keys sharing a name merge, case and blanks matter."""
    return kpis_by_dimensions(fact, {"genero": (dim_genero, "genero_key", "nombre_genero")}, narrow).drop("dimension")


def kpi_by_decade(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """KPIs per release decade; the unknown date forms one group with a null category."""
    return kpis_by_dimensions(fact, {"decada": (dim_fecha, "fecha_key", "decada")}).drop("dimension")


def as_summary_batch(kpis: DataFrame, run_date: date) -> DataFrame:
    """KPI rows dated by the run, in summary-table shape."""
    return kpis.select("dimension", "categoria", F.col("total_juegos").cast("int").alias("total_juegos"),
                       "precio_promedio", "pct_pos_promedio", "avg_playtime_promedio",
                       F.lit(run_date).alias("fecha_calculo"))


def stack_kpi_dimensions(fact: DataFrame, dim_genero: DataFrame, dim_fecha: DataFrame, run_date: date,
                         narrow: bool = True) -> DataFrame:
    """Genre and decade KPIs from one scan of the facts, in one long batch told apart by ``dimension``."""
    dimensions = {"genero": (dim_genero, "genero_key", "nombre_genero"), "decada": (dim_fecha, "fecha_key", "decada")}
    return as_summary_batch(kpis_by_dimensions(fact, dimensions, narrow), run_date)


# ---------------------------------------------------------------- summary table rules

def validate_summary_rows(batch: DataFrame) -> DataFrame:
    """One row per (batch row, broken rule) of the summary table's constraints.

    Decimal overflow is detected before the cast narrows the value, by checking the
    integer digits the column allows.
    """
    dup = (batch.groupBy(*SUMMARY_KEY).count().where(F.col("count") > 1)
           .select("dimension", "categoria", F.lit("duplicate_key").alias("rule")))
    price_ok = F.col("precio_promedio").isNull() | (F.abs(F.col("precio_promedio")) < F.lit(10 ** 8))
    pct_ok = F.col("pct_pos_promedio").isNull() | (F.abs(F.col("pct_pos_promedio")) < F.lit(10 ** 3))
    checks = [
        ("dimension_null", F.col("dimension").isNull()),
        ("dimension_length", F.char_length("dimension") > DIMENSION_MAX_CHARS),
        ("categoria_null", F.col("categoria").isNull()),
        ("categoria_length", F.char_length("categoria") > CATEGORY_MAX_CHARS),
        ("total_null", F.col("total_juegos").isNull()),
        ("precision", ~(price_ok & pct_ok)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    per_row = (batch.select("dimension", "categoria", F.explode(broken).alias("rule")))
    return per_row.unionByName(dup)


def upsert_summary(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The summary after an upsert: batch rows replace stored rows with the same key,
    stored rows whose key is absent from the batch stay.  Applying it twice changes nothing."""
    kept = stored.join(batch.select(*SUMMARY_KEY), list(SUMMARY_KEY), "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(batch.select(*SUMMARY_COLUMNS))


def summary_rows_by_dimension(summary: DataFrame, run_date: date) -> DataFrame:
    """Rows of one run date per dimension."""
    return (summary.where(F.col("fecha_calculo") == F.lit(run_date))
            .groupBy("dimension").agg(F.count(F.lit(1)).alias("rows")))


def kpi_day_over_day(summary: DataFrame) -> DataFrame:
    """Each summary row beside its category's previous run, with the change of each measure."""
    w = Window.partitionBy("dimension", "categoria").orderBy("fecha_calculo")
    with_prev = summary.select(
        *SUMMARY_COLUMNS,
        F.lag("fecha_calculo").over(w).alias("prev_fecha"),
        F.lag("total_juegos").over(w).alias("prev_total"),
        F.lag("precio_promedio").over(w).alias("prev_precio"),
        F.lag("pct_pos_promedio").over(w).alias("prev_pct"))
    return (with_prev.where(F.col("prev_fecha").isNotNull())
            .select("dimension", "categoria", "fecha_calculo", "prev_fecha",
                    (F.col("total_juegos") - F.col("prev_total")).cast("int").alias("total_juegos_delta"),
                    (F.col("precio_promedio") - F.col("prev_precio")).cast("decimal(11,2)").alias("precio_promedio_delta"),
                    (F.col("pct_pos_promedio") - F.col("prev_pct")).cast("decimal(6,2)").alias("pct_pos_promedio_delta")))
