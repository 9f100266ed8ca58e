"""Unusual bursts of crimes by location: a scan statistic with simulated significance.

A period's score says how much better its crimes are explained by a rate of its own than by the location's
share of all crimes in those days.  The best score of many periods is high by chance alone, so it is compared with
the best scores of simulated locations that have as many crimes, spread over the days as all crimes are.
Locations with equally many crimes share their simulations.  Above some fifty crimes one more changes little, so
only numbers in steps of a tenth are simulated and the scores of those between follow from their neighbours.
The work of simulating therefore stays the same however many locations there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root

LONGEST = 28
BLOCKS, BLOCK = 10, 500
#: Every tenth simulated score is kept: 500 of them tell a probability to 0.002.
KEPT = 10
#: Numbers of crimes that are simulated: all small ones, then each a tenth more than the last.
SIMULATED = [*range(1, 50), 50]
while SIMULATED[-1] < 10**12:
    SIMULATED.append(SIMULATED[-1] * 11 // 10)


def _score(c: Column, e: Column, total: Column) -> Column:
    rest = F.when(c < total, (total - c) * F.log((total - c) / (total - e))).otherwise(0.0)
    return F.when(c > e, c * F.log(c / e) + rest).otherwise(0.0)


def best_scores(total: int, days: np.ndarray, crimes: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """The best score of each of ``n`` simulated locations with ``total`` crimes.

    ``days`` are the numbers of the days with any crime, in order, and ``crimes`` their crimes.
    """
    share = crimes / crimes.sum()
    before = np.concatenate([[0.0], np.cumsum(share)])
    if total <= len(days) // 4:  # one column per crime
        at = np.sort(np.searchsorted(before[1:-1], rng.random((n, total)), side="right"), axis=1)
        upto = np.arange(1.0, total + 1)[None, :]
    else:  # one column per day
        at = np.arange(len(days))[None, :]
        upto = np.cumsum(rng.multinomial(total, share, size=n), axis=1, dtype=float)
    since = np.concatenate([np.zeros((len(upto), 1)), upto[:, :-1]], axis=1)
    best = np.zeros(n)
    for lag in range(at.shape[1]):
        first, last = at[:, : at.shape[1] - lag], at[:, lag:]
        near = days[last] - days[first] < LONGEST
        if not near.any():
            break
        e = total * (before[last + 1] - before[first])
        more = upto[:, lag:] - since[:, : at.shape[1] - lag] - e
        # A score is at most the chi-square of the period, so logarithms are taken only where that exceeds the best.
        bound = np.where(near, total / np.maximum(e * (total - e), 1e-300), 0.0)
        row, column = np.nonzero((more > 0) & (more * more * bound > best[:, None]))
        e = np.broadcast_to(e, (n, e.shape[1]))[row, column]
        c = np.broadcast_to(more, (n, more.shape[1]))[row, column] + e
        rest = np.maximum(total - c, 0)
        score = c * np.log(c / e) + np.where(rest > 0.5, rest * np.log(np.maximum(rest, 1) / np.maximum(total - e, 1e-300)), 0)
        np.maximum.at(best, row, score)
    return best


def simulated_neighbours(totals: DataFrame) -> DataFrame:
    """Each ``total`` with the nearest simulated numbers of crimes, ``low`` and ``high``, and how far it lies between them."""
    steps = F.array(*map(F.lit, SIMULATED))
    near = totals.select(
        "total", F.array_max(F.filter(steps, lambda n: n <= F.col("total"))).cast("long").alias("low"),
        F.array_min(F.filter(steps, lambda n: n >= F.col("total"))).cast("long").alias("high"))
    return near.withColumn("way", F.when(F.col("low") < F.col("high"), F.log(F.col("total") / F.col("low")) / F.log(F.col("high") / F.col("low"))).otherwise(0.0))


def simulated_chance(totals: DataFrame, days: np.ndarray, crimes: np.ndarray) -> DataFrame:
    """Sorted ``chance`` scores for each number of crimes in ``totals`` (column ``total``)."""
    near = simulated_neighbours(totals).checkpoint()
    scores = _simulated(near.select(F.explode(F.array("low", "high")).alias("total")).distinct(), days, crimes).checkpoint()
    both = near.join(scores.toDF("low", "below"), "low").join(scores.toDF("high", "above"), "high")
    return both.select("total", F.zip_with("below", "above", lambda a, b: a + F.col("way") * (b - a)).alias("chance"))


def _simulated(totals: DataFrame, days: np.ndarray, crimes: np.ndarray) -> DataFrame:
    """Sorted ``chance`` scores of as many simulated locations for each ``total``."""

    @F.pandas_udf("array<double>")
    def simulate(total: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series([best_scores(int(t), days, crimes, BLOCK, np.random.default_rng([int(t), int(b)])) for t, b in zip(total, block)])

    blocks = totals.select("total", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))).alias("block"))
    # The rows are few but take long, so they are dealt to a stated number of tasks, which Spark does not join again.
    tasks = 4 * totals.sparkSession.sparkContext.defaultParallelism
    scores = blocks.repartition(tasks, "total", "block").select("total", simulate("total", "block").alias("scores"))
    every = F.sort_array(F.flatten(F.collect_list("scores")))
    return scores.groupBy("total").agg(F.filter(every, lambda _, i: i % KEPT == KEPT // 2).alias("chance"))


def crime_bursts(src_crime_register: DataFrame) -> DataFrame:
    """Each location's most unusual period of up to 28 days, and how likely chance alone has one as unusual.

    Repeated rows of a crime count once for each location and day; rows with a NULL in these are left out.
    Of equal scores the earliest period counts, then the shortest.
    """
    work_root(src_crime_register.sparkSession)
    crimes = src_crime_register.select("crime_id", "location_id", F.to_date("reported_date").alias("day")).dropna().distinct()
    local = crimes.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # One row per calendar day, however many crimes there are.
    by_day = local.groupBy("day").agg(F.sum("n").alias("n"))
    calendar = by_day.select(F.unix_date("day").alias("day"), "n").orderBy("day").toPandas()
    everything = int(calendar["n"].sum())

    upto = F.sum("n").over(Window.orderBy("day")).alias("all_upto")
    days = by_day.select("day", F.col("n").alias("all_n"), upto)
    own = Window.partitionBy("location_id").orderBy("day")
    placed = local.join(F.broadcast(days), "day").select(
        "location_id", "day", "n", "all_n", "all_upto", F.sum("n").over(own).alias("upto"), F.unix_date("day").alias("number"),
        F.sum("n").over(Window.partitionBy("location_id")).alias("total"))
    ends = F.collect_list(F.struct("day", "upto", "all_upto")).over(Window.partitionBy("location_id").orderBy("number").rangeBetween(0, LONGEST - 1))
    periods = placed.withColumn("end", ends).withColumn("end", F.explode("end"))
    c = F.col("end.upto") - F.col("upto") + F.col("n")
    e = F.col("total") * (F.col("end.all_upto") - F.col("all_upto") + F.col("all_n")) / F.lit(float(max(everything, 1)))
    scored = periods.select("location_id", "total", "day", F.col("end.day").alias("last"), c.alias("crimes"), e.alias("expected"))
    scored = scored.withColumn("score", _score(F.col("crimes"), F.col("expected"), F.col("total")))
    first = F.min(F.struct((-F.col("score")).alias("less"), "day", "last", "crimes", "expected")).alias("best")
    found = scored.where("score > 0").groupBy("location_id", "total").agg(first).checkpoint()

    chance = simulated_chance(found.select("total").distinct(), calendar["day"].to_numpy(np.int64), calendar["n"].to_numpy(np.int64))
    # Equal scores may differ in their last digits.
    least = -F.col("best.less") * (1 - 1e-9) - 1e-9
    return found.join(chance.checkpoint(), "total").select(
        "location_id", F.col("best.day").alias("first_day"), F.col("best.last").alias("last_day"), "best.crimes", "best.expected",
        (F.size(F.filter("chance", lambda x: x >= least)) / F.size("chance")).alias("p_value"))
