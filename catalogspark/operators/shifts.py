"""The days on which a product's rating level shifts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUAL = 1e-6


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where each period starts when days are cut into the cheapest consecutive periods.

    A period costs its ratings' squared distances to their mean, plus ``penalty``.
    The best cut of the first days is known when a longer one is sought, so every
    last period is tried once for each end.  Of equal costs fewer periods win, then the earliest start.
    """
    n, total, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (n, total, squares))
    cost, periods, start = np.zeros(len(n)), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    for end in range(1, len(n)):
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        each = cost[:end] + spread
        tied = np.flatnonzero(each < each.min() + EQUAL)
        start[end] = tied[np.argmin(periods[tied])]
        cost[end], periods[end] = each[start[end]] + penalty, periods[start[end]] + 1
    cuts, end = [], len(n) - 1
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _cut(penalty: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for asin, days in zip(frame["product_asin"], frame["days"]):
                date, n, total, squares = zip(*(tuple(d.values()) for d in days))
                n, total, squares = (np.array(c, np.float64) for c in (n, total, squares))
                cuts = best_periods(n, total, squares, penalty)
                for first, after in zip(cuts, [*cuts[1:], len(n)]):
                    count = n[first:after].sum()
                    out.append((asin, date[first], date[after - 1], int(count), total[first:after].sum() / count))
            yield pd.DataFrame(out, columns=["product_asin", "first_date", "last_date", "ratings", "avg_rating"])
    return run


def product_rating_shifts(reviews: DataFrame, penalty: float = 15.0) -> DataFrame:
    """Each product's periods of a steady rating level: one row per period, one period if the level never shifts.

    A new period must lower the squared distances to the mean by more than ``penalty``.
    A product's reviews are summed per day before they meet, so a task holds a few
    thousand days of a product at most.  Reviews without a rating do not count.
    """
    rating = F.col("rating").cast("long")
    days = reviews.filter(rating.isNotNull()).groupBy("product_asin", "date").agg(
        F.count("*").alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"))
    series = days.groupBy("product_asin").agg(F.sort_array(F.collect_list(F.struct("date", "n", "total", "squares"))).alias("days"))
    return series.mapInPandas(_cut(penalty), "product_asin string, first_date date, last_date date, ratings long, avg_rating double")
