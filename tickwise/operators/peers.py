"""Companies whose daily returns move alike.

Every company is compared with every other, which is the point of the report, but no
pair meets as rows. A company's returns are one row, bounded by the trading calendar.
Companies are dealt into blocks, and each pair of blocks is one task that compares them
by matrix products, a few hundred companies at a time, and keeps only the best peers of
each company. A company is sent to as many tasks as there are blocks, so their number
stops growing at ``BLOCKS`` and the blocks grow instead, until one has ``LARGEST`` companies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import by_date

#: Companies compared at a time, and in a block at least, about.
BLOCK = 256
#: Blocks at most, as long as a block has no more than ``LARGEST`` companies.
BLOCKS, LARGEST = 24, 4096


def number_of_blocks(companies: int) -> int:
    return max(1, min(-(-companies // BLOCK), BLOCKS), -(-companies // LARGEST))


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns (day, company), less each company's mean and 0 where there is none, and which of them exist."""
    returns, exist = np.zeros((len(days), len(rows))), np.zeros((len(days), len(rows)))
    for k, (own, r) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
        at = np.searchsorted(days, own)
        returns[at, k] = r - np.mean(r)
        exist[at, k] = 1
    return returns, exist


def correlations(left: pd.DataFrame, right: pd.DataFrame, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each left company with each right one over their common days, and the number of these.

    NaN where there are fewer than ``least_days``, or where the returns of one company are all equal.
    """
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _matrix(left, days), _matrix(right, days)
    n, sum_x, sum_y = in_x.T @ in_y, x.T @ in_y, in_x.T @ y
    square_x, square_y = n * ((x * x).T @ in_y), n * (in_x.T @ (y * y))
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x.T @ y) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[n < least_days] = np.nan
    # Differences of sums say little about returns that hardly vary, so these are looked at one by one.
    flat = (spread_x <= 1e-7 * square_x) | (spread_y <= 1e-7 * square_y)
    for i, j in np.argwhere(flat & (n >= least_days)):
        both = (in_x[:, i] * in_y[:, j]) > 0
        a, b = x[both, i], y[both, j]
        found[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return found, n


def _most_alike(pairs: pd.DataFrame, peers: int) -> pd.DataFrame:
    return pairs.sort_values(["correlation", "peer_id"], ascending=[False, True]).groupby("company_id").head(peers)


def _compared(left: pd.DataFrame, right: pd.DataFrame, least_days: int) -> pd.DataFrame:
    """All pairs of a left and another, right company that have a correlation."""
    found, days = correlations(left, right, least_days)
    a, b = left["company_id"].to_numpy(), right["company_id"].to_numpy()
    i, j = np.nonzero(~np.isnan(found) & (a[:, None] != b[None]))
    r = np.clip(found[i, j], -1, 1)
    r = np.copysign(np.floor(np.abs(r) * 1e6 + 0.5) / 1e6, r) + 0.0
    return pd.DataFrame({"company_id": a[i], "peer_id": b[j], "correlation": r, "days": days[i, j].astype(np.int64)})


def _best(peers: int, least_days: int, size: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def best(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The best peers that the companies of two blocks have in the other block."""
        parts = [[block[k : k + size] for k in range(0, len(block), size)] for block in (rows[rows["block"] == x] for x in key)]
        kept = pd.DataFrame({"company_id": [], "peer_id": [], "correlation": [], "days": []})
        for m, left in enumerate(parts[0]):
            found = []
            for n, right in enumerate(parts[1]):
                if key[0] == key[1] and n < m:
                    continue  # seen from the other side
                pairs = _compared(left, right, least_days)
                found.append(_most_alike(pairs, peers))
                if key[0] != key[1] or m != n:
                    found.append(_most_alike(pairs.rename(columns={"company_id": "peer_id", "peer_id": "company_id"}), peers))
            if found:
                kept = _most_alike(pd.concat([*([kept] if len(kept) else []), *found]), peers)
        return kept

    return best


def company_peers(bars: DataFrame, peers: int = 5, least_days: int = 250) -> DataFrame:
    """For every company, the others whose daily returns correlate most with its own.

    Bars without a positive close are not priced; the next return reaches back over them.
    """
    before = by_date().rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("price_close") > 0, F.col("price_close").cast("double"))
    returns = bars.select("company_id", F.unix_date("price_date").alias("day"), (price / F.last(price, ignorenulls=True).over(before) - 1).alias("r"))
    series = returns.where("r is not null").groupBy("company_id").agg(F.array_sort(F.collect_list(F.struct("day", "r"))).alias("x"))

    blocks = number_of_blocks(bars.select("company_id").distinct().count())
    block = F.pmod(F.xxhash64("company_id"), F.lit(blocks)).cast("int")
    dealt = series.select("company_id", F.col("x.day").alias("days"), F.col("x.r").alias("returns"), block.alias("block"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        _best(peers, least_days, BLOCK), "company_id bigint, peer_id bigint, correlation double, days bigint")
    rank = F.row_number().over(Window.partitionBy("company_id").orderBy(F.desc("correlation"), "peer_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= peers).select("company_id", "rank", "peer_id", "correlation", "days")
