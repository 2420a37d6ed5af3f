"""Data-quality checks on the stored company and history tables.

Each check returns the offending rows (an empty result means the table passes).
Checks over the large history table reduce it with a partial aggregate or a
filter first and only then touch anything else, so their cost is one scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.dates import next_weekday_after, previous_weekday_before, weekdays_between
from tickwise.operators.bars import by_company, by_date
from tickwise.operators.load import firm_symbols

# Column limits of the stored company table.
SYMBOL_MAX_CHARS = 10
NAME_MAX_CHARS = 255


def constraint_violations(firms: DataFrame, history: DataFrame) -> DataFrame:
    """Not-null and text-length violations, one row per (table, row, rule)."""
    f_rules = F.array(
        F.when(F.col("symbol").isNull(), F.lit("symbol_null")),
        F.when(F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("symbol_too_long")),
        F.when(F.char_length("company_name") > NAME_MAX_CHARS, F.lit("name_too_long")),
    )
    h_rules = F.array(
        F.when(F.col("company_id").isNull(), F.lit("company_id_null")),
        F.when(F.col("price_date").isNull(), F.lit("price_date_null")),
    )
    keep = lambda rules: F.explode(F.filter(rules, lambda r: r.isNotNull()))
    f = firms.select(F.lit("firms").alias("table_name"), F.col("company_id").alias("row_id"), keep(f_rules).alias("rule"))
    h = history.select(F.lit("bar_history").alias("table_name"), F.col("history_id").alias("row_id"),
                       keep(h_rules).alias("rule"))
    return f.unionByName(h)


def orphan_bars(history: DataFrame, firms: DataFrame) -> DataFrame:
    """History rows whose company is not in the company table."""
    return (history.join(firms.select("company_id"), "company_id", "left_anti")
            .select("history_id", "company_id", "price_date"))


def _repeats(df: DataFrame, key_name: str, key: list[str], key_value) -> DataFrame:
    """Repeated values of ``key``: copies and distinct full rows among them.

    The whole table is reduced by a partial aggregate on the key; only the rows
    of repeated keys, a small set, are then compared in full.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = df.join(repeated.select(*key), key, "left_semi")
    distinct_rows = rows.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (repeated.join(distinct_rows, key)
            .select(F.lit(key_name).alias("key_name"), key_value.alias("key_value"), "copies", "distinct_rows"))


def duplicate_keys(history: DataFrame, firms: DataFrame) -> DataFrame:
    """Repeated history ids, company ids and (company, date) pairs."""
    return (_repeats(history, "history_id", ["history_id"], F.col("history_id").cast("string"))
            .unionByName(_repeats(firms, "company_id", ["company_id"], F.col("company_id").cast("string")))
            .unionByName(_repeats(history, "company_date", ["company_id", "price_date"],
                                  F.concat(F.col("company_id").cast("string"), F.lit("|"),
                                           F.date_format("price_date", "yyyy-MM-dd")))))


def duplicate_symbols(firms: DataFrame) -> DataFrame:
    return (firm_symbols(firms).where(F.col("symbol_firms") > 1)
            .select("company_id", "symbol_clean", F.col("symbol_firms").alias("firms")))


def ohlc_inconsistencies(history: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other; a NULL rules out every rule that it takes part in."""
    def broken(name: str, rule: Column, *used: Column) -> Column:
        known = [x.isNotNull() for x in used]
        return F.when(reduce(and_, known) & rule, F.lit(name))

    o, h, l, c, v = (F.col(x) for x in ["price_open", "price_high", "price_low", "price_close", "volume"])
    rules = F.array(
        broken("high_below_low", h < l, h, l),
        broken("open_outside", (o < l) | (o > h), o, h, l),
        broken("close_outside", (c < l) | (c > h), c, h, l),
        broken("non_positive_price", F.least(o, h, l, c) <= 0, o, h, l, c),
        broken("negative_volume", v < 0, v),
        broken("fractional_volume", v != F.floor(v), v),
    )
    return (history.select("history_id", "company_id", "price_date",
                           F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def history_gaps(bars: DataFrame) -> DataFrame:
    """Runs of missing weekdays strictly between a company's first and last bar.

    A bar on a weekend doesn't end a run; it only counts as a company's first or last.
    """
    day, prev = F.col("price_date"), F.lag("price_date").over(by_date())
    ends = (day == F.min(day).over(by_company())) | (day == F.max(day).over(by_company()))
    bars = bars.withColumn("_bounds", ends | ~F.dayofweek(day).isin(1, 7)).where("_bounds")
    gaps = bars.select("company_id", "price_date", prev.alias("prev")).where(F.col("prev").isNotNull())
    start = next_weekday_after(F.col("prev"))
    end = previous_weekday_before(F.col("price_date"))
    return (gaps.select("company_id", start.alias("gap_start"), end.alias("gap_end"))
            .where(F.col("gap_start") <= F.col("gap_end"))
            .select("company_id", "gap_start", "gap_end",
                    weekdays_between(F.col("gap_start"), F.col("gap_end")).alias("weekdays")))


def mark_history_mismatch(firms: DataFrame, history: DataFrame) -> DataFrame:
    """Firms whose mark differs from their newest stored bar (NULL counting as a value)."""
    marks = firms.select("company_id", F.col("current_price_date").alias("mark"))
    per_company = (history.select("company_id", "price_date").join(marks, "company_id")
                   .groupBy("company_id")
                   .agg(F.max("price_date").alias("history_last"),
                        F.count(F.when(F.col("price_date") > F.col("mark"), 1)).alias("bars_after_mark")))
    return (marks.join(per_company, "company_id", "left")
            .where(~F.col("mark").eqNullSafe(F.col("history_last")))
            .select("company_id", "mark", "history_last",
                    F.coalesce(F.col("bars_after_mark"), F.lit(0)).alias("bars_after_mark")))
