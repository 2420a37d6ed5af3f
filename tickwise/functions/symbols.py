"""Ticker symbols and landed file names.

A price file is named ``stock_data_{SYMBOL}.json`` and a market-cap file
``stock_data_MC_{SYMBOL}.json``. Matching between companies and files is exact
and case-sensitive after surrounding white space is removed from the stored
symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PREFIX = "stock_data_"
CAP_PREFIX = "stock_data_MC_"
SUFFIX = ".json"

# File name forms: the symbol is the text between the prefix and the final ".json".
PRICE_NAME = r"^stock_data_(.+)\.json$"
CAP_NAME = r"^stock_data_MC_(.+)\.json$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def clean_symbol(symbol: Column) -> Column:
    """The stored symbol without surrounding white space; inner text and case kept."""
    return strip_space(symbol)


def file_kind(file_name: Column) -> Column:
    """'cap' for names starting with ``stock_data_MC_``, otherwise 'price'."""
    return F.when(file_name.startswith(CAP_PREFIX), F.lit("cap")).otherwise(F.lit("price"))


def _extract(file_name: Column, pattern: str) -> Column:
    return F.when(file_name.rlike(pattern), F.regexp_extract(file_name, pattern, 1))


def file_symbol(file_name: Column) -> Column:
    """Symbol named by a landed file, case kept; NULL when the name has another form."""
    return F.when(file_name.startswith(CAP_PREFIX), _extract(file_name, CAP_NAME)).otherwise(
        _extract(file_name, PRICE_NAME))


def price_file_name(symbol_clean: Column) -> Column:
    return F.concat(F.lit(PRICE_PREFIX), symbol_clean, F.lit(SUFFIX))


def cap_file_name(symbol_clean: Column) -> Column:
    return F.concat(F.lit(CAP_PREFIX), symbol_clean, F.lit(SUFFIX))
