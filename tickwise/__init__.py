"""tickwise: a Spark engine for daily stock-price data.

It turns landed per-symbol price and market-cap documents into validated bars,
loads them incrementally (in batch or as a stream), keeps a company snapshot,
back-adjusts prices for splits, flags golden and death crosses between moving
averages and measures each leg from one cross to the next opposite one.
"""

__version__ = "0.1.0"
