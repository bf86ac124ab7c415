"""Build item co-occurrence graphs from baskets, such as parts bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.pairs import DEFAULT_PAGE_SIZE, generate_group_pairs


def cooccurrence_links(
    line_items: DataFrame,
    basket_col: str,
    item_col: str,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one ``src, dst`` row per basket for each pair of distinct items in it.

    The pairs are the graph's links, so the n(n-1)/2 output rows for a basket of n items are unavoidable. Baskets
    with more than ``page_size`` rows are split across tasks.
    """
    basket_items = line_items.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    return generate_group_pairs(basket_items, page_size).drop("basket")
