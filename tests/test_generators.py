import math
from itertools import combinations

import numpy as np
import pytest
from tests.helpers import assert_rows_equal, frame
from wedgework.sources.baskets import cooccurrence_links


def assert_counts_close(counts, expected):
    assert (np.abs(counts - expected) <= 5 * np.sqrt(expected) + 5).all()


def test_cooccurrence_links_for_small_and_large_baskets(spark):
    baskets = {
        1: range(60),
        2: [3, 3, 70, None],
        3: [5],
        4: [8] * 30 + [9],
        None: [1, 99],
    }
    line_items_df = frame(
        spark,
        [(cart_id, item) for cart_id, items in baskets.items() for item in items],
        "cart bigint, sku bigint",
    )
    edges = cooccurrence_links(line_items_df, "cart", "sku", page_size=7).collect()
    assert_rows_equal(
        [sorted(edge) for edge in edges], [*combinations(range(60), 2), (3, 70), (8, 9)]
    )
