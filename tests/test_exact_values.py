"""Expected rows worked out by hand for cases where values are almost equal."""

import pytest

from partfeed.functions import rules


def test_price_bands_are_exact_at_their_bounds(spark):
    prices = ["100", "100.00000000000000001", "200.0", " 200.00000000000000001", "9" * 30, "-5", "n/a", None]
    rows = spark.createDataFrame([(p,) for p in prices], "price string").select(rules.price_band("price")).collect()
    assert [r[0] for r in rows] == ["<100", "<200", "<200", ">200", ">200", "<100", None, None]
