"""Table-level cases with small made-up rows, including odd ones."""

from collections import Counter

from partfeed.operators import catalog, variants
from tests.helpers import catalogue, staged

LISTING = {"PartNumber": "P1", "ProductType": "Hood", "ImageURL": "http://i/1", "Description": "Hood"}


def test_listable_keeps_wheel_cover_and_drops_bare_wheel_and_null_type(spark):
    df = catalogue(spark, [dict(LISTING, ProductType=t) for t in ["Wheel", "Wheel Cover", None, "wheel", "Wheel "]]
                   + [dict(LISTING, ImageURL=None), dict(LISTING, ImageURL="")])
    kept = Counter((r.ProductType, r.ImageURL) for r in catalog.listable(df).collect())
    assert kept == Counter({("Wheel Cover", "http://i/1"): 1, ("wheel", "http://i/1"): 1, ("Wheel ", "http://i/1"): 1,
                            ("Hood", ""): 1})


def test_year_groups_compare_fields_separately(spark):
    df = staged(spark, [{"brand": "AB", "mpn": "C", "Year": "2001"}, {"brand": "A", "mpn": "BC", "Year": "2002"},
                        {"brand": "AB", "mpn": "C", "Year": "9"}, {"brand": "AB", "mpn": "C", "Year": "10"}])
    got = {(r.brand, r.mpn): r.years for r in variants.collect_years(df).collect()}
    assert got == {("AB", "C"): "10,2001,9", ("A", "BC"): "2002"}


def test_year_ranges_skip_bad_years_and_expand_back(spark):
    years = ["2005", "2001", "2001", " 2002 ", "19xx", None, "", "2003", "2007", "2008", "1999"]
    df = staged(spark, [{"mpn": "X", "Year": y} for y in years] + [{"mpn": "Y", "Year": "bad"}])
    ranges = sorted(r.year_range for r in variants.year_ranges(df).collect())
    assert ranges == ["1999", "2001-2003", "2005", "2007-2008"]
    expanded = set()
    for r in ranges:
        lo, _, hi = r.partition("-")
        expanded |= set(range(int(lo), int(hi or lo) + 1))
    assert expanded == {1999, 2001, 2002, 2003, 2005, 2007, 2008}


def test_group_numbering_has_no_gaps_when_groups_are_split(spark):
    rows = [{"item_group_id": "X", "mpn": "X", "Year": str(1900 + i)} for i in range(100)]
    rows += [{"item_group_id": "Y", "mpn": "Y", "Year": "2000"}, {"item_group_id": None, "mpn": "Z"}]
    df = staged(spark, rows + rows[:10])
    out = variants.number_group_items(df, rows_per_task=7).collect()
    serials = sorted(r.serial_id for r in out)
    assert serials == sorted([f"X_{k:02d}" for k in range(1, 101)] + ["Y_01"])
    assert "X_100" in serials and "X_09" in serials


def test_year_ranges_read_long_digit_years_as_integers(spark):
    years = ["2001", "2002", "123456789012345678901234", "123456789012345678901235", " 2004"]
    df = staged(spark, [{"mpn": "X", "Year": y} for y in years])
    ranges = sorted(r.year_range for r in variants.year_ranges(df).collect())
    assert ranges == ["123456789012345678901234-123456789012345678901235", "2001-2002", "2004"]


def test_group_numbering_splits_a_group_holding_a_third_of_rows(spark):
    hot = [{"item_group_id": "HOT", "mpn": "HOT", "Year": str(i)} for i in range(3000)]
    small = [{"item_group_id": f"G{i}", "mpn": f"G{i}", "Year": y} for i in range(3000) for y in ("1", "2")]
    out = variants.number_group_items(staged(spark, hot + small), rows_per_task=50).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.item_group_id, []).append(r.serial_id)
    assert sorted(by_group["HOT"]) == sorted(f"HOT_{k:02d}" for k in range(1, 3001))
    assert all(sorted(v) == [f"{g}_01", f"{g}_02"] for g, v in by_group.items() if g != "HOT")
    assert len(out) == 9000
