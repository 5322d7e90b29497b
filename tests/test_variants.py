"""Variant listings checked against brute-force Python over small tables."""

import re
from collections import defaultdict

import pytest

from partfeed import jobs
from partfeed.operators import variants
from tests.helpers import staged


def _title_position(p):
    return "" if p in (None, "", "null", "N/A") else p + " "


def _static_title(r):
    if None in (r["brand"], r["ProType"], r["Partslink"]):
        return None
    return f"{r['brand']} {_title_position(r['Position'])}{r['ProType']} Partslink Number {r['Partslink']}"


def _vehicle_title(r):
    if None in (r["Year"], r["Make"], r["Model"], r["ProType"]):
        return None
    cert = r["certification"]
    if cert not in (None, "", "null"):
        suffix = f" ({cert})"
    elif r["brand"] == "Goodmark":
        suffix = " (Goodmark)"
    else:
        suffix = ""
    return f"{r['Year']} {r['Make']} {r['Model']} {_title_position(r['Position'])}{r['ProType']}{suffix}"


def _fields(link):
    parts = link.rstrip("/").split("/")
    if len(parts) >= 9:
        return parts[-3], parts[-2], parts[-1]
    return None


def _slug(v):
    return None if v is None else v.replace(" ", "_").replace("/", "_").lower()


def _segment(v):
    v = v.replace(",", "")
    for c in "/ -":
        v = v.replace(c, "_")
    return v.replace("___", "_").replace("__", "_").lower()


def _page(link):
    """Path segments of one of the site's own pages, and the link without its query string."""
    m = re.match(r"(?i)(https?://(?:www\.)?partsyard\.example/([^?#]*[^?#/]))/*([?#].*)?$", link or "")
    parts = m[2].split("/") if m else []
    return (parts, m[1]) if len(parts) in (3, 6) else None


def test_variant_feed_labels_and_serials(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.variant_feed(spark, folder).collect()
    popular = {r.PartNumber for r in jobs.load_popularity(spark, folder).collect() if r.popular == "popular"}
    per_id = defaultdict(list)
    for r in rows:
        per_id[r.id].append(r)
    assert all(sorted(x.variant for x in v) == ["static", "vehicle"] for v in per_id.values())
    serials = defaultdict(set)
    for rid, v in per_id.items():
        assert len({x.serial_id for x in v}) == 1
        serials[v[0].mpn].add(v[0].serial_id)
    for mpn, s in serials.items():
        assert sorted(s) == sorted(f"{mpn}_{k:02d}" for k in range(1, len(s) + 1))
    for r in rows:
        assert (r.custom_label_0 == "popular") == (r.mpn in popular)


def test_variant_feed_marks_best_sellers_popular(spark):
    from partfeed.plans.variant_feed import variant_feed
    from tests.helpers import catalogue, frame, staged

    items = staged(spark, [
        {"mpn": "P1", "item_group_id": "P1", "ProType": "Hood", "brand": "Acme", "Partslink": "PL1",
         "Year": "2010", "Make": "Mont Vale", "Model": "Kite S/T", "price": "150.00"},
        {"mpn": "P2", "item_group_id": "P2", "ProType": "Hood", "brand": "Acme", "Partslink": "PL2",
         "Year": "2011", "Make": "Arvela", "Model": "Kite", "price": "n/a"},
    ])
    links = spark.createDataFrame(
        [(1, "P1", "https://www.shop.example/body/hood/p1"),
         (2, "P1", "https://www.shop.example/body/hood/p1/2010/mont_vale/kite_s_t"),
         (3, "P2", "https://www.shop.example/body/hood/p2/2012/arvela/kite")],
        "link_id bigint, mpn string, link string",
    )
    cat = catalogue(spark, [{"PartNumber": "P1", "popular": "popular"}, {"PartNumber": "P2", "popular": "Popular"}])
    got = sorted((r.mpn, r.variant, r.serial_id, r.link, r.mobile_link, r.pdp_link, r.custom_label_0, r.custom_label_1)
                 for r in variant_feed(items, links, cat, "https://www.shop.example").collect())
    assert got == [
        ("P1", "static", "P1_01", "https://www.shop.example/body/hood/p1", "https://m.shop.example/body/hood/p1",
         "https://www.shop.example/pdp/body/hood/p1", "popular", "<200"),
        ("P1", "vehicle", "P1_01", "https://www.shop.example/body/hood/p1/2010/mont_vale/kite_s_t",
         "https://m.shop.example/body/hood/p1/2010/mont_vale/kite_s_t",
         "https://www.shop.example/pdp/body/hood/p1?year=2010&make=mont_vale&model=kite_s_t", "popular", "<200"),
        ("P2", "static", "P2_01", "https://www.shop.example/parts/hood/p2", "https://m.shop.example/parts/hood/p2",
         "https://www.shop.example/pdp/parts/hood/p2", "Hood", None),
        ("P2", "vehicle", "P2_01", "https://www.shop.example/parts/hood/p2/2011/arvela/kite",
         "https://m.shop.example/parts/hood/p2/2011/arvela/kite",
         "https://www.shop.example/pdp/parts/hood/p2?year=2011&make=arvela&model=kite", "Hood", None),
    ]


def test_variant_feed_keeps_items_without_a_group(spark):
    from partfeed.plans.variant_feed import variant_feed
    from tests.helpers import catalogue, staged

    items = staged(spark, [{"mpn": "P1", "ProType": "Hood", "brand": "Acme", "Year": "2010", "Make": "Arvela", "Model": "Kite"}])
    links = spark.createDataFrame([], "link_id bigint, mpn string, link string")
    rows = variant_feed(items, links, catalogue(spark, [{"PartNumber": "P2"}]), "https://www.shop.example").collect()
    assert sorted((r.variant, r.serial_id) for r in rows) == [("static", None), ("vehicle", None)]


def test_year_ranges_keep_years_of_many_digits(spark):
    from partfeed.operators.variants import year_ranges
    from tests.helpers import staged

    long = "1" * 39
    rows = year_ranges(staged(spark, [{"mpn": "P1", "Year": y} for y in (long + "2", long + "3", "2001", " 02002")])).collect()
    assert sorted(r.year_range for r in rows) == [f"{long}2-{long}3", "2001-2002"]


def carried(rows):
    """Numbers by group in both feeds, after checking that neither has a gap."""
    numbers = {}
    for r in rows:
        for feed, serial in (("old", r.old_serial), ("new", r.new_serial)):
            if serial:
                group, _, number = serial.rpartition("_")
                assert group == r.item_group_id
                numbers.setdefault((feed, group), {})[r.mpn] = int(number)
    assert all(sorted(own.values()) == list(range(1, len(own) + 1)) for own in numbers.values())
    return numbers


@pytest.mark.parametrize("rows_per_task", [3, 1_000_000])
def test_serials_only_change_where_a_gap_must_be_closed(spark, rows_per_task):
    groups = {"grows": (range(0, 30), range(0, 45)), "shrinks": (range(0, 40), range(10, 25)), "turns": (range(0, 9), range(9, 20)), "goes": (range(3), ()), "comes": ((), range(4))}
    feeds = [staged(spark, [{"mpn": f"{g}-{i}", "item_group_id": g} for g, own in groups.items() for i in own[k]] + [{"mpn": "x"}]) for k in (0, 1)]
    earlier, later = feeds
    got = variants.carry_serials(earlier.union(earlier), later, rows_per_task=rows_per_task).collect()
    assert len(got) == 45 + 40 + 20 + 3 + 4
    numbers = carried(got)
    for group, (old, new) in groups.items():
        before, after = numbers.get(("old", group), {}), numbers.get(("new", group), {})
        assert (len(before), len(after)) == (len(old), len(new))
        assert all(after[i] == k for i, k in before.items() if i in after and k <= len(new))


def test_texts_are_shuffled_once_to_carry_serials(spark):
    feeds = [staged(spark, [{"mpn": "a", "item_group_id": "a", "Year": str(y), "description": "d"} for y in years]) for years in (range(5), range(3, 9))]
    got = variants.carry_serials(*feeds)
    by_text = re.findall(r"Exchange hashpartitioning\([^)]*description#", got._jdf.queryExecution().executedPlan().toString())
    assert len(by_text) == 1
    assert sorted(r.Year for r in got.collect()) == [str(y) for y in range(9)]
