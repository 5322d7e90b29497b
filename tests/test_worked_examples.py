"""Whole jobs over a few made-up parts, with the expected rows worked out by hand."""

import tempfile

import pytest

from partfeed import jobs
from partfeed.plans.feeds import feed_changes
from tests.helpers import catalogue, frame, staged

HOOD = {
    "PartNumber": "P1", "ProductType": "Hood", "Brand": "Acme", "CategoryName": "Body Parts", "SubCategoryName": "Hoods",
    "Description": "Steel hood", "ImageURL": "http://i/1", "ItemLevelGTIN": "123", "Position": "Front", "Partslink": "PL1",
    "Fitment": "2010/Arvela/Kite/SE/2.4-4,2011/Arvela/Kite/LX/2.4-4,2010/Arvela/Kite/SE/2.4-4,",
    "certification": "NSF", "condition": "New", "popular": "popular",
}
LAMP = {
    "PartNumber": "P2", "ProductType": "Lamp", "Brand": "Hallow & Finch", "CategoryName": "Lighting",
    "ImageURL": "http://i/2", "Fitment": "2010/Arvela/Kite", "condition": "Remanufactured",
}
WHEEL = {
    "PartNumber": "P3", "ProductType": "Wheel", "Brand": "Hallow & Finch", "CategoryName": "Rims", "SubCategoryName": "Alloy",
    "Description": "Alluminum; 17 x 7; 5 Spoke", "ImageURL": "http://i/3", "Fitment": "2012/Borsk/Rook/S/3.0-6", "condition": "New",
}
PRICES = [("P1", "150.00", "Y"), ("P1", "150.00", "Y"), ("P2", "99", "B"), ("P2", "250", "N"), ("P3", "80", "Y"), (None, "1", "Y")]
CATEGORY_LINES = ["# made up", "10 - Body Parts > Hood", "9 - Body Parts > Hoods", "30 - Lighting", "n/a - Lamp", "40 - Wheels - All", ""]
STAGED_HOOD = {"mpn": "P1", "ProType": "Hood", "SubCategoryName": "Hoods", "CategoryName": "Body Parts", "Make": "Arvela",
               "Model": "Kite", "Position": "Front", "brand": "Acme", "availability": "Y"}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "catalogue": catalogue(spark, [HOOD, HOOD, LAMP, WHEEL, HOOD | {"PartNumber": "P4", "ImageURL": None}]),
        "price_list": spark.createDataFrame(PRICES, "PartNumber string, Price string, availability string"),
        "taxonomy_lines": frame(spark, ["value"], [{"value": v} for v in CATEGORY_LINES]),
        "staged_listings": staged(spark, [
            *[STAGED_HOOD | {"Year": y} for y in ("2001", "2004", "19xx")],
            STAGED_HOOD | {"Year": "2002", "SubCategoryName": "Other"},
            {"mpn": "P2", "CategoryName": "Lighting", "Year": "2001"},
            {"mpn": "P5", "ProType": "Zither"},
            {"mpn": "P5", "ProType": "Zither", "availability": "B"},
        ]),
        "listing_links": spark.createDataFrame([(1, "P1", "x")], "link_id bigint, mpn string, link string"),
        "stream_lines": spark.sql("SELECT 'f' file_name, timestamp'2024-01-01' file_time, 1 line_no, 'v' value"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_fitment_summary(spark, folder):
    assert rows(jobs.fitment_summary(spark, folder)) == [("P1", "LX, SE", "4C 2.4L "), ("P2", "", "")]


def test_parts_per_vehicle(spark, folder):
    assert rows(jobs.parts_per_vehicle(spark, folder)) == [("2010", "Arvela", "Kite", 2, 2), ("2011", "Arvela", "Kite", 1, 1)]


def test_stage_feed(spark, folder):
    text = "Steel hood. It fits sub-model(s) (LX, SE) and a (4C 2.4L ) engine(s). It is NSF certified."
    hood = [("PL1", "Front", year, "Arvela", "Kite", "New", "123", "Body Parts", "Hoods", "Hood", text, "http://i/1", "Y", "150.00",
             "Body Parts > Hoods > Hood > P1", "Acme", "P1", "P1", "NSF Certified", "4C 2.4L") for year in ("2010", "2011")]
    lamp = [(None, None, "2010", "Arvela", "Kite", "refurbished", None, "Lighting", None, "Lamp", None, "http://i/2", flag, price,
             None, "Arvela", "P2", "P2", None, None) for price, flag in (("99", "B"), ("250", "N"))]
    assert rows(jobs.stage_feed(spark, folder)) == sorted(hood + lamp, key=repr)


def test_feed_refresh(spark, folder):
    got = rows(jobs.feed_refresh(spark, folder), "mpn", "Year", "availability", "ImageURL", "product_type", "google_product_category")
    path = "Body Parts &gt; Hoods &gt; Hood &gt; P1"
    assert got == [
        ("P1", "2010", "in stock", "https://i/1", path, "9"),
        ("P1", "2011", "in stock", "https://i/1", path, "9"),
        ("P2", "2010", "out of stock", "https://i/2", None, "30"),
        ("P2", "2010", "preorder", "https://i/2", None, "30"),
    ]


def test_stage_counts(spark, folder):
    assert rows(jobs.stage_counts(spark, folder)) == [("listable_fitment", 3, 2), ("published", 4, 2), ("staged", 4, 2)]


def test_wheel_feed(spark, folder):
    (r,) = jobs.wheel_feed(spark, folder).collect()
    assert (r.mpn, r.brand, r.google_product_category) == ("P3", "Hallow+%26+Finch", "40")
    assert r.description == "Alluminum; 17 x 7; 5 Spoke. It fits sub-model(s) (S) and (6C 3.0L ) engine(s)."
    assert r.wheel_title == "2012 Borsk Rook Aluminium Wheel"
    assert r.wheel_title_sized == "2012 Borsk Rook Aluminium 17 inches 17 x 7"


def test_year_range_feed(spark, folder):
    got = rows(jobs.year_range_feed(spark, folder), "mpn", "year_range", "title", "google_product_category")
    assert got == [
        ("P1", "2001-2002", "2001-2002 Arvela Kite Front Hood", "9"),
        ("P1", "2004", "2004 Arvela Kite Front Hood", "9"),
        ("P2", "2001", None, "30"),
    ]


def test_feed_changes_between_price_files(spark, folder):
    prices = jobs.load_prices(spark, folder)
    changes = jobs.feed_changes(spark, folder, prices.where("availability != 'N'"), prices.where("availability != 'B'"))
    assert rows(changes, "change", "mpn", "price", "availability") == [
        ("added", "P2", "250", "out of stock"), ("removed", "P2", "99", "preorder"),
    ]


def test_changes_turn_the_earlier_feed_into_the_later(spark):
    earlier = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    later = spark.createDataFrame([("b", 2), ("d", 4)], "id string, v int")
    assert rows(feed_changes(earlier, later)) == [("added", "d", 4), ("removed", "a", 1), ("removed", "c", 3)]
    assert rows(feed_changes(later, later)) == []


def test_category_jobs(spark, folder):
    assert rows(jobs.category_counts(spark, folder)) == [("30", 1, 1), ("9", 1, 1)]
    assert rows(jobs.category_tier_counts(spark, folder)) == [
        ("CategoryName", 1), ("ProType", 4), ("SubCategoryName", 0), ("default", 1),
    ]
    assert rows(jobs.taxonomy_matches(spark, folder)) == [
        ("Hood", "10", "Body Parts > Hood"), ("Hood", "9", "Body Parts > Hoods"), ("Zither", None, None),
    ]
    assert rows(jobs.term_category_lookup(spark, folder)) == [
        ("Body Parts", "9"), ("Hood", "9"), ("Hoods", "9"), ("Lighting", "30"), ("Other", None), ("Zither", None),
    ]


def test_campaign_labels(spark, folder):
    assert rows(jobs.campaign_labels(spark, folder)) == [
        ("P1", "Hood", "NSF", "popular", "150.00", "popular", "<200"),
        ("P2", "Lamp", None, None, "250", "Certified", ">200"),
        ("P2", "Lamp", None, None, "99", "Certified", "<100"),
    ]


def test_csv_profile(spark, folder):
    got = [r for r in rows(jobs.csv_profile(spark, folder)) if r[0] in ("price_list", "stream_lines")]
    assert got == [
        ("price_list", "PartNumber", 1, "string", 6), ("price_list", "Price", 2, "string", 6),
        ("price_list", "availability", 3, "string", 6),
        ("stream_lines", "file_name", 1, "string", 1), ("stream_lines", "file_time", 2, "timestamp", 1),
        ("stream_lines", "line_no", 3, "int", 1), ("stream_lines", "value", 4, "string", 1),
    ]
