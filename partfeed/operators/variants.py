"""Listing variants: years merged into lists and runs, item serials, and the
static / vehicle-specific pair of listings each item is advertised with."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.functions.text import path_segment, row_fingerprint
from partfeed.operators.sizing import checked_broadcast, materialize_frame
from partfeed.operators.titles import static_title, vehicle_title
from partfeed.schema import STAGED_COLUMNS, YEAR_GROUP_COLUMNS

# Groups of more rows than this are numbered by several tasks.
ROWS_PER_TASK = 1_000_000
# Leading hex digits of a fingerprint that tell the parts of such a group apart: 4,096 parts.
_PART_DIGITS = 3
_YEAR_DIGITS = 37
_NUMBERS_PER_ROW = 10_000
# Short columns, most of which differ between the vehicles and prices of a part.
_PER_VEHICLE = ("Year", "Make", "Model", "brand", "availability", "price", "item_group_id")


def _listing_years(staged: DataFrame, keys: Sequence[str], year: Column) -> DataFrame:
    """One row per listing group: its columns as ``_listing`` and its distinct years, sorted.

    Groups are told apart by one fingerprint, so the wide columns are neither
    compared nor sorted by. They travel as a value beside it, once for each
    group and task, and not again afterwards. NULL years are left out.
    """
    rows = staged.select(row_fingerprint(*keys).alias("_group"), F.struct(*keys).alias("_listing"), year.alias("_year"))
    return rows.groupBy("_group").agg(
        F.any_value("_listing").alias("_listing"), F.array_sort(F.collect_set("_year")).alias("_years")
    )


def collect_years(staged: DataFrame, keys: Sequence[str] = YEAR_GROUP_COLUMNS) -> DataFrame:
    """One row per listing group with its distinct years, sorted as text."""
    return _listing_years(staged, keys, F.col("Year")).select("_listing.*", F.array_join("_years", ",").alias("years"))


def year_ranges(staged: DataFrame, keys: Sequence[str] = YEAR_GROUP_COLUMNS) -> DataFrame:
    """Runs of consecutive valid years per listing group ('2001-2003', '2005').

    A run starts at each year that doesn't follow the one before it, and ends
    at each that the next one doesn't follow. Years of any number of digits
    are kept; of more than 37, the digits before the last 37 have to be equal
    within a run.
    """
    digits = F.regexp_replace(F.trim("Year"), "^0+(?=[0-9])", "")
    tail = F.right(digits, F.lit(_YEAR_DIGITS))
    head = F.left(digits, F.length(digits) - F.length(tail))
    year = F.when(
        F.col("Year").rlike("^ *[0-9]+ *\\z"), F.struct(head.alias("head"), tail.cast("decimal(38,0)").alias("tail"))
    )

    def follows(one, other):
        return F.coalesce((one["head"] == other["head"]) & (one["tail"] + 1 == other["tail"]), F.lit(False))

    def text(y):
        last = y["tail"].cast("string")
        return F.when(y["head"] == "", last).otherwise(F.concat(y["head"], F.lpad(last, _YEAR_DIGITS, "0")))

    years = F.col("_years")
    runs = _listing_years(staged, keys, year).select(
        "_listing",
        F.explode(
            F.arrays_zip(
                F.filter(years, lambda y, i: ~follows(F.get(years, i - 1), y)).alias("first"),
                F.filter(years, lambda y, i: ~follows(y, F.get(years, i + 1))).alias("last"),
            )
        ).alias("_run"),
    )
    first, last = text(F.col("_run.first")), text(F.col("_run.last"))
    return runs.select("_listing.*", F.when(first == last, first).otherwise(F.concat_ws("-", first, last)).alias("year_range"))


def _part(rows: DataFrame, key: str) -> Column:
    """The leading hex digits of a fingerprint, which is hex text or binary."""
    return F.left(F.hex(rows[key]) if dict(rows.dtypes)[key] == "binary" else rows[key], F.lit(_PART_DIGITS))


def number_within_groups(
    rows: DataFrame, keys: DataFrame, group: str, key: str, out: str = "_k", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Number each group's rows 1..n without gaps, in the order of their fingerprints.

    ``rows`` has a different fingerprint in ``key`` for each row; ``keys``
    holds the same (group, fingerprint) pairs as narrow rows, repeats allowed.
    Sorting a whole group in one task would let one hot group stall the job.
    So groups of more than ``rows_per_task`` rows are split by the first
    digits of the fingerprint, each part is numbered by itself, and the rows
    of the parts before it, counted on the narrow pairs, are added. A row's
    number is its place in the group however the group was split. Only the
    counts of hot groups are joined to the wide rows; they are broadcast after
    a size check. Rows with a NULL group are numbered like those of a group.
    """
    whole = Window.partitionBy("_g")
    parts = keys.groupBy(F.col(group).alias("_g"), _part(keys, key).alias("_part")).agg(
        F.count_distinct(key).alias("_n")
    )
    hot = parts.select(
        "_g", "_part", F.sum("_n").over(whole).alias("_all"), (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before")
    )
    hot, _ = checked_broadcast(hot.where(F.col("_all") > rows_per_task).drop("_all"))
    same_part = _part(rows, key) == hot["_part"]
    split = rows.join(hot, rows[group].eqNullSafe(hot["_g"]) & same_part, "left")
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return split.withColumn(out, place + F.coalesce("_before", F.lit(0))).drop("_g", "_part", "_before")


def serial_id(group: str = "item_group_id", number: str = "_k") -> Column:
    """'group_01'; NULL without a group."""
    return F.concat(group, F.lit("_"), F.format_string("%02d", F.col(number)))


def number_group_items(staged: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """serial_id 'group_01', 'group_02', ... over the distinct rows of each group."""
    rows = staged.select(*STAGED_COLUMNS).where(F.col("item_group_id").isNotNull())
    key = row_fingerprint(*STAGED_COLUMNS).alias("_row")
    numbered = number_within_groups(
        rows.distinct().select("*", key), rows.select("item_group_id", key), "item_group_id", "_row", rows_per_task=rows_per_task
    )
    return numbered.select(serial_id().alias("serial_id"), *STAGED_COLUMNS)


def carry_numbers(
    rows: DataFrame, previous: DataFrame, group: str, key: str, out: str = "_k", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Number each group's rows 1..n without gaps, keeping the numbers that rows had before.

    ``previous`` has the (group, fingerprint, ``out``) of the rows numbered
    before. A row keeps its number unless that is above n, the size its group
    has now; the other rows take the free numbers. So in a group that doesn't
    shrink no number changes.

    Free numbers and the rows that want one are each counted off by
    :func:`number_within_groups`, which splits large groups, and met by place.
    Only narrow rows take part until the last join, by fingerprint.
    """
    keys = rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"))
    sizes = keys.groupBy("_group").agg(F.count("*").alias("_size"))
    before = previous.select(F.col(key).alias("_key"), F.col(out).cast("long").alias("_number"))
    held = materialize_frame(keys.join(sizes, "_group").join(before, "_key", "left"))
    keeps = F.col("_number").isNotNull() & (F.col("_number") <= F.col("_size"))
    kept = held.where(keeps).select("_group", "_key", "_number")

    # All numbers of each group, in pieces so that a large one isn't a single long array.
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"), F.lit(_NUMBERS_PER_ROW))).alias("_first")
    last = F.least(F.col("_first") + _NUMBERS_PER_ROW - 1, "_size")
    numbers = sizes.select("_group", "_size", first).select("_group", F.explode(F.sequence("_first", last)).alias("_number"))
    free = numbers.join(kept, ["_group", "_number"], "left_anti").withColumn("_key", F.unhex(F.sha2(F.col("_number").cast("string"), 256)))
    wanting = held.where(~keeps | F.col("_number").isNull()).select("_group", "_key")

    def counted(narrow: DataFrame) -> DataFrame:
        return number_within_groups(narrow, narrow.select("_group", "_key"), "_group", "_key", "_place", rows_per_task)

    taken = counted(wanting).join(counted(free).select("_group", "_number", "_place"), ["_group", "_place"]).select("_group", "_key", "_number")
    given = kept.unionByName(taken).select(F.col("_key").alias(key), F.col("_number").alias(out))
    return rows.join(given, key)


def carry_serials(earlier: DataFrame, later: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The serials of two feeds that follow each other: listings in both keep theirs.

    Returns one row per listing of either feed: ``old_serial`` and
    ``new_serial``, NULL where it isn't in the earlier or later feed, and the
    staged columns. See :func:`carry_numbers` for when a serial changes.

    A part's texts are the same for each vehicle that it fits. So they are kept
    apart, once each, and listings are narrow rows until the last join.
    """
    texts = [c for c in STAGED_COLUMNS if c not in _PER_VEHICLE]
    sides = [feed.select(*STAGED_COLUMNS, F.lit(is_later).alias("_later")) for is_later, feed in ((False, earlier), (True, later))]
    both = sides[0].unionByName(sides[1]).where(F.col("item_group_id").isNotNull())
    both = both.withColumns({"_row": F.unhex(row_fingerprint(*STAGED_COLUMNS)), "_text": F.unhex(row_fingerprint(*texts))})
    in_feeds = (F.bool_or(~F.col("_later")).alias("_old"), F.bool_or("_later").alias("_new"))
    listings = materialize_frame(both.groupBy("_row", "_text", *_PER_VEHICLE).agg(*in_feeds))
    old, new = (listings.where(feed).select("item_group_id", "_row") for feed in ("_old", "_new"))
    previous = materialize_frame(number_within_groups(old, old, "item_group_id", "_row", rows_per_task=rows_per_task))
    now = carry_numbers(new, previous, "item_group_id", "_row", rows_per_task=rows_per_task)
    serials = previous.select("_row", serial_id().alias("old_serial")).join(now.select("_row", serial_id().alias("new_serial")), "_row", "full")
    rows = listings.join(serials, "_row").join(both.select("_text", *texts).distinct(), "_text")
    return rows.select("old_serial", "new_serial", *STAGED_COLUMNS)


def vehicle_title_listings(staged: DataFrame) -> DataFrame:
    """Titles that start with an integer (a model year): the vehicle listings.

    Each row offers a static and a vehicle title; only titles whose first
    four characters form an integer are kept.
    """
    pairs = staged.select(
        "mpn",
        F.inline(
            F.array(
                F.struct(F.lit("static").alias("variant"), static_title().alias("title")),
                F.struct(F.lit("vehicle").alias("variant"), vehicle_title().alias("title")),
            )
        ),
    )
    return pairs.where(rules.starts_with_integer("title"))


def _link_fields(links: DataFrame, base_url: str) -> DataFrame:
    """The site's own product pages: (mpn, link, vehicle), ``vehicle`` NULL for static pages.

    A page lies three segments below the site (category, type, part), or six
    with year, make and model. Query strings and closing slashes are cut off;
    links of other sites and fragments without a scheme don't count.
    """
    host = re.sub("^https?://(www[.])?|/+$", "", base_url)
    parts = F.split(F.regexp_extract("link", f"(?i)^https?://(?:www[.])?{re.escape(host)}/([^?#]*[^?#/])", 1), "/")
    pages = links.withColumns({"_parts": parts, "link": F.regexp_replace("link", "/*([?#].*)?$", "")})
    vehicle = F.when(F.size("_parts") == 6, F.lower(F.array_join(F.slice("_parts", 4, 3), "/")))
    return pages.where(F.size("_parts").isin(3, 6)).select("link_id", "mpn", "link", vehicle.alias("_vehicle"))


def expand_variants(items: DataFrame, links: DataFrame, base_url: str, carry: Sequence[str] = ()) -> DataFrame:
    """Two listings per item: a static one and a vehicle-specific one.

    ``items`` are staged rows with an ``id``. The static listing has the brand
    title and the part's static page; the vehicle listing has the
    year-make-model title and the page of the same part and vehicle. Of
    several pages in ``links`` the lowest ``link_id`` counts. Where the list
    has no page, the link follows the site's path rule: category, part type
    and part number below ``base_url``, then year, make and model. Both
    listings carry the part type campaign label, and the item columns named in
    ``carry``.
    """
    pages = _link_fields(links, base_url)
    static_links = pages.where("_vehicle IS NULL").groupBy("mpn").agg(F.min_by("link", "link_id").alias("_static_link"))
    # One row per part: broadcast it when measured small, so items of a part
    # listed for thousands of vehicles are not funnelled into one join task.
    static_links, _ = checked_broadcast(static_links)
    vehicle_links = (
        pages.where("_vehicle IS NOT NULL").groupBy("mpn", "_vehicle").agg(F.min_by("link", "link_id").alias("_vehicle_link"))
    )
    vehicle = F.concat_ws("/", *[F.nullif(path_segment(c), F.lit("")) for c in ("Year", "Make", "Model")])
    joined = (
        items.withColumn("_vehicle", vehicle).join(static_links, "mpn", "left").join(vehicle_links, ["mpn", "_vehicle"], "left")
    )
    own_path = [F.coalesce(F.nullif(path_segment(c), F.lit("")), F.lit("parts")) for c in ("CategoryName", "ProType")]
    built = F.concat(F.lit(base_url.rstrip("/") + "/"), F.concat_ws("/", *own_path, path_segment("mpn")))
    static_link = F.coalesce("_static_link", built)
    vehicle_link = F.coalesce("_vehicle_link", F.concat_ws("/", static_link, F.nullif(F.col("_vehicle"), F.lit(""))))
    label = rules.part_type_label("ProType", "certification")

    def listing(variant, title, link):
        return F.struct(F.lit(variant).alias("variant"), title.alias("title"), link.alias("link"), label.alias("label"))

    both = F.array(listing("static", static_title(), static_link), listing("vehicle", vehicle_title(), vehicle_link))
    return joined.select("id", "mpn", *carry, F.inline(both))
