"""Ready-to-run feed jobs over a folder of tables.

Each job takes a Spark session and a folder holding the feed tables as
``<name>.parquet`` (``catalogue``, ``price_list``, ``staged_listings``,
``taxonomy_lines``, ``listing_links``) and returns a DataFrame. Columns are
bound by header name, case-insensitively, and read as text. Jobs that publish
files write them into a new run folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return the files read back, so the result
is computed once. A run that has finished becomes the current one of its job
and replaces the run before it for all readers (:func:`current_feed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.operators import attributes, audit, catalog, categories, fitment, labels, links
from partfeed.operators import pricing, publish, substitutes, titles, variants
from partfeed.sources.taxonomy import parse_taxonomy as parse_category_lines
from partfeed.plans import feeds
from partfeed.plans.publish import publish_feed as publish_plan
from partfeed.plans.stage import stage_feed as stage_plan
from partfeed.plans.variant_feed import variant_feed as variant_feed_plan
from partfeed.session import job_dir, run_dir
from partfeed.sources.manifest import current_run, record_run
from partfeed.sources import read_delimited, read_table, select_text_columns, write_delimited
from partfeed.schema import (
    CATALOGUE_COLUMNS,
    CATALOGUE_EXTRA_COLUMNS,
    PRICE_COLUMNS,
    STAGED_COLUMNS,
    TABLE_NAMES,
)

# Site root of the product pages the link jobs point at.
SITE_BASE_URL = "https://www.partsyard.example"
# The outputs of a feed run: a folder for each.
STAGED, PUBLISHED = "staged", "published"


# --- inputs ---------------------------------------------------------------

def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's 15 feed columns plus OE number and popularity, as text."""
    df = read_table(spark, data_dir, "catalogue")
    return select_text_columns(df, CATALOGUE_COLUMNS + CATALOGUE_EXTRA_COLUMNS)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price file's part number, price and stock flag, as text."""
    return select_text_columns(read_table(spark, data_dir, "price_list"), PRICE_COLUMNS)


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 staged-feed columns, bound by header name, as text."""
    return select_text_columns(read_table(spark, data_dir, "staged_listings"), STAGED_COLUMNS)


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed shopping category list (category_id, category_path)."""
    lines = select_text_columns(read_table(spark, data_dir, "taxonomy_lines"), ["value"])
    return parse_category_lines(lines)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing links: link id, part number and link text."""
    df = read_table(spark, data_dir, "listing_links")
    return df.select(F.col("link_id").cast("bigint"), F.col("mpn").cast("string"), F.col("link").cast("string"))


def load_product_pages(spark, data_dir):
    """The pages of listed parts: those of the catalogue's parts, then those of the staged parts."""
    own = read_table(spark, data_dir, "product_links")
    return load_links(spark, data_dir).unionByName(
        own.select(F.col("link_id").cast("bigint"), F.col("mpn").cast("string"), F.col("link").cast("string"))
    )


def load_popularity(spark, data_dir):
    """Popularity flags by part number, from the catalogue and from the best-seller list."""
    sellers = read_table(spark, data_dir, "best_sellers").select(F.col("mpn").alias("PartNumber"), "popular")
    return load_catalogue(spark, data_dir).select("PartNumber", "popular").unionByName(sellers)


def _listable(spark, data_dir):
    return catalog.listable(load_catalogue(spark, data_dir).select(*CATALOGUE_COLUMNS))


def _fitment(spark, data_dir):
    return fitment.fitment_rows(_listable(spark, data_dir))


# --- catalogue and fitment --------------------------------------------------

def distinct_catalogue(spark, data_dir):
    """The 15 feed columns of the catalogue with exact duplicate listings removed."""
    return catalog.distinct_catalogue(load_catalogue(spark, data_dir))


def listable_parts(spark, data_dir):
    """Catalogue listings that can be advertised: an image and a part type other than a bare wheel."""
    return catalog.listable_parts(load_catalogue(spark, data_dir))


def fitment_rows(spark, data_dir):
    """Listable listings expanded to one row per fitted vehicle entry, condition recoded, distinct."""
    return _fitment(spark, data_dir)


def _expanded(spark, data_dir, keep):
    """Listable listings expanded per fitment entry, not de-duplicated."""
    listable = _listable(spark, data_dir).withColumn("condition", rules.condition_out("condition"))
    return fitment.expand_fitment(listable, keep=keep)


def engine_labels(spark, data_dir):
    """Each engine code found in fitment entries, split into liters and cylinders, with its label."""
    engines = _expanded(spark, data_dir, ("PartNumber",)).select("Engine")
    return fitment.engine_labels(engines).select("Engine", "Liter", "Cylinders", "engine_label")


def normalize_condition(spark, data_dir):
    """Each catalogue condition and the feed's value for it (remanufactured becomes refurbished)."""
    return catalog.normalize_condition(load_catalogue(spark, data_dir))


def fitment_summary(spark, data_dir):
    """Per part, the sorted sub-models and engine labels it fits, as used in descriptions."""
    rows = fitment.expand_fitment(_listable(spark, data_dir), keep=("PartNumber",))
    return fitment.fitment_summary(rows)


def vehicle_keys(spark, data_dir):
    """Each fitment row's part and (year, make, model) vehicle key; NULL for short entries."""
    return fitment.vehicle_keys(fitment.fitment_row_keys(_listable(spark, data_dir)))


def parts_per_vehicle(spark, data_dir):
    """How many distinct listable parts, and fitment rows, fit each vehicle."""
    return fitment.parts_per_vehicle(fitment.fitment_row_keys(_listable(spark, data_dir)))


# --- attributes and prices --------------------------------------------------

def priced_parts(spark, data_dir):
    """Distinct price and stock rows of listable parts; unpriced parts drop out of the feed."""
    return pricing.priced_parts(_listable(spark, data_dir), load_prices(spark, data_dir))


def normalize_brand(spark, data_dir):
    """The published brand per (brand, condition, make): merged spellings, make for refurbished parts, encoded."""
    return attributes.normalize_brand(_expanded(spark, data_dir, ("Brand", "condition")))


def product_type_paths(spark, data_dir):
    """The 'Category > Sub-category > Type > Part' path of each listable part."""
    return attributes.product_type_paths(_listable(spark, data_dir))


def fitment_descriptions(spark, data_dir):
    """Descriptions extended with the sub-models and engines a part fits, and its certification."""
    listable = _listable(spark, data_dir)
    summary = fitment.fitment_summary(fitment.expand_fitment(listable, keep=("PartNumber",)))
    return attributes.fitment_descriptions(fitment.with_fitment(listable), summary)


def certification_text(spark, data_dir):
    """Each certification code and the wording shoppers see."""
    return attributes.certification_wording(load_catalogue(spark, data_dir))


def price_conflicts(spark, data_dir):
    """Parts whose price file holds several distinct price or stock rows, which multiply feed rows."""
    return pricing.price_conflicts(load_prices(spark, data_dir))


def unpriced_parts(spark, data_dir):
    """Listable parts missing from the price file, with how many listings each has."""
    listings = catalog.listing_keys(_listable(spark, data_dir), ["PartNumber"])
    return pricing.unpriced_parts(listings, load_prices(spark, data_dir))


# --- the two feed stages ----------------------------------------------------

def _read_output(spark, run, output, columns=None):
    return read_delimited(spark, f"{run}/{output}", columns=columns, escape_breaks=output == STAGED)


def _write_and_reread(spark, df, run, output):
    """Write an output of a run, read it back and report its counts.

    Staged files are there for the next stage, which reads them line by line.
    Published files go to merchants' own readers and keep their line breaks. A
    listing's text is repeated for each vehicle that it fits, so all are compressed.
    """
    write_delimited(df, f"{run}/{output}", escape_breaks=output == STAGED, compression="gzip")
    back = _read_output(spark, run, output, df.columns)
    return back, audit.report_counts(back, f"{output} feed")


def _finish(spark, run, counts):
    """Make a run current; ``counts`` has the counts of each of its outputs."""
    folder, _, name = run.rpartition("/")
    record_run(spark, folder, name, {output: c["n_rows"] for output, c in counts.items()})


def _publish(spark, df, job, data_dir, output=PUBLISHED):
    """Write a job's only output as the job's current run and return it read back."""
    out = run_dir(spark, job, data_dir)
    back, counts = _write_and_reread(spark, df, out, output)
    _finish(spark, out, {output: counts})
    return back


def current_feed(spark, data_dir, job="feed_refresh", output=PUBLISHED):
    """An output of the newest finished run of a job over ``data_dir``.

    Runs that are still writing, or ended before they were complete, are never seen.
    """
    folder = job_dir(spark, job, data_dir)
    run = current_run(spark, folder)
    if run is None:
        raise ValueError(f"{job} has no finished run over {data_dir} yet")
    return _read_output(spark, f"{folder}/{run.run}", output)


def stage_feed(spark, data_dir):
    """Stage the feed, write it as '^'-separated files, report its counts."""
    staged = stage_plan(load_catalogue(spark, data_dir), load_prices(spark, data_dir))
    return _publish(spark, staged, "stage_feed", data_dir, STAGED)


def publish_feed(spark, data_dir):
    """Publish the staged listings with ids and categories; write and count."""
    published = publish_plan(load_staged(spark, data_dir), load_categories(spark, data_dir))
    return _publish(spark, published, "publish_feed", data_dir)


def _refresh(spark, data_dir, job="feed_refresh", prices=None, **stage_options):
    """The feed after both stages, and the counts reported for each."""
    out = run_dir(spark, job, data_dir)
    prices = load_prices(spark, data_dir) if prices is None else prices
    staged = stage_plan(load_catalogue(spark, data_dir), prices, **stage_options)
    staged, staged_counts = _write_and_reread(spark, staged, out, STAGED)
    published = publish_plan(staged, load_categories(spark, data_dir), more=staged.columns[len(STAGED_COLUMNS):])
    published, counts = _write_and_reread(spark, published, out, PUBLISHED)
    both = {STAGED: staged_counts, PUBLISHED: counts}
    _finish(spark, out, both)
    return published, both


def feed_refresh(spark, data_dir, prices=None):
    """Both stages end to end, the staged files written between them; ``prices`` may replace the price file."""
    return _refresh(spark, data_dir, prices=prices)[0]


def wheel_feed(spark, data_dir):
    """Both stages for the wheels that the main feed leaves out, with vehicle-specific wheel titles."""
    return _refresh(
        spark, data_dir, "wheel_feed",
        choose=catalog.wheels, listing_values=titles.wheel_build(), more=titles.wheel_title_columns(),
    )[0]


def year_range_feed(spark, data_dir):
    """The published feed with one listing per run of model years; written and counted."""
    published = publish_plan(load_staged(spark, data_dir), load_categories(spark, data_dir))
    return _publish(spark, feeds.year_range_feed(published), "year_range_feed", data_dir)


def feed_changes(spark, data_dir, earlier_prices=None, later_prices=None):
    """Listings to add and to withdraw when the price file changes; each file is by default the current one."""
    earlier, later = (load_prices(spark, data_dir) if prices is None else prices for prices in (earlier_prices, later_prices))
    return feeds.price_changes(load_catalogue(spark, data_dir), load_categories(spark, data_dir), earlier, later)


def price_refresh(spark, data_dir, earlier_prices, later_prices=None):
    """The feed after a price change, made from the current feed by the changes alone.

    The current feed must be that of ``earlier_prices``. The result is written as its next run.
    """
    before = current_feed(spark, data_dir)
    changes = feed_changes(spark, data_dir, earlier_prices, later_prices)
    return _publish(spark, feeds.apply_changes(before, changes), "feed_refresh", data_dir)


def stage_counts(spark, data_dir):
    """Row and distinct part counts after fitment, staging and publishing."""
    _, counts = _refresh(spark, data_dir)
    rows = [(stage, c["n_rows"], c["n_parts"]) for stage, c in counts.items()]
    fitted = audit.feed_counts(fitment.fitment_row_keys(_listable(spark, data_dir)), "PartNumber")
    return fitted.select(F.lit("listable_fitment").alias("stage"), "n_rows", "n_parts").unionByName(
        spark.createDataFrame(rows, "stage string, n_rows bigint, n_parts bigint")
    )


def feed_counts(spark, data_dir):
    """Row count and distinct part count of the staged feed, the load check of each run."""
    return audit.feed_counts(load_staged(spark, data_dir), "mpn")


def feed_file_round_trip(spark, data_dir):
    """Write the staged listings as '^'-separated text and read them back."""
    return _publish(spark, load_staged(spark, data_dir), "feed_file_round_trip", data_dir, STAGED)


def csv_profile(spark, data_dir):
    """Every column's name, position and type, and each table's row count, for the feed inputs."""
    return audit.profile_tables({name: read_table(spark, data_dir, name) for name in TABLE_NAMES})


# --- categories -------------------------------------------------------------

def parse_taxonomy(spark, data_dir):
    """The shopping category list parsed into ids and paths, junk lines skipped."""
    return load_categories(spark, data_dir)


def taxonomy_matches(spark, data_dir):
    """Every category whose path contains each part type: the matches behind categorisation."""
    return categories.taxonomy_matches(load_staged(spark, data_dir), load_categories(spark, data_dir))


def term_category_lookup(spark, data_dir):
    """For each part type, sub-category or category term, the lowest-numbered category containing it."""
    return categories.term_category_lookup(load_staged(spark, data_dir), load_categories(spark, data_dir))


def assign_category(spark, data_dir):
    """Each staged listing's shopping category: part type, then sub-category, then category, else '888'."""
    staged = load_staged(spark, data_dir).select("mpn", "ProType", "SubCategoryName", "CategoryName")
    return categories.assign_category(staged, load_categories(spark, data_dir))


def category_counts(spark, data_dir):
    """Listable listings and parts per assigned shopping category."""
    raw = _listable(spark, data_dir)
    listings = catalog.listing_keys(raw, ["PartNumber", "ProductType", "SubCategoryName", "CategoryName"])
    return categories.category_counts(listings, load_categories(spark, data_dir), terms_from=raw)


def category_tier_counts(spark, data_dir):
    """How many cleaned feed rows take their category from each tier or the default."""
    staged = load_staged(spark, data_dir)
    return categories.category_tier_counts(
        publish.dedupe_listings(staged), load_categories(spark, data_dir), terms_from=staged
    )


# --- publishing steps -------------------------------------------------------

def truncate_descriptions(spark, data_dir):
    """Descriptions cut to the 5,000 characters shopping feeds accept."""
    return publish.truncate_descriptions(load_staged(spark, data_dir).select("mpn", "description"))


def availability_wording(spark, data_dir):
    """Each stock flag, its feed wording, and how many staged rows carry it."""
    return publish.availability_wording(load_staged(spark, data_dir))


def dedupe_listings(spark, data_dir):
    """Staged rows after truncation and stock wording, with rows made identical collapsed."""
    return publish.dedupe_listings(load_staged(spark, data_dir))


def listing_ids(spark, data_dir):
    """Cleaned, de-duplicated listings with a stable id derived from their values."""
    return publish.with_listing_ids(publish.dedupe_listings(load_staged(spark, data_dir)))


def sanitize_feed(spark, data_dir):
    """Image links forced to https and product type paths escaped for the feed markup."""
    return publish.sanitize(load_staged(spark, data_dir).select("mpn", "ImageURL", "product_type"))


def substitute_parts(spark, data_dir):
    """For each sold-out part and vehicle, the cheapest part in stock that fits in its place."""
    return substitutes.substitute_parts(load_staged(spark, data_dir))


# --- titles -----------------------------------------------------------------

def infer_position(spark, data_dir):
    """Each listing's position, overridden by the vehicle side its description names."""
    return titles.infer_position(load_catalogue(spark, data_dir))


def vehicle_titles(spark, data_dir):
    """Year-make-model titles of staged listings, and the title with the part number placed by condition."""
    return titles.vehicle_titles(load_staged(spark, data_dir))


def static_titles(spark, data_dir):
    """Vehicle-independent brand titles with the interchange number."""
    return titles.static_titles(load_staged(spark, data_dir))


def part_number_titles(spark, data_dir):
    """Titles led by the part and OE numbers, with the capitalised position when known."""
    return titles.part_number_titles(load_catalogue(spark, data_dir))


def clean_titles(spark, data_dir):
    """Descriptions tidied into sentence-case titles."""
    return titles.clean_titles(load_catalogue(spark, data_dir))


def wheel_titles(spark, data_dir):
    """Vehicle wheel titles with material and rim size, for the wheels the main feed leaves out."""
    return titles.wheel_titles(load_catalogue(spark, data_dir))


# --- links and labels -------------------------------------------------------

def normalize_gtin(spark, data_dir):
    """Barcodes padded to 8 or 12 digits, and their company prefix."""
    return links.normalize_gtin(load_catalogue(spark, data_dir))


def sku_ids(spark, data_dir):
    """Dash-joined SKU ids from part number, part type and position."""
    return links.sku_ids(load_catalogue(spark, data_dir))


def slugify_columns(spark, data_dir):
    """Key attribute values in the four spellings used in links and ids."""
    return links.slugify_columns(load_catalogue(spark, data_dir))


def url_paths(spark, data_dir):
    """Lower-case site paths category/type/position/part for each listing."""
    return links.url_paths(load_catalogue(spark, data_dir))


def link_segments(spark, data_dir):
    """Form-encoded attribute values and the optional position link segment."""
    return links.link_segments(load_catalogue(spark, data_dir))


def rewrite_links(spark, data_dir):
    """Mobile links, link depth and vehicle and static product-page links of each listing link."""
    return links.rewrite_links(load_links(spark, data_dir), SITE_BASE_URL)


def part_type_labels(spark, data_dir):
    """The campaign label of each part type and certification."""
    return labels.part_type_labels(load_staged(spark, data_dir))


def price_band_labels(spark, data_dir):
    """The campaign price band of each staged price."""
    return labels.price_band_labels(load_staged(spark, data_dir))


def popular_labels(spark, data_dir):
    """Part type labels with best sellers relabelled 'popular'."""
    return labels.popular_labels(load_catalogue(spark, data_dir))


def campaign_labels(spark, data_dir):
    """Both campaign labels (type or popularity, and price band) of every priced listable part."""
    return labels.campaign_labels(load_catalogue(spark, data_dir), load_prices(spark, data_dir))


# --- variants ---------------------------------------------------------------

def collect_years(spark, data_dir):
    """Staged listings that differ only in model year, merged with their sorted years."""
    return variants.collect_years(load_staged(spark, data_dir))


def year_ranges(spark, data_dir):
    """Each listing group's model years compressed into runs such as 2001-2003."""
    return variants.year_ranges(load_staged(spark, data_dir))


def number_group_items(spark, data_dir):
    """Serial ids group_01, group_02, ... for the distinct listings of each item group."""
    return variants.number_group_items(load_staged(spark, data_dir))


def vehicle_title_listings(spark, data_dir):
    """The vehicle-specific titles of staged listings: those starting with an integer."""
    return variants.vehicle_title_listings(load_staged(spark, data_dir))


def expand_variants(spark, data_dir):
    """Static and vehicle listing of every cleaned, identified staged item."""
    items = publish.with_listing_ids(publish.dedupe_listings(load_staged(spark, data_dir)))
    return variants.expand_variants(items, load_product_pages(spark, data_dir), SITE_BASE_URL)


def variant_feed(spark, data_dir):
    """The advertising feed: both variants of each item with titles, links,
    mobile and product-page links, campaign labels (popularity, price band)
    and serials."""
    return variant_feed_plan(
        load_staged(spark, data_dir), load_product_pages(spark, data_dir), load_popularity(spark, data_dir), SITE_BASE_URL
    )
