"""Column layouts of the feed tables, in their published order."""

# The 15 catalogue columns a feed is built from.
CATALOGUE_COLUMNS = (
    "PartNumber", "ProductType", "Brand", "CategoryName", "Description", "ImageURL",
    "ItemLevelGTIN", "Position", "SubCategoryName", "Fitment", "Price_Primary", "skuid",
    "certification", "Partslink", "condition",
)

# Caller-supplied catalogue columns used only by titles and labels.
CATALOGUE_EXTRA_COLUMNS = ("OENumber", "popular")

# The five fields of a fitment entry 'Year/Make/Model/SubModel/Liter-Cylinders'.
FITMENT_FIELDS = ("Year", "Make", "Model", "SubModel", "Engine")

# One row per listing and fitted vehicle entry.
FITMENT_ROW_COLUMNS = (
    "PartNumber", "ProductType", "Brand", "CategoryName", "Description", "ImageURL",
    "ItemLevelGTIN", "Position", "SubCategoryName", "Price_Primary", "condition", "skuid",
    "certification", "Partslink",
) + FITMENT_FIELDS

PRICE_COLUMNS = ("PartNumber", "Price", "availability")

# The staged feed: one row per priced part and fitted vehicle year.
STAGED_COLUMNS = (
    "Partslink", "Position", "Year", "Make", "Model", "condition", "gtin", "CategoryName",
    "SubCategoryName", "ProType", "description", "ImageURL", "availability", "price",
    "product_type", "brand", "mpn", "item_group_id", "certification", "Engine",
)

# The published feed: an id, the staged columns and the shopping category.
PUBLISHED_COLUMNS = ("id",) + STAGED_COLUMNS + ("google_product_category",)

# Staged columns that identify one listing across its model years.
YEAR_GROUP_COLUMNS = (
    "CategoryName", "Partslink", "Position", "Make", "Model", "condition", "gtin",
    "description", "ImageURL", "availability", "price", "product_type", "certification",
    "brand", "mpn", "item_group_id", "ProType", "Engine",
)

# Terms tried in order when assigning a shopping category to a staged row.
STAGED_CATEGORY_TERMS = ("ProType", "SubCategoryName", "CategoryName")
DEFAULT_CATEGORY = "888"

TABLE_NAMES = (
    "catalogue", "price_list", "staged_listings", "taxonomy_lines", "listing_links",
    "stream_lines",
)
