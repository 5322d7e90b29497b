"""The feed's business rules, as ordered Spark ``CASE`` chains.

The word lists below are the feed's own wording and must be kept exactly:
search engines and shopping channels match on these strings. Each rule is a
pure column expression, so the same rule serves every table it applies to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partfeed.functions.text import (
    ColumnOrName,
    _c,
    decimal_number,
    is_ascii_integer,
    is_blank_code,
    replace_all,
)

# Condition spellings recoded to the feed's 'refurbished' value.
REMANUFACTURED_SPELLINGS = ("Remanufactured", "remanufactured")

# Condition spellings whose brand is replaced by the vehicle make.
REFURBISHED_SPELLINGS = ("Refurbished", "refurbished")

# Combined brand spellings merged into one brand, applied in this order.
BRAND_MERGES = (
    ("Platinum Plus, Platinum Pro", "Platinum Plus"),
    ("Platinum Plus, Diamond Standard", "Platinum Plus"),
)

# Certification codes and their display text; other values pass through.
CERTIFICATION_TEXT = (
    ("NSF", "NSF Certified"),
    ("CAPA", "CAPA Certified"),
    ("NSF, CAPA", "NSF/CAPA Certified"),
)

# Stock flags and their availability wording; anything else is a preorder.
AVAILABILITY_TEXT = (("Y", "in stock"), ("N", "out of stock"))
AVAILABILITY_DEFAULT = "preorder"

# Campaign labels by part type, first match wins. Each entry is
# (how the part type is tested, the text, the label). 'contains' is a
# case-sensitive substring test, 'equals' an exact one, and 'contains_not'
# a substring test that excludes the exact text given as a fourth item.
PART_TYPE_LABEL_RULES = (
    ("contains", "Fuel Tank", "Fuel Tanks"),
    ("contains", "A/C Condenser", "A/C Condensers"),
    ("contains", "Grille", "Grilles"),
    ("contains", "Hood", "Hood"),
    ("contains", "Bumper Cover", "Bumper Covers"),
    ("contains_not", "Wheel", "Wheels", "Wheel Cover"),
    ("equals", "Wheel Cover", "Wheel Covers"),
    ("contains", "Tail Light", "Tail Lights"),
    ("contains", "Headlight", "Headlights"),
    ("contains", "Bumper", "Bumpers"),
    ("contains", "Fender", "Fenders"),
    ("contains", "Mirror", "Mirrors"),
)
# Certification that labels a part 'Certified' before any part type rule.
CERTIFIED_LABEL_CERTIFICATION = "NSF/CAPA Certified"
# Label for part types no rule matches, certified or not.
PART_TYPE_LABEL_DEFAULT = "Certified"

# Vehicle sides named in descriptions, lower case, first match wins.
SIDE_PHRASES = (
    ("front passenger side", "Front passenger side"),
    ("rear passenger side", "Rear passenger side"),
    ("rear driver side", "Rear driver side"),
    ("front driver side", "Front driver side"),
    ("driver or passenger side", "Driver or passenger side"),
    ("driver side or passenger side", "Driver or passenger side"),
    ("driver and passenger side", "Driver and passenger side"),
    ("passenger side", "Passenger side"),
    ("driver side", "Driver side"),
)

# Price band upper bounds (inclusive) and labels; above the last is '>200'.
PRICE_BANDS = ((100.0, "<100"), (200.0, "<200"))
PRICE_BAND_ABOVE = ">200"

# Wheel material words that mean aluminium (case-sensitive).
ALUMINIUM_WORDS = ("Aluminum", "aluminum", "Alluminum")

# Flag value that marks a best seller, and the label it forces.
POPULAR_FLAG = "popular"


def condition_out(condition: ColumnOrName) -> Column:
    """'refurbished' for the remanufactured spellings; other conditions unchanged."""
    c = _c(condition)
    return F.when(c.isin(*REMANUFACTURED_SPELLINGS), F.lit("refurbished")).otherwise(c)


def merged_brand(brand: ColumnOrName) -> Column:
    """The brand with combined spellings merged, in the listed order."""
    b = _c(brand)
    for search, target in BRAND_MERGES:
        b = replace_all(b, search, target)
    return b


def feed_brand(brand: ColumnOrName, condition: ColumnOrName, make: ColumnOrName) -> Column:
    """Merged brand, or the make for refurbished parts, form-encoded.

    A missing brand (NULL or '') becomes '&', so it is published as '%26'.
    """
    chosen = F.when(_c(condition).isin(*REFURBISHED_SPELLINGS), _c(make)).otherwise(
        merged_brand(brand)
    )
    return F.url_encode(F.coalesce(F.nullif(chosen, F.lit("")), F.lit("&")))


def make_brand(make: ColumnOrName) -> Column:
    """The feed brand of a refurbished part: its vehicle make, encoded."""
    return F.url_encode(F.coalesce(F.nullif(_c(make), F.lit("")), F.lit("&")))


def certification_text(certification: ColumnOrName) -> Column:
    """Display text for the known certification codes; other values unchanged."""
    c = _c(certification)
    out = F
    for code, text in CERTIFICATION_TEXT:
        out = out.when(c == F.lit(code), F.lit(text))
    return out.otherwise(c)


def availability_text(availability: ColumnOrName) -> Column:
    """Feed wording for a stock flag; anything but 'Y' or 'N' is a preorder."""
    a = _c(availability)
    out = F
    for flag, text in AVAILABILITY_TEXT:
        out = out.when(a == F.lit(flag), F.lit(text))
    return out.otherwise(F.lit(AVAILABILITY_DEFAULT))


def product_type_path(category, sub_category, product_type, part_number) -> Column:
    """'Category > Sub > Type > Part', NULL when any part is NULL."""
    sep = F.lit(" > ")
    return F.concat(_c(category), sep, _c(sub_category), sep, _c(product_type), sep, _c(part_number))


def fitment_description(description, certification, sub_models, engines) -> Column:
    """Extend a description with the sub-models and engines a part fits."""
    d, cert = _c(description), _c(certification)
    plain = F.concat(
        d, F.lit(". It fits sub-model(s) ("), _c(sub_models), F.lit(") and ("),
        _c(engines), F.lit(") engine(s)."),
    )
    certified = F.concat(
        d, F.lit(". It fits sub-model(s) ("), _c(sub_models), F.lit(") and a ("),
        _c(engines), F.lit(") engine(s). It is "), cert, F.lit(" certified."),
    )
    return F.when(is_blank_code(cert), plain).otherwise(certified)


def engine_label(liter: ColumnOrName, cylinders: ColumnOrName) -> Column:
    """'4C 2.4L ' from liters and cylinders; trailing space kept."""
    return F.concat(_c(cylinders), F.lit("C "), _c(liter), F.lit("L "))


def part_type_label(part_type: ColumnOrName, certification: ColumnOrName) -> Column:
    """Campaign label of a part type: NULL type gives NULL, then the ordered rules."""
    pt, cert = _c(part_type), _c(certification)
    out = F.when(pt.isNull(), F.lit(None).cast("string")).when(
        cert == F.lit(CERTIFIED_LABEL_CERTIFICATION), F.lit(PART_TYPE_LABEL_DEFAULT)
    )
    for rule in PART_TYPE_LABEL_RULES:
        kind, text, label = rule[0], rule[1], rule[2]
        if kind == "contains":
            cond = pt.contains(text)
        elif kind == "equals":
            cond = pt == F.lit(text)
        else:
            cond = pt.contains(text) & (pt != F.lit(rule[3]))
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(PART_TYPE_LABEL_DEFAULT))


def price_band(price: ColumnOrName) -> Column:
    """'<100', '<200' or '>200' for a decimal price (bounds inclusive); NULL otherwise."""
    v = decimal_number(price)
    exact = F.when(v.isNotNull(), F.trim(_c(price)).try_cast("decimal(38,18)"))
    out = F
    for bound, label in PRICE_BANDS:
        # A double can't tell a price just above a bound from the bound; it serves for those too large to be exact.
        out = out.when(F.coalesce(exact <= F.lit(bound).cast("decimal(38,18)"), v <= F.lit(bound)), F.lit(label))
    return out.when(v.isNotNull(), F.lit(PRICE_BAND_ABOVE))


def popular_label(label: ColumnOrName, popular: ColumnOrName) -> Column:
    """'popular' when the flag is exactly 'popular', else the given label."""
    return F.when(_c(popular) == F.lit(POPULAR_FLAG), F.lit(POPULAR_FLAG)).otherwise(_c(label))


def inferred_position(description: ColumnOrName, position: ColumnOrName) -> Column:
    """The side named in a description (case-insensitive, first match), else the position."""
    d = _c(description)
    low = F.lower(d)
    out = F.when(d.isNull(), F.lit(None).cast("string"))
    for phrase, side in SIDE_PHRASES:
        out = out.when(low.contains(phrase), F.lit(side))
    return out.otherwise(_c(position))


def normalized_gtin(gtin: ColumnOrName) -> Column:
    """Digits-only barcodes padded to 8 (under 8 digits) or 12 (9 to 11)."""
    g = _c(gtin)
    n = F.length(g)
    return (
        F.when(~F.coalesce(is_ascii_integer(g), F.lit(False)), F.lit(None).cast("string"))
        .when(n < 8, F.lpad(g, 8, "0"))
        .when(n.between(9, 11), F.lpad(g, 12, "0"))
        .otherwise(g)
    )


def wheel_material(description: ColumnOrName) -> Column:
    """'Aluminium' when the first ';' field names aluminium, else 'Steel'."""
    head = F.substring_index(_c(description), ";", 1)
    cond = None
    for word in ALUMINIUM_WORDS:
        cond = head.contains(word) if cond is None else (cond | head.contains(word))
    return F.when(cond, F.lit("Aluminium")).when(~cond, F.lit("Steel"))


def starts_with_integer(title: ColumnOrName) -> Column:
    """True when the first four characters (or fewer) are a signed integer."""
    return F.coalesce(F.left(_c(title), F.lit(4)).rlike("^[+-]?\\p{Nd}+\\z"), F.lit(False))
