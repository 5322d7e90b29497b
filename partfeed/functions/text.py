"""Column expressions for the text rules a feed applies to catalogue values.

Every helper takes and returns a ``pyspark.sql.Column`` and is built only from
built-in Spark SQL functions, so it stays inside whole-stage code generation
and never leaves the JVM. NULL inputs give NULL unless a docstring says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


_REGEX_SPECIAL = ".$|()[]{}^?*+\\"

# White space removed by :func:`trim_space`: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\f\r"


def _quoted(sep: str) -> str:
    """A Java regex matching ``sep`` literally.

    A single plain character (or a backslash and a punctuation character)
    keeps Java's fast split path, which avoids the regex engine.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_SPECIAL else sep
    return "\\Q" + sep + "\\E"


def replace_all(x: ColumnOrName, search: str, replacement: str) -> Column:
    """Replace every occurrence of ``search`` in one left-to-right pass."""
    return F.replace(_c(x), F.lit(search), F.lit(replacement))


def split_keep(x: ColumnOrName, sep: str) -> Column:
    """Split at every ``sep``, keeping empty fields, trailing ones included."""
    return F.split(_c(x), _quoted(sep))


def split_drop_trailing(x: ColumnOrName, sep: str) -> Column:
    """Split at every ``sep`` and drop the empty fields at the end.

    This is the classic Java ``String.split`` rule the feed files were made
    with: ``'a,,b,,'`` gives ``['a', '', 'b']``, ``',,'`` gives ``[]`` and
    ``''`` gives ``['']``.
    """
    x = _c(x)
    trimmed = F.rtrim(x, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(x, "(?:" + _quoted(sep) + ")+$", "")
    return (
        F.when(x.isNull(), F.lit(None))
        .when((x != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quoted(sep)))
    )


def field(parts: Column, n: int) -> Column:
    """The ``n``-th field (1-based) of a split result, NULL when absent."""
    return F.get(parts, n - 1)


def is_blank_code(x: ColumnOrName) -> Column:
    """True when a certification or OE number is missing: NULL, '' or 'null'."""
    return F.coalesce(_c(x), F.lit("")).isin("", "null")


def is_unknown_position(x: ColumnOrName) -> Column:
    """True when a position means nothing in a title: NULL, '', 'null', 'N/A'."""
    return F.coalesce(_c(x), F.lit("")).isin("", "null", "N/A")


def title_position(x: ColumnOrName) -> Column:
    """The position and a trailing space, or '' when unknown in a title."""
    x = _c(x)
    return F.when(is_unknown_position(x), F.lit("")).otherwise(F.concat(x, F.lit(" ")))


def capitalize_first(x: ColumnOrName) -> Column:
    """Upper-case the first character only; the rest is unchanged."""
    x = _c(x)
    return F.concat(F.upper(F.left(x, F.lit(1))), F.substring(x, 2, 2147483647))


def slug(x: ColumnOrName) -> Column:
    """Slash, space and dash to '_', then one pass over '___', one over '__'."""
    s = F.translate(_c(x), "/ -", "___")
    return replace_all(replace_all(s, "___", "_"), "__", "_")


def path_segment(x: ColumnOrName) -> Column:
    """A lower-case site path segment: commas removed first, then slugged."""
    return F.lower(slug(replace_all(x, ",", "")))


def form_encode(x: ColumnOrName) -> Column:
    """UTF-8 form encoding: letters, digits and ``.-*_`` stay, space is '+'."""
    return F.url_encode(_c(x))


def trim_space(x: ColumnOrName) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.trim(_c(x), F.lit(WHITE_SPACE))


def empty_to_null(x: ColumnOrName) -> Column:
    """NULL for '', the value otherwise."""
    return F.nullif(_c(x), F.lit(""))


def is_ascii_integer(x: ColumnOrName, *, spaces: bool = False, sign: bool = False) -> Column:
    """True when the text is one or more ASCII digits (NULL for NULL)."""
    pattern = "[0-9]+"
    if sign:
        pattern = "[+-]?" + pattern
    if spaces:
        pattern = " *" + pattern + " *"
    return _c(x).rlike("^" + pattern + "\\z")


def decimal_number(x: ColumnOrName) -> Column:
    """Read plain decimal text such as ' 12', '12.50' or '-.5' as a double.

    Surrounding spaces are allowed; anything else (exponents, 'NaN', 'n/a')
    gives NULL.
    """
    x = _c(x)
    ok = x.rlike("^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\\z")
    return F.when(ok, F.trim(x).try_cast("double"))


def row_fingerprint(*cols: ColumnOrName) -> Column:
    """SHA-256 hex of the values in order, each written as ``length:value``.

    NULL is written as ``-``, so NULL, '' and values split differently across
    columns all give different text, hence different fingerprints.
    """
    null_mark, colon = F.lit("-"), F.lit(":")
    parts = []
    for value in map(_c, cols):
        parts.append(F.when(value.isNull(), null_mark).otherwise(F.concat(F.length(value).cast("string"), colon, value)))
    return F.sha2(F.concat_ws("|", *parts), 256)
