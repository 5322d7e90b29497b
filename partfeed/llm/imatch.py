"""Document fingerprints from terms of medium rarity (I-Match)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import staged

#: Below ln 3, so that texts copied until they are a third of all documents keep their terms.
MIN_IDF, MAX_IDF = 1.0, 9.0
_TERM_BITS = 24
_PART_BITS = _TERM_BITS - 6  # the upper six bits of a term name one of 64 parts of the lexicon
_MARKS = ".,;:!?\"()|\t\n\x0b\f\r"


def _terms(text: Column) -> Column:
    """The distinct words of a text as 24-bit hashes, A-Z lower-cased, without the marks around them."""
    plain = F.translate(text, ascii_uppercase + _MARKS, ascii_lowercase + " " * len(_MARKS))
    return F.array_distinct(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w).bitwiseAND((1 << _TERM_BITS) - 1)))


def lexicon(docs: DataFrame, *, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> DataFrame:
    """The terms of all documents whose inverse document frequency lies in a band.

    The idf is the natural logarithm of all documents over those with the
    term. Common words say little about a text and the rarest are often
    misspelt; both are left out. Terms are 24-bit hashes of words, and words
    with the same hash count as one term.

    Returns one row whose column ``bits`` has a bit for each possible term, in
    numbers of 64 bits: 2 MB, however many documents there are. Null texts have
    no terms. Without documents no bit is set.
    """
    texts = docs.where("text IS NOT NULL").select("text")
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    idf = F.log(docs.select(F.count("*")).scalar() / F.col("n"))
    known = counts.where(idf.between(min_idf, max_idf)).selectExpr("term >> 6 AS at", "1L << int(term & 63) AS bit")
    blank = docs.sparkSession.range(1 << (_TERM_BITS - 6)).selectExpr("id AS at", "0L AS bit")
    numbers = known.union(blank).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    return staged(numbers.agg(F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"].alias("bits")), "lexicon")


def _subset_hashes(terms: Column, otherwise: Column) -> Column:
    """One number for each part of the lexicon that a text has terms of, from its sorted distinct terms.

    The smallest of the part's nested halves that holds a term is the one that
    ends at the next power of two above the part's lowest term; the terms in it
    are hashed in order. Without terms the result is ``otherwise``.
    """
    size = 1 << _PART_BITS
    start = F.struct(*[F.lit(-1).cast("long").alias(n) for n in ("stop", "end")], F.array().cast("array<bigint>").alias("hashes"))

    def add(found: Column, term: Column) -> Column:
        part, hashes = F.shiftright(term, _PART_BITS), found["hashes"]
        half = F.pow(F.lit(2), F.length(F.bin(term.bitwiseAND(F.lit(size - 1))))).cast("long")
        entry = lambda value: part * 65536 + value.bitwiseAND(F.lit(65535))
        first = F.struct(
            (part * size + half).alias("stop"),
            ((part + 1) * size).alias("end"),
            F.array_append(hashes, entry(F.xxhash64(term))).alias("hashes"),
        )
        more = F.struct(
            found["stop"].alias("stop"),
            found["end"].alias("end"),
            F.array_append(F.slice(hashes, 1, F.size(hashes) - 1), entry(F.xxhash64(F.element_at(hashes, -1), term))).alias("hashes"),
        )
        return F.when(term >= found["end"], first).when(term < found["stop"], more).otherwise(found)

    return F.aggregate(terms, start, add, lambda found: F.when(F.size(found["hashes"]) > 0, found["hashes"]).otherwise(otherwise))


def with_fingerprint(texts: DataFrame, terms: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add a fingerprint of the column ``text``: one number for each lexicon subset that it has terms of.

    ``terms`` comes from :func:`lexicon`. The lexicon is dealt at random into
    64 parts, and each part has nested random halves. Of each part the smallest
    half that still holds a term of the text is used: the text's distinct terms
    in it are sorted and hashed together. So long texts are told by few terms
    as well, and an edit changes only the subsets whose terms it touches.

    Every row gets its fingerprint where it is; no row moves, and equal texts
    have equal fingerprints. A text without any term of the lexicon has one
    number, the hash of the whole text; a null text counts as empty. A column
    called ``name`` is replaced.
    """
    bits, whole = "bits", "whole"
    while {bits, whole} & {*texts.columns, name}:
        bits, whole = f"{bits}_", f"{whole}_"
    known = lambda term: F.getbit(F.get(bits, F.shiftright(term, 6).cast("int")), term.bitwiseAND(63).cast("int")) == 1
    unknown = F.array(F.xxhash64(whole).bitwiseAND(65535) + (64 << 16))
    prints = _subset_hashes(F.sort_array(F.filter(_terms(F.col(whole)), known)), unknown).alias(name)
    # Higher-order functions take no subquery directly, so the lexicon passes through a column. Spark merges that
    # column into the expression, and never copies it into rows, if all else is plain columns: explode sees to that.
    plain = texts.select("*", F.explode(F.array(F.coalesce(F.col(text), F.lit("")))).alias(whole))
    columns = [prints if c == name else c for c in texts.columns]
    return plain.withColumn(bits, terms.select("bits").scalar()).select(*columns, *([] if name in texts.columns else [prints]))


def likeness(a: Column, b: Column) -> Column:
    """The share of lexicon subsets on which two fingerprints agree, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each subset."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")
