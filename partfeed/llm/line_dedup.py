"""Passages of lines that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, staged

MIN_WORDS = 50
_CHUNKS_PER_PASSAGE = 6
_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hashes
_MASK = (1 << 64) - 1


@dataclass
class Chunked:
    """The lines of a text that have words, cut into chunks."""

    lines: list[bytes]
    places: list[int]  # line numbers in the text
    words: list[int]  # words before each line, and in all
    starts: list[int]  # first line of each chunk, and the number of lines

    def chunk(self, i: int) -> bytes:
        return b"\n".join(self.lines[self.starts[i] : self.starts[i + 1]])

    def size(self, i: int) -> int:
        return self.words[self.starts[i + 1]] - self.words[self.starts[i]]


def cut(text: bytes, min_words: int) -> Chunked:
    """Cut a text where a rolling hash over the hashes of two lines is low.

    A boundary depends on the two lines beside it alone, so it is found again
    wherever they stand together. The longer a line, the likelier it is to be
    cut off: chunks have about a sixth of ``min_words`` words, and a line with
    that many is always a chunk of its own. Equal lines in a row are cut apart,
    since nothing in them could tell one boundary from the next.
    """
    numbered = [(i, line, n) for i, line in enumerate(text.split(b"\n")) if (n := len(line.split()))]
    starts, before, longest = [], 0, 0
    for i, (_, line, n) in enumerate(numbered):
        h = xxhash.xxh3_64_intdigest(line)
        rolled = (before * _BASE + h) & _MASK
        if i == 0 or h == before or rolled * min_words < max(longest, n) * _CHUNKS_PER_PASSAGE << 64:
            starts.append(i)
        before, longest = h, n
    return Chunked(
        [line for _, line, _ in numbered],
        [i for i, _, _ in numbered],
        [0, *accumulate(n for _, _, n in numbered)],
        [*starts, len(numbered)],
    )


def seeds(text: Chunked, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Hash, first chunk and number of chunks of what may be the core of a repeated passage.

    These are two chunks in a row, and single chunks with half the words of a
    passage; one common short line is no seed.
    """
    before = 0
    for i in range(len(text.starts) - 1):
        h = xxhash.xxh3_64_intdigest(text.chunk(i))
        if i:
            yield ((before * _BASE + h) & _MASK) - (1 << 63), i - 1, 2
        if 2 * text.size(i) >= min_words:
            yield h - (1 << 63), i, 1
        before = h


def _kept_passages(pieces: list[dict]) -> Iterator[bytes]:
    """Join the pieces that follow each other in one kept document."""
    run, last = [], None
    for p in sorted(pieces, key=lambda p: (p["kept_id"], p["kept_version"], p["chunk"])):
        at = (p["kept_id"], p["kept_version"], p["chunk"] - 1)
        if run and at != last:
            yield b"\n".join(run)
            run = []
        run.append(p["lines"])
        last = (*at[:2], p["chunk"])
    if run:
        yield b"\n".join(run)


def _own_repeats(text: Chunked, min_words: int) -> Iterator[int]:
    """The lines of passages that stand earlier in the same text, of which one copy stays whole."""
    latest, compared = {}, {}
    for h, chunk, _ in seeds(text, min_words):
        here = text.starts[chunk]
        there = latest.get(h)
        latest[h] = here
        if there is None or compared.get(here - there, 0) > here:
            continue
        shift = here - there
        first, end = _match(text, text.lines, here, shift)
        compared[shift] = end
        if text.words[end] - text.words[first] >= min_words:
            stays = first - shift  # copies can overlap, as in a line repeated many times
            while text.words[stays] - text.words[first - shift] < min_words:
                stays += 1
            yield from range(max(first, stays), end)


def _match(text: Chunked, lines: list[bytes], here: int, shift: int) -> tuple[int, int]:
    """Grow a match line by line in both directions; line ``i`` of the text meets line ``i - shift`` of ``lines``."""
    first = end = here
    while first > max(0, shift) and text.lines[first - 1] == lines[first - 1 - shift]:
        first -= 1
    while end < min(len(text.lines), len(lines) + shift) and text.lines[end] == lines[end - shift]:
        end += 1
    return first, end


def without_passages(text: str, kept: list[bytes], min_words: int) -> str:
    """The text without its passages of ``min_words`` words or more that stand in ``kept`` or earlier in itself.

    Equal seeds bring the text and a kept passage in line. From there the
    match grows as long as the bytes agree.
    """
    raw = text.encode("utf-8")
    own = cut(raw, min_words)
    others = [cut(k, min_words) for k in kept]
    meeting: dict[int, dict[int, int]] = {}
    for k, other in enumerate(others):
        for h, chunk, _ in seeds(other, min_words):
            meeting.setdefault(h, {}).setdefault(k, other.starts[chunk])
    gone, compared = set(_own_repeats(own, min_words)), {}
    for h, chunk, _ in seeds(own, min_words):
        here = own.starts[chunk]
        for k, there in meeting.get(h, {}).items():
            if compared.get((k, here - there), 0) > here:
                continue
            first, end = _match(own, others[k].lines, here, here - there)
            compared[k, here - there] = end
            if own.words[end] - own.words[first] >= min_words:
                gone.update(range(first, end))
    places = {own.places[i] for i in gone}
    return b"\n".join([line for i, line in enumerate(raw.split(b"\n")) if i not in places]).decode("utf-8")


def dedup_lines(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that stand elsewhere too.

    Returns ``docs`` with the shortened ``text`` and, where the column exists,
    ``n_chars`` brought in line; no row is dropped. The document with the
    lowest ``doc_id`` keeps the first copy of a passage; all others go.

    Texts are cut into chunks of lines at boundaries that their content
    defines (:func:`cut`), and chunks that more than one document has are
    found by hash. The kept document's chunks, with those beside them,
    are brought to each document that repeats them. There the match is
    extended line by line and compared byte for byte, and goes if it has
    ``min_words`` words. Common short lines stay where what surrounds them
    differs. A passage of short lines can be missed if no boundaries fall
    into it; the tests hold how seldom that is.

    Null texts stay null, texts without repeats and rows without a ``doc_id``
    stay as they are. Rows that share a ``doc_id`` count as one document. An
    empty table gives an empty one.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text")
    )

    def seed_rows(batch):
        out = {n: [] for n in ["hash", "doc_id", "version", "chunk", "chunks", "again"]}
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            seen = set()
            for h, chunk, n in seeds(cut(text, min_words), min_words):
                for column, value in zip(out.values(), (h, doc_id, version, chunk, n, h in seen)):
                    column.append(value)
                seen.add(h)
        yield out

    seed_schema = "hash bigint, doc_id bigint, version bigint, chunk int, chunks int, again boolean"
    found = staged(map_rows(texts, seed_rows, seed_schema), "chunks")
    kept = F.min(F.struct(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_version"), F.col("chunk").alias("at")))
    repeated = found.groupBy("hash").agg(kept.alias("kept"), F.max("doc_id").alias("last")).where("kept.kept_id < last")
    source = ["kept_id", "kept_version"]
    matches = (
        found.select("hash", "doc_id", "chunks")
        .join(repeated.select("hash", "kept.*"), "hash")
        .where("doc_id > kept_id")
        .groupBy("doc_id", *source)
        .agg(F.collect_set(F.struct("at", "chunks")).alias("seeds"))
    )
    core = F.array_distinct(F.flatten(F.transform("seeds", lambda s: F.sequence(s["at"], s["at"] + s["chunks"] - 1))))
    beside = F.flatten(F.transform("seeds", lambda s: F.array(s["at"] - 1, s["at"] + s["chunks"])))
    both = F.concat(
        F.transform("core", lambda c: F.struct(c.alias("chunk"), F.lit(False).alias("beside"))),
        F.transform(F.array_except(beside, "core"), lambda c: F.struct(c.alias("chunk"), F.lit(True).alias("beside"))),
    )
    wanted = staged(matches.withColumn("core", core).select("doc_id", *source, F.inline(both)), "repeats")

    def kept_pieces(batch):
        out = {n: [] for n in [*source, "chunk", "long_line", "lines"]}
        for kept_id, version, text, chunks in zip(batch["doc_id"], batch["version"], batch["text"], batch["chunks"]):
            text = cut(text, min_words)
            for i in chunks:
                if 0 <= i < len(text.starts) - 1:
                    long_line = text.starts[i + 1] - text.starts[i] == 1 and 2 * text.size(i) >= min_words
                    for column, value in zip(out.values(), (kept_id, version, i, long_line, text.chunk(i))):
                        column.append(value)
        yield out

    # The documents that keep a passage grow with the input, so they are never broadcast.
    asked = wanted.groupBy(F.col("kept_id").alias("doc_id"), F.col("kept_version").alias("version")).agg(F.collect_set("chunk").alias("chunks"))
    pieces = map_rows(
        texts.join(asked.hint("merge"), ["doc_id", "version"]), kept_pieces, "kept_id bigint, kept_version bigint, chunk int, long_line boolean, lines binary"
    ).dropDuplicates([*source, "chunk"])
    sent = (
        wanted.join(pieces, [*source, "chunk"])
        .where("NOT (beside AND long_line)")  # such a line is a seed itself
        .select("doc_id", F.struct(*source, "chunk", "lines").alias("piece"))
    )
    repeats_itself = found.where("again").select("doc_id").distinct()  # such a text may need no pieces: an empty list
    known = sent.unionByName(repeats_itself, allowMissingColumns=True).groupBy("doc_id").agg(F.collect_list("piece").alias("known"))

    @F.arrow_udf("string")
    def shorten(texts: pa.Array, known: pa.Array) -> pa.Array:
        """Only one row at a time becomes Python objects; a batch may hold long texts and many passages."""

        def short(text, pieces):
            if not text.is_valid or not pieces.is_valid:
                return None
            return without_passages(text.as_py(), list(_kept_passages(pieces.as_py())), min_words)

        return pa.array(map(short, texts, known), pa.string())

    name = "known"
    while name in docs.columns:
        name += "_"
    joined = docs.join(known.withColumnRenamed("known", name), "doc_id", "left")
    affected = F.when(F.col(name).isNotNull(), F.col("text"))  # other texts don't pass through Python
    text = F.coalesce(shorten(affected, F.col(name)), F.col("text"))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
