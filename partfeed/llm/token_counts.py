"""Exact token counts at every prefix of a text."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partfeed.llm.documents import map_rows

# Letters that need no Unicode tables: ASCII, Latin-1 and the Latin blocks after it.
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ʯ"
_PIECES = re.compile(
    rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r 0-9{_LATIN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
_OTHER = re.compile(rf"[^\x00-\x7f{_LATIN}]")
# Unicode white space, as tokenizers see it; str.isspace() has four control characters more.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_GAP = re.compile(r"\s\s\S|\s\s\Z")
_MOST_KEPT = 400_000


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Counts tokens at every prefix of a text, for a byte-level BPE tokenizer file.

    The tokens of a prefix follow from those of shorter prefixes: exactly one
    vocabulary entry that ends the prefix fits the last token before it, so
    its count is that shorter prefix's count plus one. Two tokens fit if the
    tokenizer keeps them apart when they stand alone together. This is solved
    once for each distinct piece (word, number, white space) and kept.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._letters = _byte_letters()
        self._vocab = frozenset(spec["model"]["vocab"])
        tokenizer = Tokenizer.from_file(path)
        self._split, self._model = tokenizer.pre_tokenizer, tokenizer.model
        added = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self._added = re.compile("(" + "|".join(sorted(added, key=len, reverse=True)) + ")") if added else None
        self._pairs: dict[tuple[str, str], bool] = {}
        self._steps: dict[str, bytes] = {}

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether the tokenizer keeps two tokens apart when they stand alone together."""
        if len(self._pairs) >= _MOST_KEPT:
            self._pairs.clear()
        fits = self._pairs[pair] = [t.value for t in self._model.tokenize("".join(pair))] == [*pair]
        return fits

    def _solve(self, piece: str) -> bytes:
        """The change of the token count at each character of a piece."""
        letters = "".join(map(self._letters.__getitem__, piece.encode("utf-8")))
        vocab, fit, pairs = self._vocab, self._fit, self._pairs
        counts, last, start = [0], [""], 0
        for end in range(1, len(letters) + 1):
            # Most often the last token grows by a letter; else look for the one that fits, shortest first.
            token, tried = letters[start:end], end
            while token not in vocab or start and not (pairs[k] if (k := (last[start], token)) in pairs else fit(k)):
                start = tried = tried - 1
                token = letters[start:end]
            counts.append(counts[start] + 1)
            last.append(token)
        if not piece.isascii():
            ends = accumulate((len(c.encode("utf-8")) for c in piece), initial=0)
            counts = [counts[i] for i in ends]
        return bytes([(b - a) & 255 for a, b in pairwise(counts)])

    def _of(self, piece: str) -> bytes:
        steps = self._steps.get(piece)
        if steps is None:
            if len(self._steps) >= _MOST_KEPT:  # a text has few distinct pieces; a worker's life has many
                self._steps.clear()
            steps = self._steps[piece] = self._solve(piece)
        return steps

    def _pieces(self, text: str) -> list[str]:
        if _OTHER.search(text):
            return [text[a:b] for _, (a, b) in self._split.pre_tokenize_str(text)]
        return _PIECES.findall(text)

    def _plain(self, text: str) -> bytes:
        pieces, steps = self._pieces(text), self._steps
        try:
            out = b"".join(map(steps.__getitem__, pieces))
        except KeyError:
            out = b"".join(map(self._of, pieces))
        return self._mend(pieces, out) if _GAP.search(text) else out

    def _mend(self, pieces: list[str], steps: bytes) -> bytes:
        """A prefix that ends inside white space has that space as one piece, other than the full text."""
        out, at = np.frombuffer(steps, np.int8).copy(), 0
        for before, piece in zip(["", *pieces], pieces):
            if _SPACE.match(piece) and _SPACE.fullmatch(before):
                joined = sum_steps(self._of(before + piece[0]))
                change = joined - sum_steps(self._of(before)) - int(out[at])
                out[at] += change
                if at + 1 < len(out):
                    out[at + 1] -= change
            at += len(piece)
        return out.tobytes()

    def steps(self, text: str) -> bytes:
        """A signed byte for each character: how the token count changes there.

        The sum of the first n bytes is the exact number of tokens of the
        first n characters. Added tokens such as an end-of-text mark count as
        one token at their last character, and as ordinary text before it.
        """
        if not self._added or not self._added.search(text):
            return self._plain(text)
        out, before = [], ""
        for part in self._added.split(text):
            if part and self._added.fullmatch(part):
                # Up to its last character the mark is ordinary text, which may join what stands before it.
                both = np.frombuffer(self._plain(before + part), np.int8).copy()
                both[-1] = 1 + sum_steps(self._plain(before)) - sum_steps(both[:-1])
                out.append(both.tobytes())
                before = ""
            else:
                out.append(self._plain(before))
                before = part
        return b"".join([*out, self._plain(before)])


def sum_steps(steps) -> int:
    """The token count that a run of steps adds up to."""
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@lru_cache(2)
def _counter(path: str) -> PrefixCounter:
    """One counter per worker and file, so that solved pieces serve all of its tasks."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``token_steps``, one row
    for each input row. The n-th signed byte of ``token_steps`` is the change
    of the token count at the n-th character; see :func:`tokens_of_prefix` and
    :func:`longest_prefix`, which answer questions about budgets from it
    without tokenizing again. A null text counts as empty: no bytes, no
    tokens. Other columns are ignored. ``tokenizer_file`` must be readable on
    every executor.
    """

    def rows(batch):
        counter = _counter(tokenizer_file)
        steps = [counter.steps(t) for t in batch["text"]]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": [sum_steps(s) for s in steps],
            "token_steps": steps,
        }

    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return map_rows(read, rows, "doc_id bigint, n_bytes bigint, n_tokens bigint, token_steps binary")


def tokens_of_prefix(token_steps: bytes, characters: int) -> int:
    """The number of tokens of a text's first ``characters`` characters."""
    return sum_steps(token_steps[:characters])


def longest_prefix(token_steps: bytes, budget: int) -> int:
    """The most characters from the start of a text that make at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(token_steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0
