"""Byte-level BPE with numpy: encoding by rank and decoding.

A text is split into pieces by a pattern. Each piece starts as its single
bytes; again and again the leftmost pair whose joined bytes have the lowest
rank is merged. Pieces of similar length are the rows of one padded matrix,
and each round merges one pair in every row that still has one. Pairs are
looked up in a hash table of token ids, built from the rank file. Pieces that
a batch repeats are encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from atelier.llm.text_arrays import list_array, map_batches

#: How texts are split before encoding, as the vocabulary was made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for ASCII texts, which the built-in module splits in less than half the time.
ASCII_SPLIT = r""" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: Distinct pieces that a task remembers; beyond it starts anew.
REMEMBERED = 1 << 19
NONE = np.int32(np.iinfo(np.int32).max)


class BytePairs:
    """Encoder and decoder for ``ranks``: token bytes by rank, ranks being the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.split = regex.compile(pattern)
        self.ascii_split = re.compile(ASCII_SPLIT) if pattern == SPLIT else self.split
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.concatenate([[0], np.cumsum(self.token_lengths)])[:-1]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, joined = [], [], []
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), joined.append(rank)
        self._table(np.array(left, np.int64) << 32 | np.array(right, np.int64), np.array(joined, np.int32))
        self.seen: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _table(self, pairs: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: ``probes`` slots from a pair's hash hold it, if any does."""
        self.mask = (1 << (4 * max(len(pairs), 1)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.values = np.full(self.mask + 1, NONE, np.int32)
        self.probes, left = 0, np.arange(len(pairs))
        while len(left):
            at = self._slot(pairs[left]) + self.probes & self.mask
            free = self.keys[at] == -1
            taken, first = np.unique(at[free], return_index=True)
            won = left[free][first]
            self.keys[taken], self.values[taken] = pairs[won], ranks[won]
            left = np.setdiff1d(left, won)
            self.probes += 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slot, out = self._slot(pairs), np.full(pairs.shape, NONE, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        pairs, slot, flat = pairs.ravel()[todo], slot.ravel()[todo], out.ravel()
        for k in range(self.probes):
            at = slot + k & self.mask
            held = self.keys[at]
            hit = held == pairs
            flat[todo[hit]] = self.values[at[hit]]
            more = ~hit & (held != -1)
            if not more.any():
                break
            todo, pairs, slot = todo[more], pairs[more], slot[more]
        return out

    def _merge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge a matrix of ids, padded with -1, to the end: (ids row after row, lengths)."""
        done_rows, done_ids, index = [], [], np.arange(len(rows))
        ranks = self._ranks(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            ended = lowest == NONE
            if ended.any():
                done_rows.extend(index[ended].tolist())
                done_ids.extend(x[x >= 0] for x in rows[ended])
                rows, ranks, at, lowest, index = (x[~ended] for x in (rows, ranks, at, lowest, index))
                if not len(rows):
                    break
            r = np.arange(len(rows))
            rows[r, at] = lowest
            place = np.arange(rows.shape[1] - 1)
            source = place + (place > at[:, None])
            rows = np.take_along_axis(rows, source, 1)
            width = max(int((rows >= 0).sum(axis=1).max()), 1)
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], ranks.shape[1] - 1), 1)
            rows, ranks = np.ascontiguousarray(rows[:, :width]), np.ascontiguousarray(ranks[:, : width - 1])
            before = r[(at > 0) & (at - 1 < width - 1)]
            ranks[before, at[before] - 1] = self._ranks(rows[before, at[before] - 1], rows[before, at[before]])
            after = r[at < width - 1]
            ranks[after, at[after]] = self._ranks(rows[after, at[after]], rows[after, at[after] + 1])
        order = np.argsort(done_rows)
        lengths = np.array([len(x) for x in done_ids])[order]
        return np.concatenate([done_ids[k] for k in order]), lengths

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are new, those of similar length together."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        lengths = np.array([len(x) for x in raw])
        order = np.argsort(lengths, kind="stable")
        ids, counts, k = [self.ids], [], 0
        while k < len(order):
            size = int(lengths[order[k]])
            end = int(np.searchsorted(lengths[order], size + size // 8, "right"))
            end = min(end, k + max(1, (1 << 19) // size))
            width = int(lengths[order[end - 1]])
            some = order[k:end]
            rows = np.full((len(some), width), -1, np.int32)
            rows[np.arange(width) < lengths[some][:, None]] = self.single[np.frombuffer(b"".join(raw[x] for x in some), np.uint8)]
            found, each = self._merge(rows)
            ids.append(found), counts.append(each)
            k = end
        base = len(self.seen)
        self.seen.update((pieces[x], base + n) for n, x in enumerate(order.tolist()))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece start in ``starts``; new pieces are encoded first."""
        at = np.fromiter(map(self.seen.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self._learn(list({pieces[k] for k in new}))
            at[new] = [self.seen[pieces[k]] for k in new]
        return at

    def _pieces(self, texts: list[str]) -> list[list[str]]:
        return [(self.ascii_split if t.isascii() else self.split).findall(t) for t in texts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        self.forget()
        split = self._pieces(texts)
        sizes = np.array([len(x) for x in split])
        at = self._places(list(chain.from_iterable(split)))
        lengths = self.starts[at + 1] - self.starts[at]
        ids = self.ids[_ranges(self.starts[at], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(total)

    def forget(self) -> None:
        """Start anew when too many pieces are remembered."""
        if len(self.seen) > REMEMBERED:
            self.seen, self.ids, self.starts = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def counts(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of characters and of tokens of each piece."""
        at = self._places(pieces)
        return np.fromiter(map(len, pieces), np.int64, len(pieces)), self.starts[at + 1] - self.starts[at]

    def piece_counts(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Number of characters and of tokens of each piece of every text."""
        split = self._pieces(texts)
        ends = np.cumsum([len(x) for x in split])[:-1]
        return list(zip(*(np.split(x, ends) for x in self.counts(list(chain.from_iterable(split))))))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens ``ids``, end to end."""
        return self.token_bytes[_ranges(self.token_starts[ids], self.token_lengths[ids])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and a number on each line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(data: bytes, pattern: str = SPLIT) -> BytePairs:
    """The encoder of a rank file, made once in each Python process."""
    return BytePairs(read_ranks(data), pattern)


def text_groups(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive rows of about ``limit`` characters; NULL is empty."""
    first, held, size = 0, [], 0
    for k, text in enumerate(column):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def token_ids(docs: DataFrame, ranks: bytes, pattern: str = SPLIT, with_ids: bool = True) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    ``docs`` needs doc_id and text; further columns are ignored, and a NULL
    text is an empty one. ``ranks`` is the content of the rank file. Returns
    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded bytes) and, unless ``with_ids`` is
    False, ids; one row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(ranks, pattern)
        for batch in batches:
            for row, texts in text_groups(batch.column(1)):
                ids, counts = pairs.encode(texts)
                ends = np.cumsum(counts)
                data = pairs.decode(ids)
                chars = np.concatenate([[0], np.cumsum(pairs.token_lengths[ids])])
                raw = ids.astype("<u4")
                spans = list(zip((ends - counts).tolist(), ends.tolist()))
                columns = [
                    batch.column(0).slice(row, len(texts)).cast(pa.int64()),
                    pa.array(counts),
                    pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in spans]),
                    pa.array([hashlib.sha256(data[chars[a] : chars[b]]).hexdigest() for a, b in spans]),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns, names = [*columns, list_array(ids, counts)], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_batches(docs.select("doc_id", "text"), run, schema)
