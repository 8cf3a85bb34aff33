"""Keep token counts right while texts are edited.

A text is split into pieces that are encoded one by one, so its token count is
a sum over pieces. The pieces lie in the leaves of a tree, whose nodes hold the
sums of characters and tokens below them. An edit changes the pieces around
it only: encoding starts a little before the edit and ends at the first piece
after it that begins where an old one did. The sums above the changed leaves are updated;
the rest of the text is not encoded again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from atelier.llm.byte_pairs import SPLIT, BytePairs, encoder, text_groups
from atelier.llm.text_arrays import map_batches

#: Pieces of a leaf, at first.
LEAF = 256
#: So many characters after its end can decide how a piece ends.
AHEAD = 3
Edit = tuple[int, int, str]


class TokenTree:
    """Token counts of one text by piece, in a tree of sums; ``pieces`` are its piece counts, if known."""

    def __init__(self, text: str, pairs: BytePairs, pieces: tuple[np.ndarray, np.ndarray] | None = None):
        self.text, self.pairs, self.encoded = text, pairs, 0
        chars, tokens = pieces or pairs.piece_counts([text])[0]
        cuts = range(LEAF, len(chars), LEAF)
        self.leaves = list(zip(np.split(chars, cuts), np.split(tokens, cuts)))
        self.width = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        for k, leaf in enumerate(self.leaves):
            self.sums[self.width + k] = leaf[0].sum(), leaf[1].sum()
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        shift = len(new) - (end - start)
        first, at = self._leaf(max(start - AHEAD, 0))
        chars, tokens = self.leaves[first]
        bounds = at + np.concatenate([[0], np.cumsum(chars)])
        keep = max(int(np.searchsorted(bounds, start - AHEAD, "right")) - 1, 0)
        here = int(bounds[keep])
        self.text = self.text[:start] + new + self.text[end:]
        last, known, k = first, bounds.tolist(), 0
        pieces, upto = [], here
        for match in self.pairs.split.finditer(self.text, here):
            while known[-1] < upto - shift and last + 1 < len(self.leaves):
                last += 1
                known = (known[-1] + np.concatenate([[0], np.cumsum(self.leaves[last][0])])).tolist()
                k = 0
            while k < len(known) - 1 and known[k] < upto - shift:
                k += 1
            if upto >= start + len(new) and known[k] == upto - shift:
                break
            pieces.append(match[0])
            upto = match.end()
        # Old pieces from here on stay.
        while known[-1] < upto - shift and last + 1 < len(self.leaves):
            last += 1
            known = (known[-1] + np.concatenate([[0], np.cumsum(self.leaves[last][0])])).tolist()
        rest = int(np.searchsorted(known, upto - shift))
        self.encoded += len(pieces)
        added = self.pairs.counts(pieces)
        tail = self.leaves[last]
        self._set(first, [np.concatenate([a[:keep], b, c[rest:]]) for a, b, c in zip((chars, tokens), added, tail)])
        for leaf in range(first + 1, last + 1):
            self._set(leaf, [np.zeros(0, np.int64)] * 2)

    def _set(self, leaf: int, pieces: list[np.ndarray]) -> None:
        self.leaves[leaf] = tuple(pieces)
        node = leaf + self.width
        self.sums[node] = pieces[0].sum(), pieces[1].sum()
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


def counts_after_edits(docs: DataFrame, edits: Callable[[str], list[Edit]], ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``edits`` returns the edits of a text as (start, end, new characters), in order
    and without overlap. NULL texts are empty. Returns doc_id, n_tokens,
    n_edits, n_tokens_after and n_encoded, the pieces encoded for the edits;
    one row per input row. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(ranks, pattern)
        for batch in batches:
            rows = []
            for _, texts in text_groups(batch.column(1)):
                for text, pieces in zip(texts, pairs.piece_counts(texts)):
                    tree = TokenTree(text, pairs, pieces)
                    before, own = tree.tokens, edits(text)
                    for edit in reversed(own):
                        tree.replace(*edit)
                    rows.append((before, len(own), tree.tokens, tree.encoded))
                pairs.forget()
            columns = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(np.ascontiguousarray(columns[:, k])) for k in range(4))],
                ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_encoded"],
            )

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_encoded long")
