"""Exact duplicates of long documents, found through recipes of shared chunks.

A text without its white space is cut where a hash of the last bytes has
certain bits zero. The cuts depend on the content alone, so equal texts have
equal chunks, wherever they are stored. Each distinct chunk gets one
identifier, the place where it first occurs, and a text becomes the ordered
list of its identifiers. Texts are equal if these lists are. Only digests
move between machines, about one for every ``2 ** CUT_BITS`` bytes; long documents stay
where they are.

A chunk is known by its SHA-256 digest and its length together with a
checksum of another kind, so a chunk whose digest agrees but whose content
does not would get an identifier of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.text_arrays import BYTE_VALUES, SPACE, map_batches, range_hashes, text_slices
from atelier.operators.components import Keep

#: Chunks have ``2 ** CUT_BITS`` bytes on average.
CUT_BITS = 11
#: Bytes that decide on a cut.
WINDOW = 8
CHUNK = "struct<digest:binary,length:long,checksum:long>"
RECIPES = f"doc_id long, n_chars long, text_sha256 string, chunks array<{CHUNK}>"


def _cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text without white space."""
    if not len(data):
        return np.zeros(0, np.int64)
    mixed = np.zeros(max(len(data) - WINDOW, 0), np.uint64)
    for k in range(WINDOW):
        mixed += BYTE_VALUES[data[k : k + len(mixed)]] * np.uint64(2 * k + 3)
    ends = np.flatnonzero(mixed >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    return np.append(ends, len(data))


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("digest", pa.binary()), ("length", pa.int64()), ("checksum", pa.int64())])
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            solid = ~SPACE[data]
            starts = np.concatenate([[0], np.cumsum(solid)])[offsets]
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            data = data[solid]
            whole, chunks = [], []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                text = data[a:b]
                ends = _cuts(text)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
                checks = range_hashes(text, begins, ends).view(np.int64).tolist()
                held = memoryview(np.ascontiguousarray(text))
                whole.append(hashlib.sha256(held).hexdigest())
                chunks.append(
                    [
                        {"digest": hashlib.sha256(held[x:y]).digest(), "length": y - x, "checksum": c}
                        for x, y, c in zip(begins.tolist(), ends.tolist(), checks)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(whole)).cast(pa.int64()),
                    pa.array(np.diff(chars)),
                    pa.array(whole, pa.string()),
                    pa.array(chunks, pa.list_(kind)),
                ],
                ["doc_id", "n_chars", "text_sha256", "chunks"],
            )


def equal_documents(docs: DataFrame, keep: Keep) -> DataFrame:
    """For each row, which row stays of those with the same text up to white space.

    ``docs`` needs doc_id and text; further columns are ignored. ASCII white
    space is disregarded and a NULL text is an empty one. The row with the
    most characters stays, of these the one with the smallest doc_id; a row
    without doc_id stays only if no other can. Of rows that repeat both
    doc_id and text, one has ``kept``. Returns doc_id, keep_id, group_size,
    kept, text_sha256, recipe (identifiers of the chunks), one row per input
    row.
    """
    rows = keep(
        map_batches(docs.select("doc_id", "text"), _recipes, RECIPES).withColumn("row", F.monotonically_increasing_id())
    )
    places = rows.select("row", F.posexplode("chunks").alias("at", "chunk"))
    first = places.groupBy("chunk").agg(F.min(F.struct("row", "at")).alias("identifier"))
    recipes = (
        places.join(first, "chunk")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "identifier"))).identifier.alias("recipe"))
    )
    rows = keep(
        rows.drop("chunks").join(recipes, "row", "left").withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<row:long,at:int>>")))
    )
    order = F.struct(F.col("n_chars"), F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("late"), (-F.col("row")).alias("r"))
    groups = rows.groupBy("recipe").agg(F.max(order).alias("best"), F.count("row").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id",
        (-F.col("best.late")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.r")).alias("kept"),
        "text_sha256",
        "recipe",
    )
