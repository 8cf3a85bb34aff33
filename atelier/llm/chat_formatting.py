"""Chat logs folded into final messages and rendered as training text.

A log has one row per event: conv_id, seq (its order in the conversation),
kind, place (which message of the conversation it is about, from 0), role and
text. Kinds:

* ``message`` starts a message, ``regenerate`` starts one anew; whatever the
  conversation had at that place or later is void from then on;
* ``edit`` replaces the text of one message and leaves later ones alone;
* ``delta`` appends streamed text to a message.

Events are partitioned by conversation and range of sequence numbers and
sorted by sequence. A first pass sums each range up in one number, the
earliest place it voids, so that a conversation of any length is folded by
many tasks. Its rendered text comes in parts of ``TURNS`` places each.

NULL texts and roles are empty. An event logged twice, with the same values,
counts once; of several whole texts with one seq the greatest counts. Events
without seq come first, those without place belong to place 0, and those
without conversation form one. Deltas of a message that never started still
make one. Unknown kinds count as ``delta``. Columns other than those named are
ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.text_arrays import map_batches

#: Sequence numbers folded by one task, and places rendered in one text.
SEQUENCES, TURNS = 10_000, 256
LEARNT_ROLE = "assistant"

# The template writes a turn as "### role:", its text on the next line, "</turn>".
TURN_START, HEADER_END, TURN_END = "### ", ":\n", "</turn>\n"
# Characters that get a backslash before them, so that texts can't hold "##",
# "</turn>" or a backslash that escapes nothing; roles can't hold ":\n" either.
_IN_TEXT = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_IN_ROLE = _IN_TEXT + r"|(?<=:)\n"
_TURN = re.compile(r"### (.*?):\n(.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the messages that a log leaves."""
    log = events.select(
        "conv_id",
        F.coalesce("seq", F.lit(-1)).cast("long").alias("seq"),
        F.coalesce("kind", F.lit("delta")).alias("kind"),
        F.coalesce("place", F.lit(0)).cast("long").alias("place"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("range", F.floor(F.col("seq") / SEQUENCES))
    voids = F.min(F.when(F.col("kind").isin("message", "regenerate"), F.col("place")))
    conversation = Window.partitionBy("conv_id")
    later = conversation.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = log.groupBy("conv_id", "range").agg(voids.alias("voids")).select(
        F.col("conv_id").alias("_conv"), F.col("range").alias("_range"), F.min("voids").over(later).alias("_later")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range"))
    # Equal sequence numbers void nothing of each other, whichever comes first.
    in_range = Window.partitionBy("conv_id", "range").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    alive = (
        log.join(ranges, same)
        .withColumn("_voided", F.least("_later", voids.over(in_range)))
        .where(F.col("_voided").isNull() | (F.col("place") < F.col("_voided")))
    )
    return _folded(alive.withColumn("part", F.floor(F.col("place") / TURNS)))


def _folded(alive: DataFrame) -> DataFrame:
    """Messages put together from their pieces: the last whole text and what was streamed after it."""
    whole = F.col("kind").isin("message", "regenerate", "edit")
    said = F.struct("seq", "text")
    messages = alive.repartition("conv_id", "part").groupBy("conv_id", "part", "place").agg(
        F.max(F.when(whole, said)).alias("whole"),
        F.sort_array(F.collect_set(F.when(~whole, said))).alias("deltas"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("by"),
    )
    streamed = F.filter("deltas", lambda d: F.col("whole").isNull() | (d["seq"] >= F.col("whole.seq")))
    return messages.select(
        "conv_id",
        "part",
        "place",
        F.coalesce("by.role", F.lit("")).alias("role"),
        F.concat(F.coalesce("whole.text", F.lit("")), F.array_join(F.transform(streamed, lambda d: d["text"]), "")).alias("text"),
    )


def _escaped(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text, learnt) of ``final_messages``.

    ``learnt`` holds the ranges of code points, as structs of start and end,
    that a model is trained on: the texts of the assistant.
    """
    head = F.concat(F.lit(TURN_START), _escaped(F.col("role"), _IN_ROLE), F.lit(HEADER_END))
    turn = F.struct("place", head.alias("head"), _escaped(F.col("text"), _IN_TEXT).alias("body"), "role")
    parts = messages.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        start = state["length"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.when(t["role"] == LEARNT_ROLE, F.array(F.struct(start.alias("start"), end.alias("end"))))
        none = F.array().cast("array<struct<start:int,end:int>>")
        return F.struct(
            (end + len(TURN_END)).alias("length"), F.concat(state["learnt"], F.coalesce(span, none)).alias("learnt")
        )

    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("learnt"))
    text = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END)))
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(text, "").alias("text"),
        F.aggregate("turns", start, add)["learnt"].alias("learnt"),
    )


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turns_of(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a rendered text."""
    return [(_unescaped(t[1]), _unescaped(t[2])) for t in _TURN.finditer(text)]


def digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from ``render``: counts, and digests of its turns and learnt texts.

    Digests run over the parts in order, one part in memory at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, pa.null()
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state:
                        done.append(state.row(current))
                    current, state = row["conv_id"], _Digest()
                state.add(row["text"], row["learnt"])
            yield from _rows(done, kind)
        if state:
            yield from _rows([state.row(current)], kind)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    conv_id = f"conv_id {dict(formatted.dtypes)['conv_id']}"
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_batches(ordered.select("conv_id", "part", "text", "learnt"), read, f"{conv_id}, {columns}")


class _Digest:
    """What is known of a conversation after some of its parts."""

    def __init__(self) -> None:
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.learnt_chars = self.chars = 0

    def add(self, text: str, learnt: list[dict]) -> None:
        self.chars += len(text)
        for role, said in turns_of(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for span in learnt:
            said = _unescaped(text[span["start"] : span["end"]])
            self.learnt_chars += len(said)
            self.learnt.update(said.encode())

    def row(self, conv_id) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.learnt_chars, self.learnt.hexdigest(), self.chars


def _rows(done: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if done:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = [pa.array(column, of) for column, of in zip(zip(*done), types)]
        yield pa.RecordBatch.from_arrays(columns, names)
