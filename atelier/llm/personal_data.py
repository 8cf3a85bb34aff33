"""Replace personal data and secrets by surrogates of the same type.

A surrogate is drawn from a keyed hash of what it replaces, so one entity has
one surrogate in all documents. It keeps the format: digits stay digits,
letters keep their case, separators and known prefixes stay. Names after a form of
address become other names of the same gender and script. Their parts are also
found elsewhere in the same text, and each part has a surrogate of its own, so all
mentions of a person agree.

Two entities could draw the same surrogate, or one that is a real entity of
the corpus. All distinct entities are therefore compared, and those that clash
draw again until none do. Only the entities are shuffled; texts are read
again and changed where they lie.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.text_arrays import map_batches
from atelier.operators.components import Keep

#: Forms of address by gender and script, and the given names that replace those after them.
ADDRESS = {
    ("f", "latin"): r"Ms|Mrs|Miss|Frau|Señora|Sra|Madame|Mme",
    ("m", "latin"): r"Mr|Herr|Señor|Sr|Monsieur",
    ("f", "cyrillic"): r"Госпожа|госпожа|г-жа",
    ("m", "cyrillic"): r"Господин|господин|г-н",
}
NAMES = {
    ("f", "latin"): "Alma Berta Clara Dora Edith Flora Greta Helene Irma Judith Karin Lena Marta Nora Olga Paula Rita Selma Tilda Wanda".split(),
    ("m", "latin"): "Albert Bruno Carl Dario Emil Felix Georg Hugo Ivan Jonas Kurt Leo Marco Nils Oskar Paul Ruben Simon Theo Viktor".split(),
    ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Лидия Мария Нина Ольга Полина Раиса София Тамара".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Макар Никита Олег Павел Роман Степан".split(),
}
#: One part of a name: inner capitals, hyphens and apostrophes belong to it, the ending of "Smith's" does not.
PART = r"(?:\b\p{Ll}{1,2}['’])?\p{Lu}[\p{L}\p{M}]*(?:-[\p{L}\p{M}]+|['’](?!(?:s|d|m|t|ll|re|ve)\b)[\p{L}\p{M}]+)*"
INITIAL = r"\p{Lu}\."
#: Small words between or before the parts of a name; those of ``LEADING`` only right after the form of address.
PARTICLE = (
    r"(?:v[ao]n(?: de[nmr]| ['’]t)?|von(?: und)? zu[mr]?|de|del|della|degli|dei|di|da|do|dos|du|la|las|le|lo|los"
    r"|el|al|bin|ibn|bint|ben|abu|af|av|te|ter|ten|y|e)"
)
LEADING = r"(?:(?:vom|zu[mr]?|das) )?"
TITLE = rf"(?:{'|'.join(ADDRESS.values())})\b"
NAME = rf"{LEADING}(?:{INITIAL} ?|{PARTICLE} )*(?!{TITLE}){PART}(?: (?:{INITIAL} ?|{PARTICLE} )*(?!{TITLE}){PART})*"
#: What is found, the first in the text and then in this order; the group named keep is not replaced.
KINDS = {
    "email": r"(?:\G|(?<![\w.+-]))[\w.+-]+@(?:[\w-]+\.)+\w{2,}",
    "secret": r"(?<=(?i:password|passwd|pwd|secret|token|api_?key)\s*)(?P<keep>[=:]\s*[\"']?)[\w+/-]{8,}",
    "access_key": r"(?P<keep>\bAKIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.])",
    "iban": r"[A-Z]{2}(?<=\b[A-Z]{2})\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "id_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|\+\d[\d -]{7,14}\d",
} | {
    f"name_{g}_{s}": rf"(?P<keep>\b(?:{titles})\.? ){NAME}" for (g, s), titles in ADDRESS.items()
}
PATTERNS = {kind: regex.compile(pattern) for kind, pattern in KINDS.items()}
NAME_PARTS = regex.compile(rf"(?P<initial>{INITIAL})|{PART}")
REPLACED = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
ENTITY = "kind string, entity string"


def _mentions(text: str, kinds: list[str]) -> dict[str, regex.Pattern]:
    """Patterns of names without a form of address, by kind, from those in the text that have one.

    Last names always count. Other parts only count next to another name if the text
    also has them in small letters, as they may be ordinary words then.
    """
    last, others = {}, {}
    for kind in kinds:
        for match in PATTERNS[kind].finditer(text):
            parts = [m[0] for m in NAME_PARTS.finditer(text, match.end("keep"), match.end()) if not m["initial"] and len(m[0]) > 1]
            for part in parts[-1:]:
                last.setdefault(part, kind)
            for part in parts[:-1]:
                others.setdefault(part, kind)
    known = {p: k for p, k in others.items() if not regex.search(rf"\b{regex.escape(p.lower())}\b", text)} | last
    between = "|".join([f"{INITIAL} ?", *(f"{regex.escape(p)} " for p in others if p not in known)])
    found = {}
    for kind in set(known.values()):
        own = "|".join(regex.escape(p) for p in sorted(known, key=len, reverse=True) if known[p] == kind)
        one = rf"(?<!\w)(?:{own})(?!\w)"
        found[kind] = regex.compile(rf"(?:(?<!\w)(?:{between}))*{one}(?: (?:{between}|{PARTICLE} )*{one})*", cache_pattern=False)
    return found


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of what is to be replaced in a text, in order.

    Each kind is searched by itself: a pattern that begins in one way skips
    most of a text, which an alternation of all of them would try at every letter.
    """
    ahead = {(kind, pattern): match for kind, pattern in PATTERNS.items() if (match := pattern.search(text))}
    if titled := [kind for kind, _ in ahead if kind.startswith("name_")]:
        ahead |= {(kind, pattern): match for kind, pattern in _mentions(text, titled).items() if (match := pattern.search(text))}
    while ahead:
        first = min(ahead, key=lambda k: ahead[k].start())
        start, end = ahead[first].span()
        yield first[0], ahead[first].end("keep") if "keep" in first[1].groupindex else start, end
        for other in [k for k, match in ahead.items() if match.start() < end]:
            if match := other[1].search(text, end):
                ahead[other] = match
            else:
                del ahead[other]


def entities_of(kind: str, found: str) -> list[str]:
    """What has a surrogate of its own: the parts of a name, or all that was found."""
    return [m[0] for m in NAME_PARTS.finditer(found) if not m["initial"]] if kind.startswith("name_") else [found]


def replacement(key: bytes, kind: str, found: str, attempts: dict[tuple[str, str], int]) -> str:
    """What stands for ``found`` in the new text; initials become other letters, small words in names stay."""
    if not kind.startswith("name_"):
        return surrogate(key, kind, found, attempts.get((kind, found), 0))

    def part(match: regex.Match) -> str:
        new = surrogate(key, kind, match[0], attempts.get((kind, match[0]), 0))
        return new[0] + "." if match["initial"] else new

    return NAME_PARTS.sub(part, found)


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of an entity: same format, another value."""
    while True:
        seed = f"{kind}\0{attempt}\0{entity}".encode("utf-8", "surrogatepass")
        drawn = int.from_bytes(hmac.digest(key, seed, "sha512") + hashlib.sha512(key + seed).digest())
        if kind.startswith("name_"):
            names = NAMES[tuple(kind.split("_")[1:])]
            new = []
            for _ in range(attempt % 1000 + 1):  # few names: more of them keep people apart
                drawn, at = divmod(drawn, len(names))
                new.append(names[at])
            out = "-".join(new)
        elif kind == "ip":
            out = ".".join(str(drawn >> 8 * k & 255) for k in range(4))
        else:
            end = entity.index("@") if kind == "email" else len(entity)
            letters = []
            for c in entity[:end]:
                if c.isdecimal():
                    size, first = 10, "0"
                elif c.isalpha():
                    size, first = 26, "A" if c.isupper() else "a"
                else:
                    letters.append(c)
                    continue
                if drawn < 1 << 64:  # long entities need more than one draw
                    drawn = int.from_bytes(hmac.digest(key, seed + str(len(letters)).encode(), "sha512"))
                drawn, at = divmod(drawn, size)
                letters.append(chr(ord(first) + at))
            out = "".join(letters) + ("@example.org" if kind == "email" else "")
        if out != entity:
            return out
        attempt += 1000


def redrawn_entities(docs: DataFrame, key: bytes, keep: Keep) -> DataFrame:
    """Entities whose first surrogate clashes: doc_id-free table of kind, entity, attempt."""

    def entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, x) for text in batch.column(0).to_pylist() if text for kind, a, b in find(text) for x in entities_of(kind, text[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["kind", "entity"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *x) for x in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "entity", "attempt", "surrogate"])

    drawn = f"{ENTITY}, attempt int, surrogate string"
    known = keep(map_batches(docs.select("text"), entities, ENTITY).distinct())
    now = keep(map_batches(known.withColumn("attempt", F.lit(0)), draw, drawn))
    while True:
        # Of those with one surrogate the first keeps it, unless it is a real entity.
        first = now.groupBy("surrogate").agg(F.min(F.struct("kind", "entity")).alias("first"), F.count("entity").alias("n")).where("n > 1")
        twice = now.join(first, "surrogate").where(F.struct("kind", "entity") != F.col("first")).select("kind", "entity")
        real = now.join(known.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi").select("kind", "entity")
        clash = keep(twice.union(real).distinct())
        if clash.isEmpty():
            return now.where("attempt > 0").select("kind", "entity", "attempt")
        again = now.join(clash, ["kind", "entity"], "left_semi").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        now = keep(now.join(clash, ["kind", "entity"], "left_anti").unionByName(map_batches(again, draw, drawn)))


def replace_personal_data(docs: DataFrame, key: bytes, keep: Keep) -> DataFrame:
    """``docs`` with surrogates in text, and replaced: kind, start and end of each in the new text.

    NULL texts stay NULL and have none. Other columns stay as they are.
    Positions count characters.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(text, kind, x) for text in batch.column(0).to_pylist() if text for kind, a, b in find(text) for x in entities_of(kind, text[a:b])]
            digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t, _, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())],
                ["digest", "kind", "entity"],
            )

    redrawn = keep(redrawn_entities(docs, key, keep))
    exceptions = None
    if not redrawn.isEmpty():
        places = map_batches(docs.select("text"), occurrences, f"digest binary, {ENTITY}").distinct()
        exceptions = keep(
            places.join(redrawn, ["kind", "entity"]).groupBy("digest").agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("_again"))
        )
        docs = docs.withColumn("_digest", F.unhex(F.sha2("text", 256))).join(exceptions, F.col("_digest") == F.col("digest"), "left").drop("_digest", "digest")
    else:
        docs = docs.withColumn("_again", F.lit(None).cast("array<struct<kind:string,entity:string,attempt:int>>"))
    names = docs.columns
    place, again = names.index("text"), names.index("_again")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, redo in zip(batch.column(place), batch.column(again).to_pylist()):
                text = text.as_py()
                attempts = {(x["kind"], x["entity"]): x["attempt"] for x in redo or ()}
                parts, done, size, own = [], 0, 0, []
                for what, a, b in find(text or ""):
                    new = replacement(key, what, text[a:b], attempts)
                    parts += [text[done:a], new]
                    size += a - done
                    own.append({"kind": what, "start": size, "end": size + len(new)})
                    size, done = size + len(new), b
                texts.append("".join([*parts, text[done:]]) if parts else text)
                spans.append(own)
            columns = [pa.array(texts, pa.string()) if k == place else c for k, c in enumerate(batch.columns) if k != again]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], [n for n in names if n != "_again"] + ["replaced"])

    schema = docs.drop("_again").schema.add("replaced", REPLACED)
    return map_batches(docs, replace, schema)
