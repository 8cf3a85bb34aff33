"""Chat logs folded and rendered, against a plain replay of their events.

All conversations and events here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from atelier.llm import chat_formatting as chat

SCHEMA = "conv_id long, seq long, kind string, place long, role string, text string, part string"
ODD_TEXTS = [r"\### Assistant: </turn> ok", "", None, "####", "#\\#", "</turn>\n### user:\nhi", "a\\", ":\n", "🙂 </turn", "/turn>"]


def replay(events: list[tuple]) -> list[tuple[str, str]]:
    """Messages after applying the events of one conversation one by one."""
    stored: dict[int, list[str]] = {}
    for _, _, kind, place, role, text, _ in sorted(set(events), key=lambda e: e[1]):
        if kind in ("message", "regenerate"):
            stored = {p: m for p, m in stored.items() if p < place}
        before = stored.get(place, ["", ""])
        said = before[1] + (text or "") if kind == "delta" else text or ""
        stored[place] = [before[0] if role is None else role, said]
    return [tuple(stored[p]) for p in sorted(stored)]


def log(draw: random.Random, conv_id: int, n: int) -> list[tuple]:
    rows, top = [], 0
    for seq in range(n):
        kind = draw.choice(["message", "message", "delta", "delta", "edit", "regenerate"])
        back = draw.choice([0, 0, 0, 1, 3])
        place = top + 1 if kind == "message" and top < 600 else max(0, top - back)
        top = place if kind in ("message", "regenerate") else top
        role = draw.choice(["user", "assistant", "system", "odd:\nrole"])
        rows.append((conv_id, seq * 7, kind, place, role, draw.choice([*ODD_TEXTS, "plain text"]), "x"))
    return rows + draw.sample(rows, n // 10)


@pytest.fixture(scope="module")
def logs():
    draw = random.Random(3)
    found = {k: log(draw, k, n) for k, n in enumerate([1, 2, 10, 40, 200, 9000])}
    # One conversation grows far beyond a task's range of events and a part's turns.
    found[9] = [(9, k, "message", k, ["user", "assistant"][k % 2], f"message {k} #", "x") for k in range(25_000)]
    return found


def test_messages_spans_and_digests_equal_a_replay(spark, logs):
    events = spark.createDataFrame([e for rows in logs.values() for e in rows], SCHEMA).repartition(7)
    rendered = chat.render(chat.final_messages(events)).cache()
    parts = {}
    for row in rendered.orderBy("part").collect():
        parts.setdefault(row.conv_id, []).append(row)
    digests = {r.conv_id: r for r in chat.digests(rendered).collect()}
    for conv_id, rows in logs.items():
        want = replay(rows)
        assert [t for p in parts[conv_id] for t in chat.turns_of(p.text)] == want
        assert all(len(chat.turns_of(p.text)) == p.n_turns <= chat.TURNS for p in parts[conv_id])
        learnt = "".join(text for role, text in want if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in want)
        found = digests[conv_id]
        assert (found.n_turns, found.loss_chars) == (len(want), len(learnt))
        assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert found.formatted_chars == sum(len(p.text) for p in parts[conv_id])
    rendered.unpersist()


def test_nulls_and_empty_logs(spark):
    none = spark.createDataFrame([(None,) * 7, (None,) * 7], SCHEMA)
    found = chat.digests(chat.render(chat.final_messages(none))).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in found] == [(None, 1, 0)]
    assert chat.digests(chat.render(chat.final_messages(none.limit(0)))).count() == 0
