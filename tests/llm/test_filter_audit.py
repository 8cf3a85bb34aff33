"""Filter interactions against applying every order of the filters one document at a time."""

from __future__ import annotations

import re
from itertools import permutations

from atelier.llm import filter_audit


def failed(rows: list[tuple]) -> dict[int, set[str]]:
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        out[doc_id] = {name for name, fails in checks.items() if fails}
    return out


def expected(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    fails, out = failed(rows), {}
    for part in {row[2] or "" for row in rows}:
        ids, shapley = [row[0] for row in rows if (row[2] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                shapley[name] += len(gone)
                redundant = sum(name in fails[d] for d in ids) - len(gone)
                left -= gone
                marked = [sum(labels.get(d, (0, 0))[k] == 1 for d in gone) for k in (0, 1)]
                only = sum(fails[d] == {name} for d in ids)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, only, *marked)
        for key in out:
            if key[0] == part:
                out[key] += (shapley[key[1][key[2] - 1]],)
    return out


def test_every_step_of_every_order(spark, docs, rows, keep):
    marks = {k: (k % 2, k % 3 == 0) for k, *_ in rows if k % 5}
    labels = [(k, quality, int(toxic)) for k, (quality, toxic) in marks.items()] + [(None, 1, 1), (-1, 1, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    more = [(1000 + k, t, "de", None, "k", "c") for k, t in enumerate(["A B C " * 80, "# " * 300, rows[0][1], rows[0][1]])]
    every = docs.unionByName(spark.createDataFrame(more, docs.schema))
    found = {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in filter_audit.audit_texts(every, labels, keep).collect()
    }
    assert found == expected(rows + more, marks)


def test_missing_and_repeated_ids(spark, keep):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_texts(spark.createDataFrame([], "doc_id long, lang string, text string"), labels, keep).count() == 0
    rows = [(None, None, None), (1, "en", "# " * 200), (1, "en", " ".join(map(str, range(300))))]
    found = filter_audit.audit_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels, keep)
    kept = {r.part: r.kept for r in found.where("filter_order = 'ABCDE' AND step = 5").collect()}
    assert kept == {"": 1, "en": 0}
