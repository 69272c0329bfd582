"""Filter interactions against filters that are run one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from ebbflow.llm import filter_audit
from tests.llm.conftest import prose

KEYS = ["part", "filter_order", "step"]
LOSSES = {"good_lost": "good", "toxic_lost": "toxic"}


def run_in_turn(docs: list[tuple], labels: dict) -> dict:
    """Every figure by running the filters over the rows."""
    texts = [(i, t or "", s or "") for i, t, s in docs]

    def fails(doc):
        doc_id, text, _ = doc
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": doc_id is not None and any(
                    o is not None and o < doc_id and t == text for o, t, _ in texts)}

    judged = [(d[2], fails(d), labels.get(d[0], (0, 0))) for d in texts]
    found = {}
    for part in {d[2] for d in texts}:
        rows = [(f, mark) for p, f, mark in judged if p == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, own in enumerate(order, 1):
                gone = [r for r in left if r[0][own]]
                left = [r for r in left if not r[0][own]]
                failing = [r for r in rows if r[0][own]]
                share[own] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone),
                    sum(sum(f.values()) == 1 for f, _ in failing),
                    sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)]
        for (p, order, step), figures in found.items():
            if p == part:
                figures.append(share[order[step - 1]])
    return found


@pytest.fixture(scope="module")
def small():
    """Rows that fail one, several or no filter, with copies across parts."""
    clean = [(i, prose(i, 60), f"s{i % 3}") for i in range(12)]
    return clean + [
        (20, prose(3, 60), "s1"), (21, prose(3, 60), "s2"), (22, "few words", "s0"),
        (23, "few words", None), (24, "SHOUTING " * 60, "s0"), (25, "a | b " * 30, "s1"),
        (26, None, "s1"), (27, "", ""), (28, prose(28, 50_000), "s2"), (None, "few words", "s0"),
        (22, "few words", "s0"), (30, prose(30, 60) + " #", "s2"), (31, " É " * 60, "s2")]


def test_same_as_running_the_filters_in_turn(spark, small):
    labels = {1: (1, 0), 20: (1, 1), 22: (None, 1), 24: (0, 1), 25: (1, 0), 99: (1, 1)}
    docs = spark.createDataFrame([(*d, "x") for d in small],
                                 "doc_id long, text string, source string, part string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()],
                                  "doc_id long, quality int, toxic int")
    rows = filter_audit.interactions(filter_audit.failures(docs, marks), "ABCDE", LOSSES).collect()
    got = {tuple(r[k] for k in KEYS): [r[c] for c in r.asDict() if c not in KEYS] for r in rows}
    assert len(rows) == len(got) == 4 * 600
    assert got == run_in_turn(small, labels)


def test_no_rows_give_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    fails = filter_audit.failures(docs, marks)
    assert filter_audit.interactions(fails, "ABCDE", LOSSES).count() == 0


def test_any_number_of_filters(spark):
    rows = spark.createDataFrame([("p", True, True), ("p", True, None), ("p", False, False)],
                                 "part string, x boolean, y boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley)
           for r in filter_audit.interactions(rows, ["x", "y"]).collect()}
    assert got == {("xy", 1): (1, 2, 0, 1, 3), ("xy", 2): (1, 0, 1, 0, 1),
                   ("yx", 1): (2, 1, 0, 0, 1), ("yx", 2): (1, 1, 1, 1, 3)}
