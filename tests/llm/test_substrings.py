import numpy as np

from ebbflow.llm import substrings
from tests.llm.conftest import prose


def test_rolling_hash_is_the_shifted_sum():
    data = np.frombuffer(prose(1, 30).encode(), np.uint8)
    found = substrings.gear_hash(data)
    for at in (0, 3, 15, 16, 90):
        want = sum(int(substrings.GEAR[data[at - i]]) << i for i in range(min(at + 1, 16)))
        assert found[at] == want % 2**32


def test_cuts_resist_an_insertion(monkeypatch):
    text = prose(2, 3000).encode()
    moved = b"inserted words " + text
    before = {c + 15 for c in substrings.cuts(text)}
    assert len(before ^ set(substrings.cuts(moved))) <= 4
    whole = substrings.cuts(text).tolist()
    monkeypatch.setattr(substrings, "BLOCK", 1000)
    assert substrings.cuts(text).tolist() == whole


def test_shared_passage_goes_from_the_later_document(spark):
    shared, rows = prose(99, 60), []
    for i in range(40):
        rows.append((i, f"{prose(i, 100)} {shared if i % 2 else ''} {prose(i + 500, 100)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in substrings.remove_repeats(docs).collect()}
    core = " ".join(shared.split()[20:40])
    assert [i for i, t in found.items() if core in t] == [1]
    for i, text in rows:
        if i % 2 == 0 or i == 1:
            assert found[i] == text
        else:  # the document's own words all stay, and no word is cut or made
            left = found[i].split()
            assert left[:100] == prose(i, 100).split()
            assert left[-100:] == prose(i + 500, 100).split()
            assert set(left) <= set(text.split())


def test_odd_rows(odd_docs, no_docs):
    found = substrings.remove_repeats(odd_docs)
    assert found.columns == [*odd_docs.columns, "removed_bytes"]
    texts = [(r.doc_id, r.text) for r in found.collect()]
    old = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert len(texts) == len(old)
    changed = [(7, prose(6, 80))]  # all but its place in document 6
    assert sorted(map(str, set(old) - set(texts))) == list(map(str, changed))
    assert substrings.remove_repeats(no_docs).count() == 0
