"""Find credentials in documents and tell them from look-alikes.

Broad patterns propose candidates: long runs of key characters, and any value
given to a name such as ``password``. A random forest then removes the false
ones: hashes, identifiers, paths, card numbers, words, code. It judges a candidate by
its length, the transitions between its characters, how much of it dictionary
words cover, the path it comes from and the words beside it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.trees import Tree, fit_forest, score

#: Candidates: unbroken runs of the characters that keys and tokens use. In
#: ``NAME=value`` the value is a run of its own.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.\-])[A-Za-z0-9][A-Za-z0-9+/_.\-]{14,}(?:[A-Za-z0-9]=*|=+)")
#: A name that is given a value.
NAMED = re.compile(r"""(?<![\w\-])([\w\-]++)["']?[ \t]*+(?:=>|:=|=(?!=)|:(?!:))""")
#: Names of credentials. What they are given is a candidate, of any length and characters.
CREDENTIAL = re.compile(r"""(?:(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|api_?key)
    |(?<![A-Za-z])(?i:key|pass|auth)|(?<=[a-z])(?:Key|Pass|Auth))s?(?![a-z])""", re.VERBOSE)
#: The value, or the first one of a list, an object or a call.
VALUE = re.compile(r"""[ \t\[({]*+(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'\[({]\S*))""")
#: Characters of text looked at on either side.
AROUND = 48
#: Words beside a credential, and words beside a look-alike.
SECRET_WORDS = ("secret token password passwd pwd key apikey credential credentials "
                "auth authorization bearer access private login client").split()
BENIGN_WORDS = ("commit sha sha1 sha256 md5 hash checksum digest etag uuid guid id revision "
                "version build card phone account order invoice url http https www href src "
                "file path image import class function example").split()
#: Names that a password is given to.
PASSWORD_WORDS = "password password passwd pwd secret token key credential".split()
#: Parts that identifiers and paths are made of.
DICTIONARY = ("the and for with from that this user name file path data test main index "
              "config value table column model service client server request response handler "
              "manager factory default application component module package library source "
              "build target release version system process message event stream query result "
              "error warning number string object list array item order account customer "
              "product image document report summary public private static return import "
              "export update delete create insert select example common util helper "
              "windows linux home local share include http www com org net html").split()
_PARTS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_TEST_PATH = re.compile(r"(^|[/_.\-])(tests?|spec|fixtures?|examples?|samples?|docs?|mocks?)([/_.\-]|$)")


class Finding(NamedTuple):
    """A labelled candidate with its surroundings."""

    before: str
    value: str
    after: str
    path: str
    is_secret: bool


def features(before: str, value: str, after: str, path: str) -> list[float]:
    """What the forest judges a candidate by."""
    low, size = value.lower(), len(value)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    counts = [kinds.count(k) / size for k in range(4)]
    steps = list(zip(kinds, kinds[1:]))
    words = re.findall(r"[a-z0-9]+", before.lower())[-4:]
    words = [w.removesuffix("s") if w not in SECRET_WORDS + BENIGN_WORDS else w for w in words]
    spread = -sum(n / size * math.log2(n / size) for n in map(value.count, set(value)))
    vowels = sum(c in "aeiou" for c in low) / max(1, sum(c.isalpha() for c in low))
    return [
        size, *counts, spread, vowels,
        sum(a != b for a, b in steps) / max(1, len(steps)),
        sum({a, b} == {0, 1} or {a, b} == {0, 2} for a, b in steps) / max(1, len(steps)),
        sum(len(m.group()) for m in _PARTS.finditer(low)) / size,
        max(map(len, re.split(r"[^A-Za-z]+", value))) / size,
        float(set(low) <= set("0123456789abcdef-")),
        value.count("/") + value.count("."), value.count("-") + value.count("_"),
        sum(w in SECRET_WORDS for w in words), sum(w in BENIGN_WORDS for w in words),
        float(bool(re.search(r"""[=:][\s\[({]*["']?$""", before))),
        float(before[-1:] in "\"'" and after[:1] in "\"'" and bool(before)),
        float(bool(_TEST_PATH.search(path.lower()))),
    ]


def starter_findings(rows: int = 4000, seed: int = 11) -> list[Finding]:
    """Labelled findings to begin with, until a team has its own.

    Made up by rule for training; none was ever a real credential. Half are random
    keys and passwords where a credential stands, half are look-alikes: random
    hashes beside words such as ``commit``, identifiers, paths, hosts, card numbers, and
    words, numbers and code that are given to a credential's name.
    """
    random = np.random.default_rng(seed)
    hexes, digits = "0123456789abcdef", "0123456789"
    letters = "abcdefghijklmnopqrstuvwxyz"
    mixed = letters + letters.upper() + digits

    def pick(options) -> str:
        return options[int(random.integers(len(options)))]

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(pick(alphabet) for _ in range(int(random.integers(low, high + 1))))

    def prose() -> str:
        return " ".join(draw(letters, 2, 9) for _ in range(int(random.integers(0, 5))))

    def assigned() -> tuple[str, str]:
        name = pick(["", "", "my_", "db_", "app_"]) + pick(PASSWORD_WORDS)
        quote = pick(['"', "'", ""])
        return name + pick([" = ", "=", ": ", ":", '": ']) + quote, quote

    def password() -> tuple[str, str, str]:
        before, quote = assigned()
        signs = "!@#$%^&*?+-_"
        value = pick([draw(mixed + signs, 8, 20), draw(mixed, 8, 15),
                      draw(letters, 3, 8).title() + draw(digits, 1, 4) + draw(signs, 1, 2),
                      draw(letters, 2, 5) + draw(digits, 1, 3) + draw(signs, 1, 2) + draw(letters, 2, 6)])
        return before, value, quote

    def no_password() -> tuple[str, str, str]:
        before, quote = assigned()
        word, other = pick(DICTIONARY), pick(DICTIONARY)
        return before, pick([
            word, draw(letters, 2, 10), f"{word} {other}", f"{word}_{other}", f"{word}.{other}",
            f"{word}.{other}()", f"get_{word}()", f"{word}[{other}]", f"${{{word}_{other}}}".upper(),
            f"<{word}-{other}>", draw(digits, 1, 5), pick(["None", "null", "true", "False", "str"]),
            "*" * int(random.integers(3, 12))]), quote

    def secret() -> tuple[str, str, str]:
        value = pick([draw(hexes, 32, 64), draw(mixed, 20, 64), draw(mixed + "+/", 40, 88),
                      pick(["sk_", "pk-", "tok_", "key-"]) + draw(mixed, 20, 40)])
        name = pick(["", "", "my_", "api_", "app_"]) + pick(SECRET_WORDS)
        sign = pick([" = ", "=", ": ", ":", " "])
        quote = pick(['"', "'", "", '"']) if sign != " " else '"'
        return f"{name}{sign}{quote}", value, quote

    def look_alike() -> tuple[str, str, str]:
        words = [pick(DICTIONARY) for _ in range(int(random.integers(3, 7)))]
        name = pick(BENIGN_WORDS)
        sign = pick([" ", " ", ": ", " = ", '="', ' = "'])
        quote = '"' if sign[-1] == '"' else ""
        value, free = [
            (draw(hexes, 32, 64), False), ("-".join(draw(hexes, n, n) for n in (8, 4, 4, 4, 12)), False),
            (draw(digits, 16, 19), True), ("/".join(words), True), ("_".join(words), True),
            ("".join(w.title() for w in words), True), (".".join(words), True),
            (draw(letters, 16, 32), True), ("-".join(draw(letters, 3, 9) for _ in range(4)), True),
            (f"{draw(letters, 3, 8)}{draw(digits, 0, 2)}.{draw(letters, 4, 12)}.{pick(['com', 'org', 'net'])}", True),
        ][int(random.integers(10))]
        return (prose() + " " if free and random.random() < 0.7 else f"{name}{sign}"), value, quote

    found = []
    for i in range(rows):
        kinds = (secret, look_alike) if i % 8 < 4 else (password, no_password)
        before, value, after = kinds[i % 2]()
        case = str.upper if random.random() < 0.1 else str
        # Tests and guides hold far more look-alikes than credentials.
        apart = random.random() < (0.1 if i % 2 == 0 else 0.4)
        path = pick(["tests/unit", "docs/guide"] if apart else ["", "", "src/app", "web", "config/prod"])
        found.append(Finding(case(f"{prose()} {before}"), case(value),
                             f"{after} {prose()}", path, i % 2 == 0))
    return found


def train(findings: list[Finding], trees: int = 40) -> list[Tree]:
    """Fit the forest on labelled findings, some thousand at most."""
    return fit_forest(np.array([features(*f[:4]) for f in findings]),
                      np.array([f.is_secret for f in findings], float), trees)


def candidates(text: str, path: str = "") -> Iterator[tuple[int, int, str, list[float]]]:
    """Start, end, value and features of each candidate in a text.

    A key inside a longer value is a candidate of its own, so they may overlap.
    """
    spans = {m.span() for m in CANDIDATE.finditer(text)}
    end = 0
    for name in NAMED.finditer(text):  # a name inside a value belongs to it
        if name.end() > end and CREDENTIAL.search(name[1]) and (m := VALUE.match(text, name.end())):
            start, end = m.span(m.lastindex)
            if m.lastindex == 3:  # without quotes, what closes the sentence or list isn't part of it
                closing = "".join(b for a, b in ("()", "[]", "{}") if a not in m[3])
                end = start + len(m[3].rstrip(",;.\"'" + closing) or m[3])
            spans.add((start, end))
    for start, end in sorted(spans):
        value = text[start:end]
        yield start, end, value, features(
            text[max(0, start - AROUND):start], value, text[end:end + AROUND], path)


def scan(docs: DataFrame, forest: list[Tree], path: str | None = None) -> DataFrame:
    """Score every candidate in the whole text of every document.

    Returns a row for each: ``doc_id, start, length, value, score``; the position
    counts characters from 0. ``path`` names a column with the document's
    path. Null and empty texts have no candidates; rows may repeat, then so
    do their findings. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc.as_py(), *c) for doc, text, place in zip(*batch.columns)
                     for c in candidates(text.as_py() or "", place.as_py() or "")]
            if found:
                ids, starts, ends, values, facts = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                     pa.array(values), pa.array(score(forest, np.array(facts)))],
                    ["doc_id", "start", "length", "value", "score"])

    place = F.lit("") if path is None else F.col(path).cast("string")
    return docs.select(F.col("doc_id").cast("long"), "text", place.alias("path")).mapInArrow(
        run, "doc_id long, start long, length long, value string, score double")


def redact(docs: DataFrame, forest: list[Tree], threshold: float = 0.5,
           mark: str = "[secret]", path: str | None = None) -> DataFrame:
    """The same documents with each credential replaced by ``mark``.

    Keeps all rows and columns; null and empty texts stay as they are. ``path``
    names a column with the document's path.
    """
    def clean(text: str, place: str) -> str:
        found = list(candidates(text, place))
        if not found:
            return text
        kept, at = [], 0
        for (start, end, *_), s in zip(found, score(forest, np.array([c[3] for c in found]))):
            if s >= threshold:
                kept += [text[at:start], mark] if start >= at else []
                at = max(at, end)
        return "".join([*kept, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            places = [""] * len(texts) if path is None else batch.column(
                batch.schema.get_field_index(path)).to_pylist()
            new = pa.array([None if t is None else clean(t, str(p or "")) for t, p in zip(texts, places)],
                           batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new)

    return docs.mapInArrow(run, docs.schema)
