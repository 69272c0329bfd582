"""Secret scan, quality classifier and quality rules."""

import time

import numpy as np

from ebbflow.llm import quality_model, quality_rules, secrets
from ebbflow.llm.trees import fit_forest, fit_tree, score
from tests.llm.conftest import prose

# Made up for these tests; never a real credential.
TOKEN = "9f3c1e7ab24d08865c1ffe0912ab34cd77e8a1b0"


def test_trees_learn_a_rule():
    x = np.random.default_rng(0).uniform(size=(600, 4))
    y = ((x[:, 1] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    for trees in ([fit_tree(x[:400], y[:400])], fit_forest(x[:400], y[:400])):
        assert ((score(trees, x[400:]) >= 0.5) == y[400:]).mean() > 0.93


def test_forest_tells_held_out_findings_apart():
    findings = secrets.starter_findings()
    forest = secrets.train(findings[:3000])
    facts = np.array([secrets.features(*f[:4]) for f in findings[3000:]])
    right = (score(forest, facts) >= 0.5) == [f.is_secret for f in findings[3000:]]
    assert right.mean() > 0.97


def test_scan_finds_tokens_and_redacts_only_them(spark, odd_docs, no_docs):
    forest = secrets.train(secrets.starter_findings())
    text = f'see com/example/application/Main.java then token = "{TOKEN}" and commit {TOKEN}'
    docs = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, score int")
    found = secrets.scan(docs, forest).collect()
    assert [text[r.start:r.start + r.length] == r.value for r in found] == [True] * 3
    assert [r.start for r in found if r.score >= 0.5] == [text.index(TOKEN)]
    assert secrets.redact(docs, forest).first() == (1, text.replace(TOKEN, "[secret]", 1), 5)
    assert sorted(map(str, secrets.redact(odd_docs, forest).collect())) == sorted(
        map(str, odd_docs.collect()))
    assert {r.doc_id for r in secrets.scan(odd_docs, forest).collect()} == {10}
    assert secrets.scan(no_docs, forest).count() == secrets.redact(no_docs, forest).count() == 0


def test_short_passwords_are_found_by_their_name():
    forest = secrets.train(secrets.starter_findings())
    # All passwords here are made up for the test.
    for text, value in (('password = "S3cr3t!pass"', "S3cr3t!pass"), ("DB_PASSWORD=x7#Kp2$q", "x7#Kp2$q"),
                        ("pwd: 'Winter2031!'", "Winter2031!"), (f"API_TOKEN={TOKEN}", TOKEN)):
        found = list(secrets.candidates(f"then set {text} and go on"))
        assert [c[2] for c in found] == [value]
        assert score(forest, np.array([found[0][3]]))[0] >= 0.5
    for text in ("password: required", "token = None", "key = value", "password = get_password()"):
        assert all(score(forest, np.array([c[3]]))[0] < 0.5 for c in secrets.candidates(text))


def test_credentials_anywhere_in_a_value():
    """All made up for the test."""
    forest = secrets.train(secrets.starter_findings())
    token = "9f2c4b7a1e8d3056bb41c7e29a60d8f3417ce5ab"
    for text in (f'tokens = ["{token}"]', f"tokens = ['{token}', 'x']", f'{{"auth": {{"token": "{token}"}}}}',
                 f'connect(token="{token}")', f"secret_key                                  =  {token}",
                 f"{'long_' * 20}password = '{token}'", f"keys: [{token}]", f"login(password=({token}))"):
        found = list(secrets.candidates(text))
        scores = secrets.score(forest, np.array([f[3] for f in found]))
        assert max(s for f, s in zip(found, scores) if f[2] == token) >= 0.5, text


def test_candidates_take_time_in_proportion():
    for piece in ("token", "password=", "key = [", "a ", "token = ", "=", '"', "key:"):
        began = time.process_time()
        assert sum(1 for _ in secrets.candidates(piece * (400_000 // len(piece)))) >= 0
        assert time.process_time() - began < 15, piece


def test_path_counts(spark):
    findings = secrets.starter_findings()
    apart = [[f.path in ("tests/unit", "docs/guide") for f in findings if f.is_secret == s] for s in (True, False)]
    assert np.mean(apart[0]) < np.mean(apart[1]) / 2
    forest = secrets.train([secrets.Finding("token ", TOKEN, "", p, p == "src") for p in ("src", "tests")] * 50)
    docs = spark.createDataFrame([(TOKEN, "src"), (TOKEN, "tests")], "text string, source string")
    assert [r.text for r in secrets.redact(docs, forest, path="source").collect()] == ["[secret]", TOKEN]


def test_classifier_on_held_out_texts(spark, odd_docs, no_docs):
    def text(i):
        return prose(i, 60) if i % 4 else prose(i, 30).replace(" ", " | ")

    rows = [(i, text(i), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.train(docs.where("doc_id < 300"))
    scores = quality_model.score(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scores]) > 0.95
    odd = quality_model.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_model.score(no_docs, quality_model.train(docs.where("false"))).count() == 0


def test_remembered_words_score_as_their_buckets_do():
    model = quality_model.Model(np.random.default_rng(1).normal(size=quality_model.BUCKETS), 0.1)
    text = "one two two one three two two " + prose(3, 50)
    at, counts = quality_model.buckets(text)
    want = 1 / (1 + np.exp(-(model.weight[at] @ counts / counts.sum() + 0.1)))
    assert abs(quality_model.chance(text, model, quality_model._Words(model.weight)) - want) < 1e-9


def _repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_rule_measures_match_plain_counting(spark):
    block = prose(5, 12)
    texts = ["a b c d e f g h", "x " * 30, f"{block} {prose(6, 9)} {block} {prose(7, 3)}",
             f"{block}\n{block}\n \n{block}x", "# one *two* $3 \x0b%&|<>", "ß É 漢 😀 word joined"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.judge(docs).collect():
        text = texts[r.row.doc_id]
        words = text.translate(dict.fromkeys(range(9, 14), " ")).replace(" ", "\0").split()
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), _repeated(words))


def test_natural_text_stays_and_junk_goes(spark, odd_docs, no_docs):
    good = ("It was the best of the days for a walk to the river, and the people of the town "
            "came with their children in the morning. As the sun rose on the water, this was all "
            "that they had hoped for, and it is still told by the old men at the inn. ") * 1
    rows = [(1, good), (2, good.upper()), (3, good.replace(" ", "%%% ")), (4, "word " * 100),
            (5, "too short"), (6, prose(1, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_natural(docs).collect()] == [1]
    assert quality_rules.judge(odd_docs).count() == odd_docs.count()
    assert quality_rules.keep_natural(odd_docs).columns == odd_docs.columns
    assert quality_rules.keep_natural(no_docs).count() == 0


def test_rules_run_without_python_or_shuffle(spark, odd_docs):
    plan = quality_rules.keep_natural(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(w in plan for w in ("Python", "Arrow", "Exchange"))
