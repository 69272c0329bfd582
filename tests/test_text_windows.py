"""Text, window and late-data jobs checked against SQL and hand-made rows."""

import pytest
from pyspark.sql import functions as F

from ebbflow import jobs
from ebbflow.functions.text import split_tokens
from ebbflow.operators import lateness, text, windows
from ebbflow.tables import load
from tests.conftest import assert_same

CASES = [
    (jobs.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (jobs.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (jobs.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (jobs.recoverable_word_count, text.RECOVERABLE_WORD_COUNT_SQL),
    (jobs.token_log, text.TOKEN_LOG_SQL),
    (jobs.tumbling_window_rows, windows.TUMBLING_WINDOW_ROWS_SQL),
    (jobs.tumbling_window_sum, windows.TUMBLING_WINDOW_SUM_SQL),
    (jobs.tumbling_window_avg, windows.TUMBLING_WINDOW_AVG_SQL),
    (jobs.sliding_window_rows, windows.SLIDING_WINDOW_ROWS_SQL),
    (jobs.session_window_rows, windows.SESSION_WINDOW_ROWS_SQL),
    (jobs.watermark_trace, lateness.WATERMARK_TRACE_SQL),
    (jobs.split_late_rows, lateness.SPLIT_LATE_ROWS_SQL),
    (jobs.window_with_lateness, lateness.WINDOW_WITH_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_split_edge_cases(spark):
    df = spark.createDataFrame([(" a  b  ",), ("  ",), ("",), ("a\tb c",)],
                               "line string")
    got = [r[0] for r in df.select(split_tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["a\tb", "c"]]
    commas = spark.createDataFrame([(",,",), ("a,,b,",), ("x y",)], "line string")
    got = [r[0] for r in commas.select(split_tokens("line", ",")).collect()]
    assert got == [[], ["a", "", "b"], ["x y"]]


def test_tokens_rejoin_to_line(spark, sf_small):
    lines = load(spark, sf_small, "text_lines")
    pieces = F.sort_array(F.collect_list(F.struct("pos", "word")))
    toks = text.tokenize(lines).groupBy("seq").agg(pieces.alias("t")).collect()
    original = {r.seq: r.line for r in lines.collect()}
    for r in toks:
        assert " ".join(x.word for x in r.t) == original[r.seq].rstrip(" ")


def test_running_word_count_small_buckets(spark, sf_small):
    lines = load(spark, sf_small, "text_lines")
    assert_same(text.running_word_count(lines, target_rows=25),
                text.RUNNING_WORD_COUNT_SQL, sf_small)


def _rows(spark, times, sensor="s"):
    rows = [(i + 1, sensor, t, 1) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


def test_late_examples(spark):
    r = _rows(spark, [1000, 8000, 2000, 10000, 3000])
    late = lateness.split_late_rows(r).where("is_late").orderBy("seq")
    assert [x.ts for x in late.collect()] == [2000, 3000]
    fired = lateness.window_with_lateness(r).orderBy("window_start", "firing")
    got = [(x.window_start, x.firing, x.seqs) for x in fired.collect()]
    assert got == [(0, 0, [1]), (0, 1, [1, 3]), (5000, 0, [2]), (10000, 0, [4])]


def test_session_example(spark):
    out = windows.session_rows(_rows(spark, [0, 3000, 6001]), target_rows=1)
    got = sorted((x.window_start, x.window_end) for x in out.collect())
    assert got == [(0, 6000), (6001, 9001)]


@pytest.mark.parametrize("target", [5, 60])
def test_small_buckets_change_nothing(spark, sf_small, target):
    r = load(spark, sf_small, "sensor_readings")
    assert_same(windows.session_rows(r, target_rows=target),
                windows.SESSION_WINDOW_ROWS_SQL, sf_small)
    assert_same(lateness.window_with_lateness(r, target_rows=target),
                lateness.WINDOW_WITH_LATENESS_SQL, sf_small)


def test_line_ends_are_ordinary_characters(spark):
    from ebbflow.functions.text import split_tokens
    lines = {"foo  \r": ["foo", "", "\r"], "a \n": ["a", "\n"], "a \x85": ["a", "\x85"],
             "a  ": ["a"], "": [""], "  ": []}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r[0]: r[1] for r in rows.select("line", split_tokens("line")).collect()} == lines
