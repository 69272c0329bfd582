"""Property tests of the range-bucketed scans against brute-force models.

Random keyed rows (with ties in the order column and null values) must give
the same answer whatever the bucket size and input partitioning.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ebbflow.plans import ordered

ROWS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", "c"]),
                          st.integers(0, 40),
                          st.one_of(st.none(), st.integers(-5, 20))),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, t long, v int")
    return df.repartition(parts), data


def _by_key(data):
    groups = defaultdict(list)
    for seq, k, t, v in sorted(data, key=lambda r: (r[2], r[0])):
        groups[k].append((seq, t, v))
    return groups


@SETTINGS
@given(rows=ROWS, target=st.sampled_from([1, 3, 10, 10 ** 6]),
       parts=st.integers(1, 5))
def test_running_matches_model(spark, rows, target, parts):
    from pyspark.sql import functions as F
    df, data = _frame(spark, rows, parts)
    out = ordered.running(df, "k", ["t", "seq"], {
        "s": ("sum", F.col("v")), "c": ("count", F.col("v")),
        "m": ("max", F.col("v")), "f": ("first", F.col("v"))},
        target_rows=target)
    got = {r.seq: (r.s, r.c, r.m, r.f) for r in out.collect()}
    want = {}
    for items in _by_key(data).values():
        seen = []
        first = items[0][2]
        for seq, _, v in items:
            if v is not None:
                seen.append(v)
            want[seq] = (sum(seen) if seen else None, len(seen),
                         max(seen) if seen else None, first)
    assert got == want


@SETTINGS
@given(rows=ROWS, target=st.sampled_from([1, 2, 7, 10 ** 6]),
       parts=st.integers(1, 5), before=st.integers(0, 3),
       after=st.integers(0, 3))
def test_neighbors_match_model(spark, rows, target, parts, before, after):
    df, data = _frame(spark, rows, parts)
    out = ordered.neighbors(df, "k", ["t", "seq"], ["seq"], before=before,
                            after=after, position="pos", target_rows=target)
    got = {r.seq: ([x.seq for x in r.prev_rows] if before else [],
                   [x.seq for x in r.next_rows] if after else [], r.pos)
           for r in out.collect()}
    want = {}
    for items in _by_key(data).values():
        seqs = [s for s, _, _ in items]
        for i, s in enumerate(seqs):
            want[s] = (seqs[max(0, i - before):i] if before else [],
                       seqs[i + 1:i + 1 + after] if after else [], i + 1)
    assert got == want


@SETTINGS
@given(rows=ROWS, target=st.sampled_from([1, 4, 10 ** 6]),
       parts=st.integers(1, 4), gap=st.integers(0, 6))
def test_segments_match_model(spark, rows, target, parts, gap):
    df, data = _frame(spark, rows, parts)
    out = ordered.neighbors(df, "k", ["t", "seq"], ["t", "seq"],
                            opens=lambda p, c: c["t"] - p["t"] > gap,
                            target_rows=target)
    got = {r.seq: (r.seg_start.t, r.seg_start.seq) for r in out.collect()}
    want = {}
    for items in _by_key(data).values():
        start, prev = None, None
        for seq, t, _ in items:
            if prev is None or t - prev > gap:
                start = (t, seq)
            want[seq] = start
            prev = t
    assert got == want


@SETTINGS
@given(rows=ROWS, target=st.sampled_from([1, 5, 10 ** 6]),
       parts=st.integers(1, 4))
def test_running_set_and_top_match_model(spark, rows, target, parts):
    df, data = _frame(spark, rows, parts)
    sets = ordered.running_set(df, "k", ["t", "seq"], "v", "vals",
                               target_rows=target)
    tops = ordered.running_top(df, "k", ["t", "seq"], "v", 3, "top",
                               target_rows=target)
    got_sets = {r.seq: list(r.vals) for r in sets.collect()}
    got_tops = {r.seq: list(r.top) for r in tops.collect()}
    want_sets, want_tops = {}, {}
    for items in _by_key(data).values():
        seen = []
        for seq, _, v in items:
            if v is not None:
                seen.append(v)
            want_sets[seq] = sorted(set(seen))
            want_tops[seq] = sorted(seen, reverse=True)[:3]
    assert got_sets == want_sets
    assert got_tops == want_tops


def test_hot_key_is_split_into_bounded_buckets(spark):
    from pyspark.sql import functions as F
    # Made-up log where one key holds 90% of the rows.
    n = 20000
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), F.col("id") % 7))
        .otherwise(F.lit("hot")).alias("k"),
        (F.col("id") % 5).cast("int").alias("v"))
    target = 1000
    buckets = ordered.with_bucket(df, "k", "seq", target).groupBy("k", "_bkt").count()
    sizes = buckets.agg(F.max("count"), F.countDistinct("_bkt")).first()
    assert sizes[0] <= 2 * target and sizes[1] >= 0.9 * n // target
    assert buckets.where("k != 'hot'").groupBy("k").count().agg(F.max("count")).first()[0] == 1
    out = ordered.running(df, "k", "seq", {"s": ("sum", F.col("v"))},
                          target_rows=target)
    hot = [r.s for r in out.where("k = 'hot'").orderBy("seq").collect()]
    vals = [r.v for r in df.where("k = 'hot'").orderBy("seq").collect()]
    running, total = [], 0
    for v in vals:
        total += v
        running.append(total)
    assert hot == running


def test_stray_time_leaves_ranges_even(spark):
    from pyspark.sql import functions as F
    # Made-up readings of one sensor, one of them with a clock at 1970.
    df = spark.range(10_000).select(
        F.col("id").alias("seq"), F.lit("s").alias("k"),
        F.when(F.col("id") == 5, 0).otherwise(1_700_000_000_000 + F.col("id")).alias("ts"))
    largest = ordered.with_bucket(df, "k", "ts", 500).groupBy("_bkt").count().agg(
        F.max("count")).first()[0]
    assert largest <= 1000


def test_null_keys_number_as_one_key(spark):
    df = spark.createDataFrame([(None if i % 2 else "a", i) for i in range(20)],
                               "k string, seq long")
    for target in (3, 1000):
        got = ordered.row_number(df, "k", "seq", "n", target).where("k is null")
        assert sorted((r.seq, r.n) for r in got.collect()) == [
            (2 * i + 1, i + 1) for i in range(10)]


def test_checkpoint_location_comes_from_session(spark, monkeypatch):
    import pytest
    from ebbflow.streaming import streams
    assert streams.checkpoint_for(spark, "q", "/tmp/x") == "/tmp/x"
    monkeypatch.setattr(streams, "checkpoint_dir", lambda s: "/tmp/shared-ck/")
    assert streams.checkpoint_for(spark, "q") == "/tmp/shared-ck/q"
    monkeypatch.setattr(streams, "checkpoint_dir", lambda s: None)
    with pytest.raises(ValueError):
        streams.checkpoint_for(spark, "q")


def _largest(df, keys=()):
    from pyspark.sql import functions as F
    sizes = df.groupBy(*keys, "_bkt").agg(F.count("*").alias("n")).agg(F.max("n"), F.count("*"))
    return tuple(sizes.first())


def test_a_hundred_thousand_ranges_keep_their_size(spark):
    rows = spark.range(1_200_000).selectExpr("id * 7919 % 1200007 as t", "id as seq")
    most, ranges = _largest(ordered.with_bucket(rows, None, ["t", "seq"], 12))
    assert most <= 24 and ranges >= 100_000


def test_ranges_keep_their_size_if_most_rows_share_a_time(spark):
    from pyspark.sql import functions as F
    rows = spark.range(300_000).selectExpr(
        "if(id % 10 = 0, id, 777) as t", "id as seq", "if(id % 4 = 0, null, 'k') as k")
    cut = ordered.with_bucket(rows, "k", ["t", "seq"], 1500)
    most, ranges = _largest(cut, ["k"])
    assert most <= 3000 and ranges >= 150
    # Ranges follow the order of the sort key.
    ends = cut.groupBy("k", "_bkt").agg(F.min(F.struct("t", "seq")), F.max(F.struct("t", "seq")))
    last = {}
    for k, _, low, high in sorted(ends.collect(), key=lambda r: (str(r[0]), r[1])):
        assert low > last.get(k, (-1, -1))
        last[k] = high


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sets_are_built_only_where_a_value_first_appears(spark):
    df = spark.range(100).selectExpr("id as seq", "'k' as k", "cast(id % 7 as int) as v")
    for target in (10, 1000):
        plan = _plan(ordered.running_set(df, "k", "seq", "v", "vals", target))
        below = plan[plan.index("collect_set("):]
        assert "Aggregate" in below and below.index("Aggregate") < below.index("Range")


def test_rows_that_tie_share_one_set(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 3), ("a", 2, None), (None, 1, 4), (None, 0, None)],
                               "k string, seq long, v int")
    for target in (1, 1000):
        got = ordered.running_set(df, "k", "seq", "v", "vals", target).collect()
        assert sorted((str(r.k), r.seq, r.vals) for r in got) == [
            ("None", 0, []), ("None", 1, [4]), ("a", 1, [3, 5]), ("a", 1, [3, 5]), ("a", 2, [3, 5])]


def test_ranges_are_looked_up_by_compiled_code(spark):
    df = spark.range(1000).selectExpr("id as seq", "'k' as k")
    assert "lambda" not in _plan(ordered.with_bucket(df, "k", "seq", 10))
