"""Streaming forms replayed from files and compared with the batch jobs."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from ebbflow import jobs
from ebbflow.operators import traffic
from ebbflow.streaming import streams
from ebbflow.tables import load, load_stream
from tests.conftest import normalise


def chunked(src_dir, name, parts, extra=None):
    """Copy a log into ``parts`` files in seq order, oldest file first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("seq")
    out = tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")
    step = -(-table.num_rows // parts)
    slices = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    if extra is not None:
        slices.append(extra)
    for i, piece in enumerate(slices):
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return out


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_hot_items_stream_matches_batch(spark, sf_small):
    import pyarrow as pa
    flush = pa.table({"seq": [10**12], "user_id": [1], "item_id": [1],
                      "category_id": [1], "behavior": ["pv"],
                      "ts": [4_000_000_000]},
                     schema=pq.read_schema(os.path.join(sf_small, "behavior_log.parquet")))
    src = chunked(sf_small, "behavior_log", 4, flush)
    out, ck = scratch(), scratch()
    stream = load_stream(spark, src, "behavior_log", max_files_per_trigger=1)
    run(streams.start_hot_items(stream, out, ck, delay="800 days"))
    got = spark.read.parquet(out).where("window_start < 3999999999").drop("batch")
    want = jobs.hot_items(spark, sf_small)
    assert normalise(got.collect()) == normalise(want.collect())


def test_running_word_count_stream(spark, sf_small):
    src = chunked(sf_small, "text_lines", 5)
    stream = load_stream(spark, src, "text_lines", max_files_per_trigger=1)
    q = (streams.running_word_counts(stream).writeStream.format("memory")
         .queryName("rwc").option("checkpointLocation", scratch())
         .trigger(availableNow=True).start())
    run(q)
    got = spark.sql("SELECT * FROM rwc")
    assert normalise(got.collect()) == normalise(
        jobs.running_word_count(spark, sf_small).collect())


def test_recoverable_word_count_survives_restart(spark, sf_small):
    table_dir = chunked(sf_small, "text_lines", 6)
    files = sorted(os.listdir(table_dir))
    src = scratch()
    topic, second, ck = scratch(), scratch(), scratch()
    for f in files[:3]:
        shutil.copy2(os.path.join(table_dir, f), src)
    stream = load_stream(spark, src, "text_lines", max_files_per_trigger=1)
    run(streams.start_recoverable_word_count(stream, topic, second, ck))
    # Forget the last commit so the restart re-runs that batch.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for leftover in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, leftover)):
            os.remove(os.path.join(commits, leftover))
    for f in files[3:]:
        shutil.copy2(os.path.join(table_dir, f), src)
    stream = load_stream(spark, src, "text_lines", max_files_per_trigger=1)
    run(streams.start_recoverable_word_count(stream, topic, second, ck))
    want = normalise(jobs.recoverable_word_count(spark, sf_small).collect())
    got = normalise(spark.read.parquet(topic).drop("batch").collect())
    assert got == want
    assert spark.read.parquet(second).count() == len(want)


def test_token_log_stream(spark, sf_small):
    src = chunked(sf_small, "text_lines", 3)
    out = scratch()
    stream = load_stream(spark, src, "text_lines", max_files_per_trigger=1)
    run(streams.start_token_log(stream, out, scratch()))
    assert normalise(spark.read.parquet(out).collect()) == normalise(
        jobs.token_log(spark, sf_small).collect())


def test_dedupe_stream(spark, sf_small):
    src = chunked(sf_small, "behavior_log", 4)
    out, ck = scratch(), scratch()
    stream = load_stream(spark, src, "behavior_log", max_files_per_trigger=1)
    run(streams.start_dedupe(stream, out, ck))
    run(streams.start_dedupe(load_stream(spark, src, "behavior_log"), out, scratch()))
    got = spark.read.parquet(out).select("seq", *streams.RECORD_COLS)
    assert normalise(got.collect()) == normalise(
        jobs.dedupe_redelivered_behavior(spark, sf_small).collect())


def test_routes_stream(spark, sf_small):
    src = chunked(sf_small, "sensor_readings", 3)
    out = scratch()
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    run(streams.start_routes(stream, out, scratch()))
    got = spark.read.parquet(out).select("seq", "route", "id", "ts", "vc")
    assert normalise(got.collect()) == normalise(
        jobs.route_by_sensor(spark, sf_small).collect())


def test_reconcile_stream(spark, sf_small):
    o = load_stream(spark, chunked(sf_small, "order_log", 3), "order_log",
                    max_files_per_trigger=1)
    r = load_stream(spark, chunked(sf_small, "receipt_log", 3), "receipt_log",
                    max_files_per_trigger=1)
    q = (streams.reconcile_stream(o, r).writeStream.format("memory")
         .queryName("recon").option("checkpointLocation", scratch())
         .trigger(availableNow=True).start())
    run(q)
    assert normalise(spark.sql("SELECT * FROM recon").collect()) == normalise(
        jobs.payment_reconciliation(spark, sf_small).collect())


def test_bounded_reconciliation_loses_no_row(spark):
    import pyarrow as pa
    # Made-up payments: one pair close together, one a day apart, and last rows
    # far in the future that let older ones expire.
    pays = pa.table({"seq": [1, 2, 3], "order_id": [1, 2, 3], "event_type": ["pay"] * 3,
                     "tx_id": ["a", "b", "z"], "ts": [1000, 2000, 10**9]})
    receipts = pa.table({"seq": [1, 2, 3], "tx_id": ["a", "b", "y"], "pay_channel": ["w"] * 3,
                         "ts": [1100, 90_000, 10**9]})
    streams_in = []
    for name, rows in (("order_log", pays), ("receipt_log", receipts)):
        folder = scratch()
        for i in range(3):
            pq.write_table(rows.slice(i, 1), f"{folder}/{i}.parquet")
            os.utime(f"{folder}/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        streams_in.append(load_stream(spark, folder, name, max_files_per_trigger=1))
    run(_memory(streams.reconcile_stream(*streams_in, bound="20 minutes"), "bounded"))
    got = {(r.pay_seq, r.receipt_seq) for r in spark.sql("SELECT * FROM bounded").collect()}
    assert got == {(1, 1), (2, None), (None, 2)}


def test_blacklist_stream(spark, sf_small):
    src = chunked(sf_small, "ad_click_log", 3)
    stream = load_stream(spark, src, "ad_click_log", max_files_per_trigger=1)
    q = (streams.blacklist_stream(stream, delay="800 days").writeStream
         .format("memory").queryName("bl").outputMode("append")
         .option("checkpointLocation", scratch()).trigger(availableNow=True)
         .start())
    run(q)
    assert normalise(spark.sql("SELECT * FROM bl").collect()) == normalise(
        jobs.ad_click_blacklist(spark, sf_small).collect())


@pytest.mark.parametrize("which", ["channel", "pv"])
def test_running_counts_end_at_batch_values(spark, sf_small, which):
    name = "marketing_log" if which == "channel" else "behavior_log"
    stream = load_stream(spark, chunked(sf_small, name, 3), name,
                         max_files_per_trigger=1)
    agg = (streams.channel_counts(stream) if which == "channel"
           else streams.page_view_total(stream))
    q = (agg.writeStream.format("memory").queryName(f"cnt_{which}")
         .outputMode("complete").option("checkpointLocation", scratch())
         .trigger(availableNow=True).start())
    run(q)
    got = spark.sql(f"SELECT * FROM cnt_{which}")
    want = (jobs.channel_behavior_counts(spark, sf_small) if which == "channel"
            else traffic.page_view_count(load(spark, sf_small, "behavior_log")))
    assert normalise(got.collect()) == normalise(want.collect())


def _memory(df, name, mode="append"):
    return (df.writeStream.format("memory").queryName(name).outputMode(mode)
            .option("checkpointLocation", scratch()).trigger(availableNow=True)
            .start())


def test_windowed_streams_match_batch(spark, sf_small):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "behavior_log.parquet"))
    flush = pa.table({"seq": [10**12], "user_id": [1], "item_id": [1],
                      "category_id": [1], "behavior": ["pv"],
                      "ts": [4_000_000_000]}, schema=schema)
    src = chunked(sf_small, "behavior_log", 3, flush)
    stream = load_stream(spark, src, "behavior_log", max_files_per_trigger=1)
    run(_memory(streams.windowed_page_views(stream, "800 days"), "wpv"))
    got = spark.sql("SELECT * FROM wpv WHERE window_start < 3999999999")
    assert normalise(got.collect()) == normalise(
        jobs.windowed_page_views(spark, sf_small).collect())
    stream = load_stream(spark, src, "behavior_log", max_files_per_trigger=1)
    run(_memory(streams.windowed_unique_visitors(stream, "800 days"), "wuv"))
    got = spark.sql("SELECT * FROM wuv WHERE window_start < 3999999999")
    want = jobs.windowed_unique_visitors(spark, sf_small).select(
        "window_start", "window_end", "uv")
    assert normalise(got.collect()) == normalise(want.collect())


def test_new_visitors_stream(spark, sf_small):
    stream = load_stream(spark, chunked(sf_small, "behavior_log", 3),
                         "behavior_log", max_files_per_trigger=1)
    run(_memory(streams.new_visitors(stream), "nv"))
    got = spark.sql("SELECT count(*) AS n FROM nv").first().n
    assert got == jobs.unique_visitor_count(spark, sf_small).count()


def test_session_stream_matches_batch(spark, sf_small):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "sensor_readings.parquet"))
    flush = pa.table({"seq": [10**12], "id": ["flush"], "ts": [4_000_000_000_000],
                      "vc": [1]}, schema=schema)
    src = chunked(sf_small, "sensor_readings", 3, flush)
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    run(_memory(streams.session_rows(stream, "800 days", "3 seconds"), "ses"))
    got = spark.sql("SELECT id, window_start, _last + 3000 AS window_end, n, seqs,"
                    " vcs FROM ses WHERE id <> 'flush'")
    assert normalise(got.collect()) == normalise(
        jobs.session_window_rows(spark, sf_small).collect())


def test_config_routing_stream(spark, sf_small):
    out = scratch()
    stream = load_stream(spark, chunked(sf_small, "sensor_readings", 2),
                         "sensor_readings", max_files_per_trigger=1)
    cfg = os.path.join(sf_small, "config_updates.parquet")
    run(streams.start_config_routing(stream, cfg, out, scratch()))
    got = spark.read.parquet(out).drop("batch")
    assert normalise(got.collect()) == normalise(
        jobs.config_switch_routing(spark, sf_small).collect())


def test_upsert_stream(spark, sf_small):
    from ebbflow.sinks import writers
    from pyspark.sql import functions as F
    url = "jdbc:derby:memory:ebbflow_stream;create=true"
    writers.run_jdbc(spark, url, [
        'CREATE TABLE sensor_live ("id" VARCHAR(64) PRIMARY KEY, "ts" BIGINT, '
        '"vc" BIGINT)'])
    src = chunked(sf_small, "sensor_readings", 3)
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    records = stream.select("id", "seq", "ts", F.col("vc").cast("long"))
    run(streams.start_upsert(records, "id", "seq", url, "sensor_live", scratch(),
                             column_types="id VARCHAR(64)"))
    stored = spark.read.jdbc(url, "sensor_live")
    last = writers.latest_rows(load(spark, sf_small, "sensor_readings")
                               .select("id", "seq", "ts", F.col("vc").cast("long")),
                               ["id"], "seq").drop("seq")
    assert normalise(stored.collect()) == normalise(last.collect())


def test_lateness_and_index_streams_run(spark, sf_small):
    import json
    from tests.test_sinks_sources import FileKV
    src = chunked(sf_small, "sensor_readings", 3)
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    run(_memory(streams.windows_with_lateness(stream), "late_upd", "update"))
    # The last firing of a window holds the most readings: all those that the
    # window has, unless some came too late.
    last = {}
    for r in spark.sql("SELECT * FROM late_upd").collect():
        last[r.id, r.window_start] = max(last.get((r.id, r.window_start), []), r.seqs, key=len)
    whole = {(r.id, r.window_start): r.seqs for r in jobs.tumbling_window_rows(spark, sf_small).collect()}
    assert set(last) <= set(whole)
    assert all(set(v) <= set(whole[k]) for k, v in last.items())
    assert sum(last[k] == whole[k] for k in last) > 0.9 * len(whole)
    root = tempfile.mkdtemp(prefix="idx-", dir="/tmp")
    recs = jobs.sensor_json_to_topic(spark, sf_small).join(
        load(spark, sf_small, "sensor_readings").select("seq", "id"), "seq")
    rec_dir = tempfile.mkdtemp(prefix="recs-", dir="/tmp")
    recs.write.mode("overwrite").parquet(rec_dir)
    rstream = spark.readStream.schema(recs.schema).parquet(rec_dir)
    run(streams.start_search_index(rstream, "id", "seq", "value",
                                   lambda: FileKV(root), scratch()))
    want = {r.doc_id: json.loads(r.document) for r in
            jobs.sensor_to_search_index(spark, sf_small).collect()}
    kv = FileKV(root)
    assert {k: json.loads(kv._load(k)["doc"]) for k in want} == want


@pytest.mark.parametrize("kind", ["sum", "high", "login"])
def test_keyed_scans_match_batch(spark, sf_small, kind):
    name = "login_log" if kind == "login" else "sensor_readings"
    stream = load_stream(spark, chunked(sf_small, name, 4), name,
                         max_files_per_trigger=1)
    if kind == "sum":
        df, want = streams.running_sum_trace(stream), jobs.sensor_running_sum
    elif kind == "high":
        df, want = streams.consecutive_high_stream(stream), jobs.consecutive_high_alert
    else:
        df, want = streams.login_fail_pairs_stream(stream), jobs.login_fail_pairs
    run(_memory(df, f"scan_{kind}"))
    got = spark.sql(f"SELECT * FROM scan_{kind}")
    assert normalise(got.collect()) == normalise(want(spark, sf_small).collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_late_rows_are_split_as_in_batch(spark, sf_small, parts):
    stream = load_stream(spark, chunked(sf_small, "sensor_readings", parts),
                         "sensor_readings", max_files_per_trigger=1)
    out = scratch()
    run(streams.start_split_late(stream, out, checkpoint=scratch()))
    want = jobs.split_late_rows(spark, sf_small)
    for name, part in (("late", want.where("is_late")), ("on_time", want.where("not is_late"))):
        got = spark.read.parquet(f"{out}/{name}").select(*want.columns)
        assert part.count() > 0
        assert normalise(got.collect()) == normalise(part.collect())


@pytest.mark.parametrize("parts,files", [(1, 1), (7, 2)])
def test_windows_fire_again_as_in_batch(spark, sf_small, parts, files):
    """Also after a restart, and wherever the two streams cut their batches."""
    source, out = chunked(sf_small, "sensor_readings", parts), scratch()
    clock, firings, found = scratch(), scratch(), scratch()
    schema = load(spark, sf_small, "sensor_readings").schema.add("wm", "long").add(
        "window_start", "long")

    def follow():
        run(streams.start_clocked(load_stream(spark, source, "sensor_readings", max_files_per_trigger=1),
                                  out, checkpoint=clock))
        clocked = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(
            f"{out}/rows/batch=*")
        run(streams.window_firings(clocked).writeStream.format("parquet").option("path", found).option(
            "checkpointLocation", firings).trigger(availableNow=True).start())

    follow()
    # Made up: a reading of a later day, by which time every window has closed.
    last = pq.read_table(os.path.join(sf_small, "sensor_readings.parquet")).slice(0, 1).to_pylist()[0]
    import pyarrow as pa
    pq.write_table(pa.Table.from_pylist([last | {"seq": 10**12, "id": "end", "ts": 4 * 10**12}],
                   pq.read_schema(os.path.join(sf_small, "sensor_readings.parquet"))),
                   os.path.join(source, "part-9999.parquet"))
    follow()
    got = spark.read.parquet(found).collect()
    want = jobs.window_with_lateness(spark, sf_small).collect()
    assert any(r.firing > 0 for r in want)
    assert normalise(got) == normalise(want)


def test_windows_lose_no_row_that_was_on_time(spark, sf_small):
    # With the usual delay: what the split calls on time reaches a window.
    out = scratch()
    stream = load_stream(spark, chunked(sf_small, "sensor_readings", 6),
                         "sensor_readings", max_files_per_trigger=1)
    run(streams.start_split_late(stream, out, checkpoint=scratch()))
    on_time = spark.readStream.schema(load(spark, sf_small, "sensor_readings").schema).option(
        "maxFilesPerTrigger", 3).parquet(f"{out}/on_time/batch=*")
    run(_memory(streams.windowed_readings(on_time), "on_time_windows"))
    seqs = [s for r in spark.sql("SELECT seqs FROM on_time_windows").collect() for s in r.seqs]
    kept = spark.read.parquet(f"{out}/on_time")
    newest = kept.agg({"ts": "max"}).first()[0]
    # The last windows are still open when the stream ends.
    closed = {r.seq for r in kept.where(f"window_start + 5000 <= {newest - 3000}").collect()}
    assert len(seqs) == len(set(seqs)) and closed <= set(seqs)


@pytest.mark.parametrize("kind,job,slide", [
    ("rows", jobs.tumbling_window_rows, None), ("sum", jobs.tumbling_window_sum, None),
    ("avg", jobs.tumbling_window_avg, None), ("rows", jobs.sliding_window_rows, "2 seconds")])
def test_windowed_readings_match_batch(spark, sf_small, kind, job, slide):
    import pyarrow as pa
    # A made-up last reading far in the future closes every window.
    flush = pa.table({"seq": [10**12], "id": ["end"], "ts": [4 * 10**12], "vc": [1]},
                     schema=pq.read_schema(os.path.join(sf_small, "sensor_readings.parquet")))
    stream = load_stream(spark, chunked(sf_small, "sensor_readings", 3, flush),
                         "sensor_readings", max_files_per_trigger=1)
    name = f"win_{kind}_{'slide' if slide else 'tumble'}"
    run(_memory(streams.windowed_readings(stream, kind, "800 days", slide=slide), name))
    want = job(spark, sf_small)
    got = spark.sql(f"SELECT * FROM {name}").where("id != 'end'").select(*want.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_running_counts_of_views_and_visitors(spark, sf_small):
    def stream():
        return load_stream(spark, chunked(sf_small, "behavior_log", 4), "behavior_log",
                           max_files_per_trigger=1)

    out = scratch()
    run(streams.start_numbered(traffic.page_views(stream()), out, "pv", checkpoint=scratch()))
    assert normalise(spark.read.parquet(f"{out}/rows").select("seq", "pv").collect()) == normalise(
        jobs.page_view_trace(spark, sf_small).collect())
    out = scratch()
    run(streams.start_numbered(streams.first_views(stream()), out, "uv", "first_seq",
                               checkpoint=scratch()))
    assert normalise(spark.read.parquet(f"{out}/rows").select("user_id", "first_seq", "uv").collect()
                     ) == normalise(jobs.unique_visitor_count(spark, sf_small).collect())


def test_blacklisted_clicks_have_an_output_of_their_own(spark, sf_mid):
    stream = load_stream(spark, chunked(sf_mid, "ad_click_log", 3), "ad_click_log",
                         max_files_per_trigger=1)
    out = scratch()
    run(streams.start_split(streams.blacklist_stream(stream, delay="800 days"), {
        f"{out}/all": "true", f"{out}/blacklist": "status = 'blacklisted'"}, scratch()))
    want = jobs.ad_click_blacklist(spark, sf_mid)
    assert spark.read.parquet(f"{out}/all").count() == want.count()
    black = want.where("status = 'blacklisted'")
    assert black.count() > 0
    assert normalise(spark.read.parquet(f"{out}/blacklist").select("user_id", "ad_id", "day").collect()
                     ) == normalise(black.select("user_id", "ad_id", "day").collect())


def test_committed_messages_stream_matches_batch(spark, sf_small):
    src, out, checkpoint = chunked(sf_small, "topic_log", 5), scratch(), scratch()
    for _ in range(2):  # the second start finds nothing new and repeats nothing
        stream = load_stream(spark, src, "topic_log", max_files_per_trigger=1)
        run(streams.start_split(streams.committed_messages_stream(stream), {out: "true"}, checkpoint))
    want = jobs.read_topic_stream(spark, sf_small)
    assert normalise(spark.read.parquet(out).select(*want.columns).collect()) == normalise(
        want.collect())


def test_text_folder_feeds_word_counts(spark):
    from ebbflow.operators import text
    from ebbflow.sources.readers import read_lines
    folder, out = scratch(), scratch()
    with open(f"{folder}/a.txt", "w") as file:
        file.write("a b a\nb  c \n")
    want = {"a": 2, "b": 2, "": 1, "c": 1}
    assert {r.word: r.n for r in text.word_count(read_lines(spark, folder)).collect()} == want
    run(streams.start_recoverable_word_count(read_lines(spark, folder, stream=True),
                                             f"{out}/topic", f"{out}/second", scratch()))
    got = {}
    for r in spark.read.parquet(f"{out}/second").collect():
        got[r.word] = max(r.n, got.get(r.word, 0))
    assert got == want


@pytest.mark.parametrize("delay", ["800 days", "1 hour"])
@pytest.mark.parametrize("kind", ["delayed", "rising"])
def test_timer_alert_streams_match_batch(spark, sf_small, kind, delay):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "sensor_readings.parquet"))
    # Made-up far-future reading of an extra sensor, standing for end of input.
    flush = pa.table({"seq": [10**12], "id": ["zz_flush"],
                      "ts": [4_000_000_000_000], "vc": [1]}, schema=schema)
    src = chunked(sf_small, "sensor_readings", 6, flush)
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    if kind == "delayed":
        df = streams.delayed_threshold_alert_stream(stream, delay=delay)
        want = jobs.delayed_threshold_alert(spark, sf_small)
    else:
        df = streams.rising_level_alert_stream(stream, delay=delay)
        want = jobs.rising_level_alert(spark, sf_small)
    name = f"timer_{kind}_{delay.split()[1]}"
    run(_memory(df, name))
    got = spark.sql(f"SELECT * FROM {name} WHERE id <> 'zz_flush'")
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("kind", ["avg", "levels", "top", "sliding", "tumbling"])
def test_arrival_scans_match_batch(spark, sf_small, kind):
    stream = load_stream(spark, chunked(sf_small, "sensor_readings", 4),
                         "sensor_readings", max_files_per_trigger=1)
    df, want = {
        "avg": (streams.running_avg_trace, jobs.sensor_running_avg),
        "levels": (streams.running_levels_trace, jobs.sensor_running_distinct),
        "top": (streams.running_top_trace, jobs.sensor_running_top3),
        "sliding": (lambda s: streams.count_windows_stream(s, 3, 2),
                    jobs.sliding_count_window),
        "tumbling": (lambda s: streams.count_windows_stream(s, 3, 3),
                     jobs.tumbling_count_window),
    }[kind]
    run(_memory(df(stream), f"arr_{kind}"))
    got = spark.sql(f"SELECT * FROM arr_{kind}")
    assert normalise(got.collect()) == normalise(want(spark, sf_small).collect())


def test_login_bursts_stream_matches_batch(spark, sf_small):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "login_log.parquet"))
    # Made-up far-future login standing for end of input.
    flush = pa.table({"seq": [10**12], "user_id": [-1], "ip": ["0.0.0.0"],
                      "event_type": ["success"], "ts": [4_000_000_000]},
                     schema=schema)
    src = chunked(sf_small, "login_log", 5, flush)
    stream = load_stream(spark, src, "login_log", max_files_per_trigger=1)
    run(_memory(streams.login_fail_bursts_stream(stream, delay="1 hour"),
                "bursts"))
    got = spark.sql("SELECT * FROM bursts")
    assert normalise(got.collect()) == normalise(
        jobs.login_fail_bursts(spark, sf_small).collect())


def test_order_pattern_stream_matches_batch(spark, sf_small):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "order_log.parquet"))
    # Made-up far-future event of an extra order, standing for end of input.
    flush = pa.table({"seq": [10**12], "order_id": [-1], "event_type": ["x"],
                      "tx_id": [None], "ts": [4_000_000_000]}, schema=schema)
    src = chunked(sf_small, "order_log", 5, flush)
    stream = load_stream(spark, src, "order_log", max_files_per_trigger=1)
    run(_memory(streams.order_pattern_stream(stream, delay="2 hours"), "opat"))
    events = spark.sql("SELECT * FROM opat")
    got = streams.classify_order_events(events)
    assert normalise(got.collect()) == normalise(
        jobs.order_status_by_pattern(spark, sf_small).collect())


@pytest.mark.parametrize("kind", ["next_within", "times", "repeat", "until"])
def test_pattern_streams_match_batch(spark, sf_small, kind):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "sensor_readings.parquet"))
    # Made-up far-future reading standing for end of input.
    flush = pa.table({"seq": [10**12], "id": ["zz_flush"],
                      "ts": [4_000_000_000_000], "vc": [1]}, schema=schema)
    src = chunked(sf_small, "sensor_readings", 4, flush)
    stream = load_stream(spark, src, "sensor_readings", max_files_per_trigger=1)
    if kind == "next_within":
        df = streams.next_within_stream(stream, delay="1 hour")
        want = jobs.pattern_next_within(spark, sf_small)
    elif kind == "times":
        df = streams.times_stream(stream, delay="1 hour")
        want = jobs.pattern_times(spark, sf_small)
    elif kind == "repeat":
        df = streams.repeat_stream(stream, delay="1 hour")
        want = jobs.pattern_repeat(spark, sf_small)
    else:
        df = streams.until_stream(stream, delay="1 hour")
        want = jobs.pattern_until(spark, sf_small)
    run(_memory(df, f"pat_{kind}"))
    got = spark.sql(f"SELECT * FROM pat_{kind}")
    assert normalise(got.collect()) == normalise(want.collect())


def test_order_session_stream_matches_batch(spark, sf_small):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "order_log.parquet"))
    # Made-up far-future event of an extra order, standing for end of input.
    flush = pa.table({"seq": [10**12], "order_id": [-1], "event_type": ["x"],
                      "tx_id": [None], "ts": [4_000_000_000]}, schema=schema)
    src = chunked(sf_small, "order_log", 5, flush)
    stream = load_stream(spark, src, "order_log", max_files_per_trigger=1)
    run(_memory(streams.order_session_stream(stream, delay="2 hours"), "osess"))
    sessions = spark.sql("SELECT * FROM osess WHERE order_id <> -1")
    got = streams.classify_order_sessions(sessions)
    assert normalise(got.collect()) == normalise(
        jobs.order_status_by_session(spark, sf_small).collect())


def test_wall_clock_alert_stream_fires(spark):
    import time
    # Made-up readings: one sensor goes high and stays silent.
    src = scratch()
    spark.createDataFrame([(1, "s", 1000, 20), (2, "t", 1000, 5)],
                          "seq long, id string, ts long, vc int") \
        .write.mode("overwrite").parquet(src + "/part")
    stream = load_stream(spark, src + "/part", "sensor_readings")
    q = (streams.wall_clock_alert_stream(stream, wait_ms=1000).writeStream
         .format("memory").queryName("wall").outputMode("append")
         .option("checkpointLocation", scratch())
         .trigger(processingTime="500 milliseconds").start())
    deadline = time.time() + 60
    try:
        while time.time() < deadline:
            rows = spark.sql("SELECT * FROM wall").collect()
            if rows:
                break
            time.sleep(0.5)
    finally:
        q.stop()
    assert [r.id for r in rows] == ["s"]


def test_text_files_feed_the_jobs_over_lines(spark):
    """Lines keep their order over files, batches and a restart."""
    from ebbflow.operators import text
    source, out, numbers, counting, counts = (scratch() for _ in range(5))
    lines = [f"a b{i % 7} a,{i}" for i in range(90)]

    def more(file, part):
        path = os.path.join(source, f"{file}.txt")
        with open(path, "w") as f:
            f.write("\n".join(part) + "\n")
        os.utime(path, (1_000_000 + file, 1_000_000 + file))

    def follow():
        run(streams.start_lines(spark, source, out, numbers, max_files_per_trigger=2))
        run(streams.running_word_counts(streams.numbered_lines(spark, out, 1)).writeStream.format(
            "parquet").option("path", counts).option("checkpointLocation", counting).trigger(
            availableNow=True).start())

    for file in range(5):
        more(file, lines[file * 10:file * 10 + 10])
    follow()
    more(7, lines[50:])
    follow()
    want = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = spark.read.parquet(f"{out}/rows").select("seq", "line")
    assert sorted(map(tuple, got.collect())) == list(enumerate(lines))
    assert normalise(spark.read.parquet(counts).collect()) == normalise(
        text.running_word_count(want).collect())
    log = scratch()
    run(streams.start_token_log(streams.numbered_lines(spark, out), log, scratch()))
    assert normalise(spark.read.parquet(log).collect()) == normalise(text.token_log(want).collect())


def test_cumulative_visitors_match_batch_after_a_restart(spark, sf_small):
    out, ck = scratch(), scratch()
    source = chunked(sf_small, "behavior_log", 6)
    last = os.path.join(source, "part-0005.parquet")
    held = os.path.join(scratch(), "part.parquet")
    os.rename(last, held)
    for _ in range(2):
        run(streams.start_visitor_panes(load_stream(
            spark, source, "behavior_log", max_files_per_trigger=2), out, checkpoint=ck))
        if os.path.exists(held):
            os.rename(held, last)
    want = jobs.windowed_unique_visitors(spark, sf_small)
    got = streams.with_all_visitors(want.drop("cum_uv"), spark.read.parquet(out))
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("kind", ["order_pattern_stream", "order_session_stream"])
def test_finished_orders_leave_the_state(spark, sf_small, kind):
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf_small, "order_log.parquet"))
    # Made-up far-future event of an extra order, standing for end of input.
    flush = pa.table({"seq": [10**12], "order_id": [-1], "event_type": ["x"],
                      "tx_id": [None], "ts": [4_000_000_000]}, schema=schema)
    stream = load_stream(spark, chunked(sf_small, "order_log", 3, flush), "order_log", max_files_per_trigger=1)
    query = _memory(getattr(streams, kind)(stream, delay="1 hour"), f"gone_{kind}")
    run(query)
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(held) > 100 and held[-1] <= 1
