"""Structured Streaming forms of the jobs.

Streams are read with explicit schemas (see :func:`ebbflow.tables.load_stream`)
and written with a caller-supplied checkpoint location, so a stopped query
restarts where it left off. Stateless jobs reuse the batch operators
directly (Spark plans the same expressions on a stream). Stateful ones use
Spark's streaming aggregation, deduplication, stream-stream joins and
``applyInPandasWithState``; rows inside one micro-batch are put in ``seq``
order before state is updated, so results match the batch jobs as long as
micro-batches arrive in ``seq`` order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ebbflow.functions.time import day_of_seconds
from ebbflow.operators import lateness, sensors, text, traffic
from ebbflow.plans import ordered
from ebbflow.session import checkpoint_dir

EVENT_TIME = "event_time"


def with_event_time(df: DataFrame, delay: str = "3 seconds", col: str = "ts",
                    unit: str = "s") -> DataFrame:
    """Add a timestamp column for ``col`` and a bounded-delay watermark.

    A window closes once the largest event time seen reaches its end plus
    ``delay``. The watermark is set before any filter, so every row moves it.
    """
    to_ts = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return (df.withColumn(EVENT_TIME, to_ts(F.col(col)))
            .withWatermark(EVENT_TIME, delay))


def windowed_item_views(behavior: DataFrame, delay: str = "3 seconds",
                        size: str = "2 hours", slide: str = "1 hour"
                        ) -> DataFrame:
    """Views per (window, item) on a stream; each row is emitted once, when
    the watermark closes its window (append mode)."""
    timed = with_event_time(behavior, delay)
    views = traffic.page_views(timed)
    w = F.window(EVENT_TIME, size, slide)
    return (views.groupBy(w.alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"),
                    "item_id", "views"))


def rank_closed_windows(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` items per window among one micro-batch of closed windows.

    All of a window's counts close in the same micro-batch, so ranking each
    batch on its own is exact.
    """
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.desc("views"), F.asc("item_id")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("window_start", "window_end", F.col("rank").cast("int"),
                    "item_id", "views"))


def _batch_dir(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing a partial earlier
    attempt of the same batch: a replayed batch leaves the same files."""
    df.write.mode("overwrite").parquet(_batch_dir(path, batch_id))


def start_hot_items(behavior: DataFrame, out: str, checkpoint: str | None = None,
                    n: int = 3, delay: str = "3 seconds",
                    trigger: dict | None = None) -> StreamingQuery:
    """Rank every completed window and append its top ``n`` to ``out``."""
    checkpoint = checkpoint_for(behavior.sparkSession, "hot_items", checkpoint)
    counts = windowed_item_views(behavior, delay)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank_closed_windows(batch, n), out, batch_id)

    return _start(counts.writeStream.outputMode("append").foreachBatch(sink),
                  checkpoint, trigger)


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def checkpoint_for(spark, name: str, checkpoint: str | None = None) -> str:
    """Where a streaming job keeps its progress and state.

    An explicit ``checkpoint`` wins; otherwise a folder named ``name`` under
    the shared folder the cluster names in ``spark.checkpoint.dir``.
    """
    if checkpoint:
        return checkpoint
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("no checkpoint location given and "
                         "spark.checkpoint.dir is not set")
    return base.rstrip("/") + "/" + name


def channel_counts(marketing: DataFrame) -> DataFrame:
    """Running counts per (channel, behaviour); use update output mode."""
    return (marketing.groupBy("channel", "behavior")
            .agg(F.count(F.lit(1)).alias("n")))


def page_view_total(behavior: DataFrame) -> DataFrame:
    """Running page-view total; use update or complete output mode."""
    return traffic.page_views(behavior).groupBy().agg(
        F.count(F.lit(1)).alias("pv"))


# State of a running counter: the number of rows already counted.
COUNT_STATE = "n long"


def _ordered_counts(key, frames, state: GroupState, order: list[str]):
    rows = pd.concat(list(frames), ignore_index=True)
    rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
    seen = state.get[0] if state.exists else 0
    rows["n"] = seen + pd.RangeIndex(1, len(rows) + 1)
    state.update((seen + len(rows),))
    return rows


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Per word occurrence: the count of that word so far (append mode).

    State per word is one counter; occurrences in a micro-batch are counted
    in ``(seq, pos)`` order.
    """
    if "seq" not in lines.columns:  # lines of a text stream carry no order
        lines = lines.withColumn("seq", F.lit(0).cast("long"))
    tokens = text.tokenize(lines)

    def count(key, frames, state):
        rows = _ordered_counts(key, frames, state, ["seq", "pos"])
        yield rows[["seq", "pos", "word", "n"]]

    return tokens.groupBy("word").applyInPandasWithState(
        count, "seq long, pos int, word string, n long", COUNT_STATE,
        "append", GroupStateTimeout.NoTimeout)


def start_recoverable_word_count(lines: DataFrame, topic_out: str,
                                 second_out: str, checkpoint: str | None = None,
                                 trigger: dict | None = None,
                                 publish: Callable[[DataFrame, int], None]
                                 | None = None) -> StreamingQuery:
    """Running word count delivered exactly once to two outputs.

    Progress and counts live in the checkpoint. Each micro-batch writes its
    ``word_n`` payloads to both outputs under its batch id, replacing any
    partial attempt, so a restart re-running the last batch neither loses
    nor repeats updates. ``publish`` may also send the batch to a topic
    (at least once; consumers drop repeats by payload).
    """
    checkpoint = checkpoint_for(lines.sparkSession, "recoverable_word_count",
                                checkpoint)
    counts = text.word_count_messages(running_word_counts(lines))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, topic_out, batch_id)
        write_batch(batch.select("word", "n"), second_out, batch_id)
        if publish is not None:
            publish(batch.select(F.col("payload").alias("value")), batch_id)
        batch.unpersist()

    return _start(counts.writeStream.outputMode("append").foreachBatch(sink),
                  checkpoint, trigger)


def start_token_log(lines: DataFrame, out: str, checkpoint: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every line's comma tokens to a parquet log (exactly once)."""
    checkpoint = checkpoint_for(lines.sparkSession, "token_log", checkpoint)
    return _start(text.token_log(lines).writeStream.format("parquet")
                  .option("path", out).outputMode("append"), checkpoint,
                  trigger)


def start_routes(readings: DataFrame, out: str, checkpoint: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write each routed reading under its route's folder."""
    checkpoint = checkpoint_for(readings.sparkSession, "routes", checkpoint)
    return _start(sensors.route(readings).writeStream.format("parquet")
                  .option("path", out).partitionBy("route")
                  .outputMode("append"), checkpoint, trigger)


RECORD_COLS = ("user_id", "item_id", "category_id", "behavior", "ts")


def start_dedupe(behavior: DataFrame, out: str, checkpoint: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each clickstream record once, at its first arrival.

    The state store remembers which records were seen; the output is never
    read back, however long it grows.
    """
    checkpoint = checkpoint_for(behavior.sparkSession, "dedupe", checkpoint)
    kinds = behavior.select(*RECORD_COLS).schema
    record = F.to_json(F.struct(*RECORD_COLS)).alias("record")

    def step(rows, state):
        return rows[["seq", "record"]].head(0 if state else 1), (True,)

    firsts = keyed_scan(behavior.select("seq", record), ["record"], ["seq"], step,
                        "seq long, record string", "seen boolean")
    return _start(firsts.select("seq", F.from_json("record", kinds).alias("r"))
                  .select("seq", "r.*").writeStream.format("parquet").option("path", out)
                  .outputMode("append"), checkpoint, trigger)


def reconcile_stream(orders: DataFrame, receipts: DataFrame,
                     bound: str | None = None) -> DataFrame:
    """Stream-stream join of pays and receipts on ``tx_id``.

    Without ``bound`` either side is kept forever, as the unbounded
    reconciliation requires. With ``bound`` (e.g. ``"20 minutes"``) both
    sides get watermarks and matches must lie within that much time of each
    other in either direction, which lets Spark drop old state. Partners
    further apart are then not matched but not lost either: once a row can
    find no partner any more it comes out alone, the other side null, for
    a later batch match (:func:`start_split` gives such rows their own output).
    """
    pays = (orders.where((F.col("event_type") == "pay")
                         & F.col("tx_id").isNotNull())
            .select(F.col("seq").alias("pay_seq"), "order_id", "tx_id",
                    F.col("ts").alias("pay_ts")))
    recs = receipts.select(F.col("seq").alias("receipt_seq"),
                           F.col("tx_id").alias("r_tx"), "pay_channel",
                           F.col("ts").alias("receipt_ts"))
    cond = pays["tx_id"] == recs["r_tx"]
    if bound:
        pays = pays.withColumn("_pt", F.timestamp_seconds("pay_ts")) \
            .withWatermark("_pt", bound)
        recs = recs.withColumn("_rt", F.timestamp_seconds("receipt_ts")) \
            .withWatermark("_rt", bound)
        gap = F.expr(f"INTERVAL {bound}")
        cond = (pays["tx_id"] == recs["r_tx"]) & \
            (recs["_rt"] >= pays["_pt"] - gap) & (recs["_rt"] <= pays["_pt"] + gap)
    joined = pays.join(recs, cond, "full_outer" if bound else "inner")
    return joined.select("pay_seq", "receipt_seq", "order_id",
                         F.coalesce("tx_id", "r_tx").alias("tx_id"),
                         "pay_channel", "pay_ts", "receipt_ts")


def blacklist_stream(clicks: DataFrame, threshold: int = 100,
                     delay: str = "1 day") -> DataFrame:
    """Every click with its capped daily count and status, on a stream.

    State per (user, ad, day) is one counter, dropped by an event-time
    timeout once the watermark passes the end of that day. Clicks older than
    the watermark delay are dropped by Spark before they reach the state.
    """
    timed = (clicks.withColumn(EVENT_TIME, F.timestamp_seconds("ts"))
             .withWatermark(EVENT_TIME, delay)
             .withColumn("day", day_of_seconds("ts")))

    def count(key, frames, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        rows = _ordered_counts(key, frames, state, ["seq"])
        day_end = (pd.Timestamp(key[2]) + pd.Timedelta(days=1)).value // 10**6
        state.setTimeoutTimestamp(int(day_end))
        k = rows["n"]
        rows["status"] = "normal"
        rows.loc[k == threshold, "status"] = "blacklisted"
        rows.loc[k > threshold, "status"] = "blocked"
        rows["n"] = k.clip(upper=threshold)
        yield rows[["user_id", "ad_id", "day", "seq", "n", "status"]]

    return (timed.groupBy("user_id", "ad_id", "day").applyInPandasWithState(
        count, "user_id long, ad_id long, day date, seq long, n long, "
               "status string", COUNT_STATE, "append",
        GroupStateTimeout.EventTimeTimeout))


def windowed_page_views(behavior: DataFrame, delay: str = "3 seconds",
                        size: str = "2 hours", slide: str = "1 hour"
                        ) -> DataFrame:
    """Shop-wide views per sliding window, emitted once per closed window."""
    timed = with_event_time(behavior, delay)
    w = F.window(EVENT_TIME, size, slide)
    return (traffic.page_views(timed).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"), "pv"))


def windowed_unique_visitors(behavior: DataFrame, delay: str = "3 seconds",
                             size: str = "2 hours", slide: str = "1 hour"
                             ) -> DataFrame:
    """Distinct viewers per sliding window on a stream.

    Two chained aggregations in append mode: distinct (window, user) pairs,
    then a count per window once the window has closed.
    """
    timed = with_event_time(behavior, delay)
    w = F.window(EVENT_TIME, size, slide)
    pairs = traffic.page_views(timed).groupBy(w.alias("w"), "user_id").count()
    return (pairs.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
            .select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"), "uv"))


def new_visitors(behavior: DataFrame) -> DataFrame:
    """Each viewer once, when first seen (state holds every viewer id)."""
    return traffic.page_views(behavior).dropDuplicates(["user_id"])


def session_rows(readings: DataFrame, delay: str = "3 seconds",
                 gap: str = "3 seconds") -> DataFrame:
    """Per sensor session of readings, emitted when the session closes."""
    timed = with_event_time(readings, delay, unit="ms")
    listed = F.sort_array(F.collect_list(F.struct("seq", "vc")))
    return (timed.groupBy("id", F.session_window(EVENT_TIME, gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("n"), listed.alias("_rows"),
                 F.min("ts").alias("window_start"), F.max("ts").alias("_last"))
            .select("id", "window_start", "_last", "n",
                    F.col("_rows.seq").alias("seqs"),
                    F.col("_rows.vc").alias("vcs")))


def windows_with_lateness(readings: DataFrame, delay: str = "3 seconds",
                          lateness: str = "2 seconds",
                          size: str = "5 seconds") -> DataFrame:
    """Tumbling windows kept open for ``delay + lateness`` in update mode.

    Each micro-batch that changes a window re-emits it in full, so a late
    reading within the lateness re-fires its window; later ones are
    dropped. Update mode also emits early, partial results.
    """
    both = f"{_seconds(delay) + _seconds(lateness)} seconds"
    timed = with_event_time(readings, both, unit="ms")
    return (timed.groupBy("id", F.window(EVENT_TIME, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list("seq")).alias("seqs"))
            .select("id", F.unix_millis(F.col("w.start")).alias("window_start"),
                    F.unix_millis(F.col("w.end")).alias("window_end"),
                    "n", "seqs"))


def _seconds(duration: str) -> float:
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60,
             "hour": 3600, "hours": 3600, "millisecond": 0.001,
             "milliseconds": 0.001}[unit]
    return float(value) * scale


def start_config_routing(readings: DataFrame, config_path: str,
                         out: str, checkpoint: str | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route each micro-batch of readings by the switch values stored so far.

    The switch table at ``config_path`` is re-read for every micro-batch,
    so each switch change applies to readings that arrive after it.
    """
    checkpoint = checkpoint_for(readings.sparkSession, "config_routing", checkpoint)
    spark = readings.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        from ebbflow.tables import SCHEMAS
        configs = spark.read.schema(SCHEMAS["config_updates"]).parquet(config_path)
        write_batch(sensors.apply_config(batch, configs), out, batch_id)

    return _start(readings.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_upsert(records: DataFrame, key: str, version: str, url: str,
                 table: str, checkpoint: str | None = None,
                 trigger: dict | None = None,
                 column_types: str | None = None) -> StreamingQuery:
    """Upsert the latest record per key of every micro-batch into a table.

    With a ``processingTime`` trigger of 2 seconds the table is flushed
    every 2 seconds in batches of 1,024 rows, each merge retried 3 times.
    """
    checkpoint = checkpoint_for(records.sparkSession, "upsert", checkpoint)
    from ebbflow.sinks import writers

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = writers.latest_rows(batch, [key], version).drop(version)
        writers.upsert_jdbc(latest, url, table, [key],
                            column_types=column_types)

    return _start(records.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_search_index(records: DataFrame, doc_id: str, version: str,
                       document: str, client_factory, checkpoint: str | None = None,
                       bulk_size: int = 2,
                       trigger: dict | None = None) -> StreamingQuery:
    """Index each micro-batch's latest documents in bulk requests.

    The unbounded form flushes every ``bulk_size`` actions within a batch
    and every trigger interval (e.g. ``{"processingTime": "2 seconds"}``).
    """
    checkpoint = checkpoint_for(records.sparkSession, "search_index", checkpoint)
    from ebbflow.sinks import writers

    def sink(batch: DataFrame, batch_id: int) -> None:
        writers.write_search_index(batch, doc_id, version, document,
                                   client_factory, bulk_size)

    return _start(records.writeStream.foreachBatch(sink), checkpoint, trigger)


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], step,
               out_schema: str, state_schema: str) -> DataFrame:
    """Per-key scan in ``order`` across micro-batches (append mode).

    ``step(rows, state)`` gets one key's rows of a micro-batch as a pandas
    DataFrame sorted by ``order`` and the key's state tuple (``None`` at
    first); it returns the output rows and the new state tuple. Only the
    per-key state crosses batches, so memory is bounded by the keys.
    """
    def run(key, frames, state: GroupState):
        rows = pd.concat(list(frames), ignore_index=True)
        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        out, new_state = step(rows, state.get if state.exists else None)
        state.update(new_state)
        yield out

    return df.groupBy(*keys).applyInPandasWithState(
        run, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_sum_trace(readings: DataFrame) -> DataFrame:
    """Per reading: the sensor's first ts and running level total."""
    def step(rows, state):
        first, total = state if state else (int(rows["ts"].iloc[0]), None)
        seen = rows["vc"].notna().cumsum()
        sums = rows["vc"].fillna(0).astype("int64").cumsum() + (total or 0)
        has = (seen > 0) | (total is not None)
        rows["first_ts"] = first
        rows["total"] = sums.astype("Int64").where(has)
        last = rows["total"].iloc[-1]
        return (rows[["seq", "id", "first_ts", "total"]],
                (first, None if pd.isna(last) else int(last)))

    return keyed_scan(readings, ["id"], ["seq"], step,
                      "seq long, id string, first_ts long, total long",
                      "first_ts long, total long")


def consecutive_high_stream(readings: DataFrame, threshold: int = 10
                            ) -> DataFrame:
    """Readings above ``threshold`` right after another such reading."""
    def step(rows, state):
        prev = rows["vc"].shift(1)
        if state is not None:
            prev.iloc[0] = state[0]
        hit = (rows["vc"] > threshold) & (prev > threshold)
        out = rows.loc[hit, ["seq", "id"]].assign(
            prev=prev[hit].astype("int64"),
            value=rows.loc[hit, "vc"].astype("int64"))
        last = rows["vc"].iloc[-1]
        return out, (None if pd.isna(last) else int(last),)

    return keyed_scan(readings, ["id"], ["seq"], step,
                      "seq long, id string, prev int, value int", "vc int")


def login_fail_pairs_stream(logins: DataFrame, max_gap: int = 2) -> DataFrame:
    """Adjacent failed attempts of a user in arrival order within
    ``max_gap`` seconds (absolute difference)."""
    def step(rows, state):
        failed = rows["event_type"] == "fail"
        prev_fail = failed.shift(1, fill_value=False)
        prev_seq = rows["seq"].shift(1)
        prev_ts = rows["ts"].shift(1)
        if state is not None:
            prev_seq.iloc[0], prev_ts.iloc[0] = state[0], state[1]
            prev_fail.iloc[0] = bool(state[2])
        hit = failed & prev_fail & ((rows["ts"] - prev_ts).abs() <= max_gap)
        out = pd.DataFrame({
            "user_id": rows.loc[hit, "user_id"],
            "first_seq": prev_seq[hit].astype("int64"),
            "second_seq": rows.loc[hit, "seq"],
            "first_ts": prev_ts[hit].astype("int64"),
            "second_ts": rows.loc[hit, "ts"]})
        last = rows.iloc[-1]
        return out, (int(last["seq"]), int(last["ts"]), bool(failed.iloc[-1]))

    return keyed_scan(logins, ["user_id"], ["seq"], step,
                      "user_id long, first_seq long, second_seq long, "
                      "first_ts long, second_ts long",
                      "seq long, ts long, failed boolean")


def _carried(spark, path: str, batch_id: int) -> int | None:
    """The number that the micro-batch before ``batch_id`` left beside the output."""
    if batch_id == 0:
        return None
    return spark.read.schema("value long").parquet(
        _batch_dir(os.path.join(path, "_carried"), batch_id - 1)).first()[0]


def _carry(spark, path: str, batch_id: int, value: int | None) -> None:
    """Leave a number for the next micro-batch. A replayed batch leaves the same."""
    write_batch(spark.createDataFrame([(value,)], "value long"),
                os.path.join(path, "_carried"), batch_id)


def _start_tagged(rows: DataFrame, out: str, size: int, delay: int, checkpoint: str,
                  trigger: dict | None, outputs: dict[str, Column]) -> StreamingQuery:
    """Write the rows that meet each condition, tagged as :func:`lateness.tag_late` does."""
    spark = rows.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = _carried(spark, out, batch_id)
        tagged = lateness.tag_late(batch, size, delay, seen=seen)
        for name, part in outputs.items():
            write_batch(tagged.where(part), os.path.join(out, name), batch_id)
        newest = batch.agg(F.max("ts")).first()[0]
        _carry(spark, out, batch_id, max((t for t in (seen, newest) if t is not None), default=None))

    return _start(rows.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_split_late(rows: DataFrame, out: str, size: int = 5000, delay: int = 3000,
                     checkpoint: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write rows to ``out/on_time`` or, if their window had closed, to ``out/late``.

    The watermark advances with every row in ``seq`` order and is carried between
    micro-batches, so the split does not depend on where batches end. Jobs with
    a watermark drop late rows without a trace: let them read ``on_time``, of
    which they drop none, and recompute what ``late`` touches with the batch
    job. ``size`` 1 splits for jobs that follow single rows, not windows.
    """
    checkpoint = checkpoint_for(rows.sparkSession, "split_late", checkpoint)
    return _start_tagged(rows, out, size, delay, checkpoint, trigger, {
        "on_time": ~F.col("is_late"), "late": F.col("is_late")})


def start_clocked(rows: DataFrame, out: str, size: int = 5000, delay: int = 3000,
                  checkpoint: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Write every row to ``out/rows`` with ``wm``, the watermark when it arrived.

    Spark moves its own watermark only between micro-batches. Jobs in which each row
    counts, such as :func:`window_firings`, follow this folder instead.
    """
    checkpoint = checkpoint_for(rows.sparkSession, "clocked", checkpoint)
    return _start_tagged(rows, out, size, delay, checkpoint, trigger, {"rows": F.lit(True)})


def window_firings(clocked: DataFrame, size: int = 5000, delay: int = 3000,
                   lateness: int = 2000) -> DataFrame:
    """Firings of each sensor's windows, one more for every late reading admitted.

    ``clocked`` streams what :func:`start_clocked` wrote. A window fires once the
    watermark has reached its end, and again for each reading that arrives within
    ``lateness`` after that; firings and their contents are those of the batch job,
    wherever micro-batches end. State is the window's readings, and goes when
    nothing more can be admitted. Rows are held back from Spark's own watermark by
    the window's size, since it judges single rows and not their windows.
    """
    back = delay + lateness + size

    def run(key, frames, state: GroupState):
        start, end = int(key[1]), int(key[1]) + size
        firing, seqs = (state.get[0], list(state.get[1])) if state.exists else (-1, [])
        out = []

        def fire() -> None:
            nonlocal firing
            firing += 1
            if seqs:
                out.append((key[0], start, end, firing, len(seqs), list(seqs)))

        if state.hasTimedOut:
            if firing >= 0:
                state.remove()
                return
            fire()
            rows = pd.DataFrame({"seq": [], "wm": []})
        else:
            rows = pd.concat(list(frames), ignore_index=True).sort_values("seq")
        for seq, wm in zip(rows["seq"], rows["wm"]):
            if not pd.isna(wm) and wm >= end + lateness:
                continue
            if not pd.isna(wm) and wm >= end:
                if firing < 0:
                    fire()
                seqs.append(int(seq))
                fire()
            else:
                seqs.append(int(seq))
        if seqs or firing >= 0:
            state.update((firing, seqs))
            # Spark's watermark lags the newest reading by ``back``.
            due = end + delay - back if firing < 0 else end + delay + lateness - back
            state.setTimeoutTimestamp(max(due - 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["id", "window_start", "window_end", "firing", "n", "seqs"])

    timed = with_event_time(clocked, f"{back} milliseconds", unit="ms")
    return timed.groupBy("id", "window_start").applyInPandasWithState(
        run, "id string, window_start long, window_end long, firing int, n long, seqs array<long>",
        "firing int, seqs array<long>", "append", GroupStateTimeout.EventTimeTimeout)


def start_split(rows: DataFrame, outputs: dict[str, str], checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Write the rows that meet each SQL condition to the folder of its own.

    For instance blacklisted clicks or timed-out patterns beside all others.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for path, condition in outputs.items():
            write_batch(batch.where(condition), path, batch_id)
        batch.unpersist()

    return _start(rows.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def start_numbered(rows: DataFrame, out: str, name: str, order: str = "seq",
                   checkpoint: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Number the rows of a stream from 1 in ``order``, across micro-batches.

    Over page views it gives the running count after every view; over
    :func:`first_views` the running count of visitors.
    """
    spark = rows.sparkSession
    checkpoint = checkpoint_for(spark, f"numbered_{name}", checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _carried(spark, out, batch_id) or 0
        batch.persist()
        counted = ordered.row_number(batch, None, order, name)
        write_batch(counted.withColumn(name, (F.col(name) + before).cast("long")),
                    os.path.join(out, "rows"), batch_id)
        _carry(spark, out, batch_id, before + batch.count())
        batch.unpersist()

    return _start(rows.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def start_lines(spark: SparkSession, path: str, out: str, checkpoint: str | None = None,
                max_files_per_trigger: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Number the lines of a growing folder of text files, from 0, into ``out/rows``.

    Text files carry no ``seq``. Here lines get one by file time, file name and
    place in the file, going on across micro-batches and restarts; a replayed batch
    gives the same numbers. Jobs over lines follow what :func:`numbered_lines` reads.
    """
    checkpoint = checkpoint_for(spark, "lines", checkpoint)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = ["file_modification_time", "file_path", "file_block_start"]
    lines = reader.text(path).select(F.col("value").alias("line"), *(f"_metadata.{p}" for p in place))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _carried(spark, out, batch_id) or 0
        batch = batch.withColumn("_row", F.monotonically_increasing_id()).persist()
        numbered = ordered.row_number(batch, None, [*place, "_row"], "seq")
        write_batch(numbered.select((F.col("seq") + (before - 1)).alias("seq"), "line"),
                    os.path.join(out, "rows"), batch_id)
        _carry(spark, out, batch_id, before + batch.count())
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def numbered_lines(spark: SparkSession, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``seq, line`` from the folder that :func:`start_lines` writes to."""
    reader = spark.readStream.schema("seq long, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(out, "rows", "batch=*"))


def start_visitor_panes(behavior: DataFrame, out: str, slide: int = traffic.HOUR,
                        checkpoint: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep how many users were first seen in each hour, for :func:`with_all_visitors`.

    State is one number for each user. A view that arrives late but is the user's
    earliest moves the user to its hour: one more there, one less where it was.
    """
    checkpoint = checkpoint_for(behavior.sparkSession, "visitor_panes", checkpoint)

    def step(rows, state):
        pane = int(rows["ts"].min() // slide * slide)
        if state and state[0] <= pane:
            return pd.DataFrame({"pane": [], "n": []}), state
        moved = [(pane, 1)] + ([(state[0], -1)] if state else [])
        return pd.DataFrame(moved, columns=["pane", "n"]), (pane,)

    moves = keyed_scan(traffic.page_views(behavior).where(F.col("ts").isNotNull()), ["user_id"],
                       ["seq"], step, "pane long, n long", "pane long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("pane").agg(F.sum("n").alias("n")), out, batch_id)

    return _start(moves.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def with_all_visitors(windows: DataFrame, panes: DataFrame) -> DataFrame:
    """Add ``cum_uv``, the users seen before each window's end, to closed windows.

    ``panes`` is what :func:`start_visitor_panes` has written so far. Both tables have
    few rows for each hour, so their running total is one small window.
    """
    changes = panes.select(F.col("pane").alias("at"), "n").unionByName(
        windows.select((F.col("window_end") - 1).alias("at"), F.lit(0).cast("long").alias("n")))
    upto = changes.groupBy("at").agg(F.sum("n").alias("n")).select(
        (F.col("at") + 1).alias("window_end"), F.sum("n").over(Window.orderBy("at")).alias("cum_uv"))
    return windows.join(upto, "window_end").select(*windows.columns, "cum_uv")


def first_views(behavior: DataFrame) -> DataFrame:
    """Each viewer once, with the ``seq`` of the first view."""
    def step(rows, state):
        first = rows[["user_id", "seq"]].rename(columns={"seq": "first_seq"})
        return first.head(0 if state else 1), (True,)

    return keyed_scan(traffic.page_views(behavior), ["user_id"], ["seq"], step,
                      "user_id long, first_seq long", "seen boolean")


def committed_messages_stream(archive: DataFrame) -> DataFrame:
    """Messages of an archived topic once their transaction has committed.

    State per partition and producer is the messages of its open transaction.
    Messages without a producer pass at once; those of an aborted
    transaction are forgotten.
    """
    def run(key, frames, state: GroupState):
        rows = pd.concat(list(frames), ignore_index=True).sort_values("seq")
        held = json.loads(state.get[0]) if state.exists else []
        out = []
        for seq, offset, producer, kind, value in rows[
                ["seq", "offset", "producer", "kind", "value"]].itertuples(index=False):
            if kind == "message":
                held.append((int(seq), int(key[0]), int(offset), value))
            if kind == "commit" or producer == "":
                out += held
            if kind != "message" or producer == "":
                held = []
        state.update((json.dumps(held),))
        yield pd.DataFrame(out, columns=["seq", "partition", "offset", "line"])

    known = archive.where(F.col("kind").isin("message", "commit", "abort"))
    return (known.withColumn("producer", F.coalesce(F.col("producer_id").cast("string"), F.lit("")))
            .groupBy("partition", "producer").applyInPandasWithState(
        run, "seq long, partition int, offset long, line string", "held string",
        "append", GroupStateTimeout.NoTimeout))


def windowed_readings(readings: DataFrame, kind: str = "rows", delay: str = "3 seconds",
                      size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Readings per sensor and window, each window once when it is complete.

    ``kind`` is ``rows`` (their lists), ``sum`` (with the first row's time) or
    ``avg``, as in the batch jobs.
    """
    listed = F.sort_array(F.collect_list(F.struct("seq", "vc")))
    values = {
        "rows": [F.count(F.lit(1)).alias("n"), listed["seq"].alias("seqs"), listed["vc"].alias("vcs")],
        "sum": [F.min_by("ts", "seq").alias("first_ts"),
                F.sum(F.col("vc").cast("long")).alias("total")],
        "avg": [F.avg("vc").alias("avg")],
    }[kind]
    window = F.window(EVENT_TIME, size, slide or size)
    counted = with_event_time(readings, delay, unit="ms").groupBy("id", window.alias("w")).agg(*values)
    return counted.select("id", F.unix_millis("w.start").alias("window_start"),
                          F.unix_millis("w.end").alias("window_end"), *counted.columns[2:])


def ordered_scan(df: DataFrame, key: str, extra: dict[str, str], step,
                 out_schema: str, scan_schema: str, initial: tuple,
                 delay: str = "3 seconds", unit: str = "ms") -> DataFrame:
    """Per-key scan of rows in ``(ts, seq)`` order on a stream.

    Rows (``seq``, ``ts`` and the ``extra`` columns, given with their SQL
    types) are buffered in state until the watermark has passed them, since
    later rows cannot sort before them any more; then they are handed to
    ``step(key, ready, scan, watermark) -> (rows out, scan, wake_at)`` in
    event-time order. ``wake_at`` asks for a call once the watermark passes
    that time even if no row arrives, which is how pending timers fire. A
    ``scan`` of None ends the key's state; later rows begin anew.
    Memory per key is the rows within the delay plus the scan state.
    """
    timed = with_event_time(df, delay, unit=unit)
    cols = ["seq", "ts", *extra]
    types = {"seq": "bigint", "ts": "bigint", **extra}
    buffer = ", ".join(f"buf_{c} array<{types[c]}>" for c in cols)
    n_buf = len(cols)
    wm_scale = 1 if unit == "ms" else 1000

    def run(group, frames, state: GroupState):
        wm = state.getCurrentWatermarkMs() // wm_scale
        parts = [f[cols] for f in frames]
        saved = state.get if state.exists else None
        if saved is not None:
            parts.append(pd.DataFrame({c: pd.Series(saved[i], dtype="object")
                                       for i, c in enumerate(cols)}))
        rows = (pd.concat(parts, ignore_index=True) if parts
                else pd.DataFrame(columns=cols))
        rows = rows.sort_values(["ts", "seq"], kind="stable")
        ready, keep = rows[rows["ts"] < wm], rows[rows["ts"] >= wm]
        scan = tuple(saved[n_buf:]) if saved is not None else initial
        out, scan, wake_at = step(group[0], ready.reset_index(drop=True), scan, wm)
        kept = tuple([None if pd.isna(v) else (int(v) if types[c] in
                      ("bigint", "int") else v) for v in keep[c]] for c in cols)
        if scan is None and keep.empty:
            state.remove()
            yield out
            return
        state.update(kept + tuple(initial if scan is None else scan))
        wakes = ([wake_at] if wake_at is not None else []) + [
            int(t) for t in keep["ts"]]
        if wakes:
            state.setTimeoutTimestamp(int(max(min(wakes) + 1, wm + 1))
                                      * wm_scale)
        yield out

    return timed.groupBy(key).applyInPandasWithState(
        run, out_schema, f"{buffer}, {scan_schema}", "append",
        GroupStateTimeout.EventTimeTimeout)


def ordered_readings_scan(readings: DataFrame, step, out_schema: str,
                          scan_schema: str, initial: tuple,
                          delay: str = "3 seconds") -> DataFrame:
    """:func:`ordered_scan` over sensor readings (``vc`` buffered, ms)."""
    return ordered_scan(readings, "id", {"vc": "int"}, step, out_schema,
                        scan_schema, initial, delay, "ms")


def login_fail_bursts_stream(logins: DataFrame, max_gap: int = 2,
                             delay: str = "1 minute") -> DataFrame:
    """Consecutive failed logins of a user in event-time order, at most
    ``max_gap`` seconds apart, emitted once the watermark passes them."""
    def step(user, ready, scan, wm):
        last_seq, last_ts, last_fail = scan
        out = []
        for seq, ts, kind in zip(ready["seq"], ready["ts"], ready["event_type"]):
            failed = kind == "fail"
            if failed and last_fail and ts - last_ts <= max_gap:
                out.append((user, last_seq, int(seq), last_ts, int(ts)))
            last_seq, last_ts, last_fail = int(seq), int(ts), bool(failed)
        frame = pd.DataFrame(out, columns=["user_id", "first_seq", "last_seq",
                                           "first_ts", "last_ts"])
        return frame, (last_seq, last_ts, last_fail), None

    return ordered_scan(
        logins, "user_id", {"event_type": "string"}, step,
        "user_id long, first_seq long, last_seq long, first_ts long, "
        "last_ts long", "last_seq long, last_ts long, last_fail boolean",
        (None, None, False), delay, "s")


def delayed_threshold_alert_stream(readings: DataFrame, threshold: int = 10,
                                   wait: int = 5000, delay: str = "3 seconds"
                                   ) -> DataFrame:
    """The delayed high-level alert fired as event time passes deadlines.

    A high reading's deadline is decided by the next considered reading, or
    fires once the watermark is past it with no such reading.
    """
    def step(sensor, ready, scan, wm):
        last_ts, last_vc, decided, emitted = scan
        alerts = []

        def fire(at):
            nonlocal emitted
            if emitted is None or at != emitted:
                alerts.append(at)
                emitted = at

        for ts, vc in zip(ready["ts"], ready["vc"]):
            if pd.isna(vc) or vc == threshold:
                continue
            if last_vc is not None and last_vc > threshold and not decided:
                if not (vc < threshold and ts <= last_ts + wait):
                    fire(last_ts + wait)
            last_ts, last_vc, decided = int(ts), int(vc), False
        wake = None
        if last_vc is not None and last_vc > threshold and not decided:
            if wm > last_ts + wait:
                fire(last_ts + wait)
                decided = True
            else:
                wake = last_ts + wait
        out = pd.DataFrame({"id": [sensor] * len(alerts), "alert_ts": alerts})
        return out, (last_ts, last_vc, decided, emitted), wake

    return ordered_readings_scan(
        readings, step, "id string, alert_ts long",
        "last_ts long, last_vc int, decided boolean, emitted long",
        (None, None, False, None), delay)


def rising_level_alert_stream(readings: DataFrame, span: int = 5000,
                              delay: str = "3 seconds") -> DataFrame:
    """Alert when a sensor's level has not fallen for ``span``, on a stream."""
    def step(sensor, ready, scan, wm):
        start, deadline, prev, running = scan
        alerts = []
        for ts, vc in zip(ready["ts"], ready["vc"]):
            if pd.isna(vc):
                continue
            ts, vc = int(ts), int(vc)
            if running and ts > deadline:
                alerts.append((start, deadline))
                running, prev = False, None
            if not running:
                start, deadline, running = ts, ts + span, True
            elif prev is not None and vc < prev:
                start, deadline = ts, ts + span
            prev = vc
        wake = None
        if running:
            if wm > deadline:
                alerts.append((start, deadline))
                running, prev = False, None
            else:
                wake = deadline
        out = pd.DataFrame({"id": [sensor] * len(alerts),
                            "start_ts": [a for a, _ in alerts],
                            "alert_ts": [b for _, b in alerts]})
        return out, (start, deadline, prev, running), wake

    return ordered_readings_scan(
        readings, step, "id string, start_ts long, alert_ts long",
        "start long, deadline long, prev int, running boolean",
        (None, None, None, False), delay)


def running_avg_trace(readings: DataFrame) -> DataFrame:
    """Per reading: mean of the sensor's non-null levels so far."""
    def step(rows, state):
        total, count = state if state else (0, 0)
        vc = rows["vc"].astype("float64")
        sums = vc.fillna(0).cumsum() + total
        counts = vc.notna().cumsum() + count
        rows["avg"] = (sums / counts).where(counts > 0)
        return (rows[["seq", "id", "avg"]],
                (int(sums.iloc[-1]), int(counts.iloc[-1])))

    return keyed_scan(readings, ["id"], ["seq"], step,
                      "seq long, id string, avg double", "total long, n long")


def running_levels_trace(readings: DataFrame) -> DataFrame:
    """Per reading: sorted distinct levels of the sensor so far.

    The state is the sensor's set of levels seen, one entry per value.
    """
    def step(rows, state):
        seen = set(state[0]) if state else set()
        out = []
        for vc in rows["vc"]:
            if not pd.isna(vc):
                seen.add(int(vc))
            out.append(sorted(seen))
        rows["levels"] = out
        return rows[["seq", "id", "levels"]], (sorted(seen),)

    return keyed_scan(readings, ["id"], ["seq"], step,
                      "seq long, id string, levels array<int>",
                      "levels array<int>")


def running_top_trace(readings: DataFrame, k: int = 3) -> DataFrame:
    """Per reading: the sensor's ``k`` highest levels so far, descending."""
    def step(rows, state):
        top = list(state[0]) if state else []
        out = []
        for vc in rows["vc"]:
            if not pd.isna(vc):
                top = sorted(top + [int(vc)], reverse=True)[:k]
            out.append(list(top))
        rows["top"] = out
        return rows[["seq", "id", "top"]], (top,)

    return keyed_scan(readings, ["id"], ["seq"], step,
                      "seq long, id string, top array<int>", "top array<int>")


def count_windows_stream(readings: DataFrame, size: int = 3,
                         slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor emits its last ``size``.

    State keeps the reading count and the last ``size - 1`` readings.
    """
    def step(rows, state):
        count = state[0] if state else 0
        tail = list(zip(state[1], state[2])) if state else []
        out = []
        for seq, vc in zip(rows["seq"], rows["vc"]):
            count += 1
            window = (tail + [(int(seq), None if pd.isna(vc) else int(vc))])
            window = window[-size:]
            if count % slide == 0 and (slide < size or count >= size):
                out.append((int(seq), len(window), [s for s, _ in window],
                            [v for _, v in window]))
            tail = window[-(size - 1):] if size > 1 else []
        frame = pd.DataFrame(out, columns=["seq", "n", "seqs", "vcs"])
        frame["n"] = frame["n"].astype("int32")
        frame["vcs"] = [json.dumps(v) for v in frame["vcs"]]
        frame.insert(0, "id", rows["id"].iloc[0])
        return (frame[["id", "seq", "n", "seqs", "vcs"]],
                (count, [s for s, _ in tail], [v for _, v in tail]))

    # Levels may be null inside a window; the stateful step hands them over
    # as JSON text, which arrays with null elements survive.
    out = keyed_scan(readings, ["id"], ["seq"], step,
                     "id string, seq long, n int, seqs array<bigint>, "
                     "vcs string",
                     "count long, tail_seq array<bigint>, tail_vc array<int>")
    return out.withColumn("vcs", F.from_json("vcs", "array<int>"))


#: Seconds after which an order without events is forgotten.
FORGET = 30 * 86_400


def order_pattern_stream(orders: DataFrame, within: int = 1800,
                         delay: str = "1 minute", forget: int = FORGET) -> DataFrame:
    """Order events matched against create-then-pay within ``within``.

    Emits two kinds of rows per order, in event-time order: ``lone`` pays
    with their final status (``paid`` when directly after a create less
    than ``within`` earlier, else ``paid_late`` or ``pay_without_create``)
    and ``timeout`` creates not directly followed by such a pay. A create
    times out once the watermark passes its bound or the next row decides
    it. :func:`classify_order_events` turns the union into statuses.

    An order's state goes ``forget`` seconds after its last event. A pay that comes
    later still counts as one without a create.
    """
    def step(order, ready, scan, wm):
        last_seq, last_ts, last_type, creates, open_create = scan
        out = []
        for seq, ts, kind in zip(ready["seq"], ready["ts"], ready["event_type"]):
            seq, ts = int(seq), int(ts)
            if open_create and not (kind == "pay" and ts - last_ts < within):
                out.append((order, last_seq, last_ts, "timeout", "create"))
            if kind == "pay":
                if last_type == "create" and ts - last_ts < within:
                    status = "paid"
                elif creates:
                    status = "paid_late"
                else:
                    status = "pay_without_create"
                out.append((order, seq, ts, status, "pay"))
            open_create = kind == "create"
            creates = creates or kind == "create"
            last_seq, last_ts, last_type = seq, ts, kind
        if open_create and wm >= last_ts + within:
            out.append((order, last_seq, last_ts, "timeout", "create"))
            open_create = False
        scan, wake = (last_seq, last_ts, last_type, creates, open_create), None
        if last_ts is not None:
            wake = last_ts + (within if open_create else forget)
            scan, wake = (None, None) if wm > wake else (scan, wake)
        frame = pd.DataFrame(out, columns=["order_id", "seq", "ts", "status",
                                           "kind"])
        return frame, scan, wake

    return ordered_scan(
        orders, "order_id", {"event_type": "string"}, step,
        "order_id long, seq long, ts long, status string, kind string",
        "last_seq long, last_ts long, last_type string, creates boolean, "
        "open_create boolean", (None, None, None, False, False), delay, "s")


def classify_order_events(events: DataFrame) -> DataFrame:
    """Final statuses from the pattern stream's output (a batch step).

    Pays keep their status. A timed-out create is ``unpaid`` unless a pay
    of the same order comes after it; that is one per-order aggregate (the
    last pay) joined back.
    """
    pays_ = events.where(F.col("kind") == "pay")
    last_pay = pays_.select(F.col("order_id").alias("_o"),
                            F.struct("ts", "seq").alias("_k")).groupBy("_o").agg(
        F.max("_k").alias("_last_pay"))
    creates = (events.where(F.col("kind") == "create")
               .join(last_pay, F.col("order_id") == F.col("_o"), "left")
               .where(F.col("_last_pay").isNull()
                      | (F.col("_last_pay") < F.struct("ts", "seq")))
               .withColumn("status", F.lit("unpaid")))
    cols = ["seq", "order_id", "ts", "status"]
    return pays_.select(*cols).unionByName(creates.select(*cols))


def _keyed(readings: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    if key:
        return readings, key
    # One global sequence: a single key, so the pattern runs serially.
    return readings.withColumn("_all", F.lit(0)), "_all"


def next_within_stream(readings: DataFrame, first: str = "sensor_1",
                       second: str = "sensor_2", within: int = 2000,
                       key: str | None = None, delay: str = "3 seconds"
                       ) -> DataFrame:
    """A ``first`` reading directly followed by a ``second`` one within the
    bound, with timeouts fired by event time (ids compare exactly)."""
    df, k = _keyed(readings, key)

    def step(group, ready, scan, wm):
        p_seq, p_ts = scan
        out = []
        for seq, ts, sid in zip(ready["seq"], ready["ts"], ready["id"]):
            seq, ts = int(seq), int(ts)
            if p_seq is not None:
                if ts - p_ts >= within:
                    out.append(("timeout", p_seq, p_ts, None, None))
                elif sid == second:
                    out.append(("matched", p_seq, p_ts, seq, ts))
                p_seq = p_ts = None
            if sid == first:
                p_seq, p_ts = seq, ts
        wake = None
        if p_seq is not None:
            if wm >= p_ts + within:
                out.append(("timeout", p_seq, p_ts, None, None))
                p_seq = p_ts = None
            else:
                wake = p_ts + within
        frame = pd.DataFrame(out, columns=["status", "first_seq", "first_ts",
                                           "second_seq", "second_ts"])
        frame["second_seq"] = frame["second_seq"].astype("Int64")
        frame["second_ts"] = frame["second_ts"].astype("Int64")
        return frame, (p_seq, p_ts), wake

    return ordered_scan(df, k, {"id": "string"}, step,
                        "status string, first_seq long, first_ts long, "
                        "second_seq long, second_ts long",
                        "p_seq long, p_ts long", (None, None), delay, "ms")


def times_stream(readings: DataFrame, match: str = "sensor_1",
                 key: str | None = None, delay: str = "3 seconds"
                 ) -> DataFrame:
    """Every matching reading with the next matching reading.

    Every reading moves the watermark; non-matching ones are skipped inside
    the scan, so the last matches are released when time passes them.
    """
    df, k = _keyed(readings, key)

    def step(group, ready, scan, wm):
        p_seq, p_ts = scan
        out = []
        hits = ready[ready["id"] == match]
        for seq, ts in zip(hits["seq"], hits["ts"]):
            if p_seq is not None:
                out.append((p_seq, int(seq), p_ts, int(ts)))
            p_seq, p_ts = int(seq), int(ts)
        frame = pd.DataFrame(out, columns=["first_seq", "second_seq",
                                           "first_ts", "second_ts"])
        return frame, (p_seq, p_ts), None

    return ordered_scan(df, k, {"id": "string"}, step,
                        "first_seq long, second_seq long, first_ts long, "
                        "second_ts long", "p_seq long, p_ts long",
                        (None, None), delay, "ms")


def repeat_stream(readings: DataFrame, match: str = "sensor_1",
                  min_n: int = 2, max_n: int = 4, key: str | None = None,
                  delay: str = "3 seconds") -> DataFrame:
    """Runs of ``min_n`` to ``max_n`` consecutive matching readings.

    Each new match ends one run per earlier match kept in state (at most
    ``max_n - 1`` of them), so every run is emitted once, when complete.
    """
    df, k = _keyed(readings, key)

    def step(group, ready, scan, wm):
        seqs, times = list(scan[0] or []), list(scan[1] or [])
        out = []
        hits = ready[ready["id"] == match]
        for seq, ts in zip(hits["seq"], hits["ts"]):
            seq, ts = int(seq), int(ts)
            for back in range(1, len(seqs) + 1):
                n = back + 1
                if min_n <= n <= max_n:
                    out.append((seqs[-back], seq, n, times[-back], ts))
            seqs = (seqs + [seq])[-(max_n - 1):]
            times = (times + [ts])[-(max_n - 1):]
        frame = pd.DataFrame(out, columns=["first_seq", "last_seq", "n",
                                           "first_ts", "last_ts"])
        frame["n"] = frame["n"].astype("int32")
        return frame, (seqs, times), None

    return ordered_scan(df, k, {"id": "string"}, step,
                        "first_seq long, last_seq long, n int, first_ts long, "
                        "last_ts long", "seqs array<bigint>, times array<bigint>",
                        ([], []), delay, "ms")


def until_stream(readings: DataFrame, match: str = "sensor_1",
                 stop: str = "sensor_2", key: str | None = None,
                 delay: str = "3 seconds") -> DataFrame:
    """Every run of consecutive matches not crossing a stop reading.

    State holds the matches of the open segment; a stop clears it. Each new
    match ends one run per match of its segment, so a segment of m matches
    yields m(m+1)/2 runs, each emitted once.
    """
    df, k = _keyed(readings, key)

    def step(group, ready, scan, wm):
        seqs, times = list(scan[0] or []), list(scan[1] or [])
        out = []
        for seq, ts, sid in zip(ready["seq"], ready["ts"], ready["id"]):
            if sid == stop:
                seqs, times = [], []
            elif sid == match:
                seqs.append(int(seq))
                times.append(int(ts))
                for i in range(len(seqs)):
                    out.append((seqs[i], seqs[-1], len(seqs) - i, times[i],
                                times[-1]))
        frame = pd.DataFrame(out, columns=["first_seq", "last_seq", "n",
                                           "first_ts", "last_ts"])
        return frame, (seqs, times), None

    return ordered_scan(df, k, {"id": "string"}, step,
                        "first_seq long, last_seq long, n long, first_ts long, "
                        "last_ts long", "seqs array<bigint>, times array<bigint>",
                        ([], []), delay, "ms")


def order_session_stream(orders: DataFrame, gap: int = 1800,
                         delay: str = "1 minute", forget: int = FORGET) -> DataFrame:
    """Order sessions closed by event time, with per-order memory.

    A session closes when a row comes more than ``gap`` after its last row
    or the watermark passes that point. Every closed session is emitted
    with its status: ``paid`` for exactly two rows, ``paid_late`` or
    ``pay_without_create`` for one led by a pay (by the remembered create),
    null otherwise; ``kind`` marks sessions led by a create. Whether such a
    session is ``unpaid`` depends on later sessions, so
    :func:`classify_order_sessions` decides it from the emitted sessions.

    An order's state goes ``forget`` seconds after its last event. A pay that comes
    later still counts as one without a create.
    """
    def step(order, ready, scan, wm):
        start, last, n, first_seq, first_type, remembered = scan
        out = []

        def close():
            nonlocal remembered
            status, kind = None, "other"
            if n == 2:
                status = "paid"
            elif first_type == "create":
                remembered, kind = True, "create"
            elif first_type == "pay":
                status = "paid_late" if remembered else "pay_without_create"
            out.append((order, start, last + gap, status, kind))

        for seq, ts, typ in zip(ready["seq"], ready["ts"], ready["event_type"]):
            seq, ts = int(seq), int(ts)
            if n and ts - last > gap:
                close()
                n = 0
            if not n:
                start, last, n, first_seq, first_type = ts, ts, 1, seq, typ
            else:
                last, n = ts, n + 1
                if seq < first_seq:
                    first_seq, first_type = seq, typ
        wake = None
        if n:
            if wm > last + gap:
                close()
                n = 0
            else:
                wake = last + gap
        scan = (start, last, n, first_seq, first_type, remembered)
        if not n and last is not None:
            scan, wake = (None, None) if wm > last + forget else (scan, last + forget)
        frame = pd.DataFrame(out, columns=["order_id", "session_start",
                                           "session_end", "status", "kind"])
        return frame, scan, wake

    return ordered_scan(
        orders, "order_id", {"event_type": "string"}, step,
        "order_id long, session_start long, session_end long, "
        "status string, kind string",
        "start long, last long, n long, first_seq long, first_type string, "
        "remembered boolean", (None, None, 0, None, None, False), delay, "s")


def classify_order_sessions(sessions: DataFrame) -> DataFrame:
    """Final session statuses: a create-led session with no later session
    of its order is ``unpaid`` (one per-order aggregate joined back)."""
    last = sessions.select(F.col("order_id").alias("_o"),
                           F.col("session_start").alias("_s")).groupBy(
        "_o").agg(F.max("_s").alias("_final"))
    joined = sessions.join(last, F.col("order_id") == F.col("_o"))
    status = F.when((F.col("kind") == "create")
                    & (F.col("session_start") == F.col("_final")),
                    "unpaid").otherwise(F.col("status"))
    return (joined.withColumn("status", status)
            .where(F.col("status").isNotNull())
            .select("order_id", "session_start", "session_end", "status"))


def wall_clock_alert_stream(readings: DataFrame, threshold: int = 10,
                            wait_ms: int = 5000) -> DataFrame:
    """The delayed high-level alert on processing time.

    A high reading sets a deadline ``wait_ms`` after the micro-batch's
    processing time; the next considered reading cancels it when low and
    not past the deadline. Deadlines that survive are kept in state and
    emitted by a processing-time timeout once the clock passes them. Use a
    ``processingTime`` trigger so timeouts can fire between arrivals.
    """
    def alert(key, frames, state: GroupState):
        now = state.getCurrentProcessingTimeMs()
        pending, open_deadline = ([], None) if not state.exists else (
            list(state.get[0] or []), state.get[1])
        if not state.hasTimedOut:
            rows = pd.concat(list(frames), ignore_index=True)
            rows = rows.sort_values("seq", kind="stable")
            for vc in rows["vc"]:
                if pd.isna(vc) or vc == threshold:
                    continue
                if open_deadline is not None:
                    if not (vc < threshold and now <= open_deadline):
                        pending.append(open_deadline)
                    open_deadline = None
                if vc > threshold:
                    open_deadline = now + wait_ms
        if open_deadline is not None and now > open_deadline:
            pending.append(open_deadline)
            open_deadline = None
        due = sorted({d for d in pending if d <= now})
        pending = sorted(d for d in pending if d > now)
        waits = pending + ([open_deadline] if open_deadline is not None else [])
        state.update((pending, open_deadline))
        if waits:
            state.setTimeoutDuration(max(1, min(waits) - now + 1))
        yield pd.DataFrame({"id": [key[0]] * len(due), "alert_ts": due})

    return readings.groupBy("id").applyInPandasWithState(
        alert, "id string, alert_ts long",
        "pending array<bigint>, open_deadline long", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
