"""Writers: labelled outputs, topic payloads, stores, indexes and databases.

Each writer first shapes its payload with DataFrame expressions (latest row
per key, ordered history, JSON values) and only then hands rows to an
executor-side client in ``foreachPartition``, so nothing is collected on the
driver. External clients are passed as zero-argument factories that run on
the executors; their protocols are small so that any store's client can be
adapted. Replays are harmless: key-value writes carry a version and only
move forward, history appends carry their position and are skipped when the
list already has it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_labelled(df: DataFrame, label: str, path: str,
                   mode: str = "append", fmt: str = "parquet") -> None:
    """Write rows partitioned by their ``label`` column (one folder each)."""
    df.write.mode(mode).partitionBy(label).format(fmt).save(path)


def topic_payload(df: DataFrame, fields: Sequence[str],
                  topic: str | None = None,
                  topic_col: str | None = None) -> DataFrame:
    """Unkeyed messages: ``value`` is compact JSON of ``fields``.

    Adds a ``topic`` column when the topic is chosen per record.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in fields]),
                      {"ignoreNullFields": "false"})
    cols = [value.alias("value")]
    if topic_col:
        cols.append(F.col(topic_col).alias("topic"))
    elif topic:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def topic_writer_options(servers: str, topic: str | None = None
                         ) -> dict[str, str]:
    """Producer options; without ``topic`` each row's ``topic`` column wins."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    return opts


def write_topic(payload: DataFrame, servers: str, topic: str | None = None
                ) -> None:
    """Send ``payload`` rows (``value`` and maybe ``topic``) to a topic.

    Delivery is at least once; consumers drop repeats by content.
    """
    (payload.write.format("kafka")
     .options(**topic_writer_options(servers, topic)).save())


def latest_per_key(df: DataFrame, key: str, version: str,
                   value: str) -> DataFrame:
    """One row per key: the value with the largest version (a max_by
    aggregate, combined map-side)."""
    return df.groupBy(key).agg(F.max(version).alias(version),
                               F.max_by(value, version).alias(value))


def _chunks(rows: Iterable, size: int):
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_kv_latest(df: DataFrame, key: str, version: str, value: str,
                    client_factory: Callable[[], object]) -> None:
    """Set each key's latest value in a key-value store.

    The client needs ``set_if_newer(key, version, value)``, an atomic
    compare-and-set on the stored version, so a replayed or out-of-order
    batch never leaves an older value.
    """
    latest = latest_per_key(df, key, version, value)

    def push(rows):
        client = client_factory()
        for r in rows:
            client.set_if_newer(r[key], r[version], r[value])

    latest.foreachPartition(push)


def write_kv_history(df: DataFrame, key: str, pos: str, value: str,
                     client_factory: Callable[[], object]) -> None:
    """Put every value at its position in its key's list.

    Each record carries its position, so tasks write side by side in any order
    and a busy key needs no task of its own. The client needs ``put_at(key, pos,
    value)``, such as adding to a sorted set with ``pos`` as the score;
    repeating it changes nothing.
    """
    def push(rows):
        client = client_factory()
        for r in rows:
            client.put_at(r[key], r[pos], r[value])

    df.select(key, pos, value).foreachPartition(push)


def write_search_index(df: DataFrame, doc_id: str, version: str,
                       document: str, client_factory: Callable[[], object],
                       bulk_size: int = 1000) -> None:
    """Index each id's latest document in bulk requests, replacing older ones.

    The client needs ``bulk(list of (id, document))``.
    """
    latest = latest_per_key(df, doc_id, version, document)

    def push(rows):
        client = client_factory()
        for batch in _chunks(((r[doc_id], r[document]) for r in rows),
                             bulk_size):
            client.bulk(batch)

    latest.foreachPartition(push)


def latest_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the largest ``version`` per key, all columns kept.

    A ``max_by`` aggregate over a struct of the other columns, combined
    map-side, so a key with many updates never sorts in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(version))
    return (df.groupBy(*keys).agg(best.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                batch_size: int = 1024, retries: int = 3,
                properties: dict[str, str] | None = None,
                quote: str = '"', column_types: str | None = None) -> None:
    """Upsert ``df`` into ``table`` keyed by ``keys``.

    Rows go in parallel to a staging table with Spark's JDBC writer (in
    batches of ``batch_size``), then one ``MERGE`` statement moves them into
    the target inside the database. The whole flush is retried up to ``retries``
    times; a replayed batch merges to the same content. Each call stages under a
    name of its own and drops that table at the end. ``df`` must already
    hold one row per key. ``column_types`` sets staging column types where
    the dialect's defaults do not compare with the target's (Spark's
    ``createTableColumnTypes``).
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    q = (lambda name: f"{quote}{name}{quote}")
    cols = df.columns
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in cols if c not in keys)
    merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(q(c) for c in cols)}) "
             f"VALUES ({', '.join('s.' + q(c) for c in cols)})")
    for attempt in range(retries + 1):
        try:
            writer.jdbc(url, staging, properties=props)
            break
        except Exception:
            if attempt == retries:
                raise
            time.sleep(0.5 * (attempt + 1))
    run_jdbc(df.sparkSession, url, [merge], retries, props)
    run_jdbc(df.sparkSession, url, [f"DROP TABLE {staging}"], retries, props)


def run_jdbc(spark, url: str, statements: Sequence[str], retries: int = 3,
             properties: dict[str, str] | None = None) -> None:
    """Run SQL statements through the JVM's JDBC driver, with retries."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    for attempt in range(retries + 1):
        conn = None
        try:
            conn = jvm.java.sql.DriverManager.getConnection(url, props)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            stmt.close()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(0.5 * (attempt + 1))
        finally:
            if conn is not None:
                conn.close()
