"""Schemas of the shop's event logs and a loader that applies them.

Every log row carries ``seq``: its offset in the log, unique and increasing
with arrival. Times are epoch numbers in UTC; sensor, config and marketing
times are milliseconds, the rest seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, I, S = LongType(), IntegerType(), StringType()

SCHEMAS: dict[str, StructType] = {
    "behavior_log": _schema(("seq", L), ("user_id", L), ("item_id", L),
                            ("category_id", I), ("behavior", S), ("ts", L)),
    "ad_click_log": _schema(("seq", L), ("user_id", L), ("ad_id", L),
                            ("province", S), ("city", S), ("ts", L)),
    "login_log": _schema(("seq", L), ("user_id", L), ("ip", S),
                         ("event_type", S), ("ts", L)),
    "order_log": _schema(("seq", L), ("order_id", L), ("event_type", S),
                         ("tx_id", S), ("ts", L)),
    "receipt_log": _schema(("seq", L), ("tx_id", S), ("pay_channel", S),
                           ("ts", L)),
    "sensor_readings": _schema(("seq", L), ("id", S), ("ts", L), ("vc", I)),
    "config_updates": _schema(("seq", L), ("value", S), ("ts", L)),
    "marketing_log": _schema(("seq", L), ("user_id", L), ("behavior", S),
                             ("channel", S), ("ts", L)),
    "text_lines": _schema(("seq", L), ("line", S)),
    "raw_feed": _schema(("seq", L), ("source", S), ("line", S)),
    "topic_log": _schema(("seq", L), ("partition", I), ("offset", L),
                         ("producer_id", L), ("kind", S), ("value", S)),
}

# Time unit of each log's ``ts`` column: True when milliseconds.
MILLIS = {"sensor_readings": True, "config_updates": True,
          "marketing_log": True}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read log ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def load_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read log ``name`` as a stream of parquet files under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
