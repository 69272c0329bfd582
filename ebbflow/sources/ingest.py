"""Parse raw comma-separated landing lines into typed record tables.

Each ``raw_feed`` row names its record kind in ``source`` and carries the
record as one comma-separated ``line`` with no header or quoting. A line is
valid when its field count matches the layout, every number is an optional
minus and decimal digits that fit the column type, the time is not
negative, and every text field is non-empty (only an order's ``tx_id`` may
be empty, meaning null) with no white space at either end and no control or
format character. Validation is one column expression per layout, so the
whole feed is checked in a single pass with no Python in the data path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layouts per record kind: the log column order without ``seq``.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "sensor": [("id", "string"), ("ts", "bigint"), ("vc", "int")],
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"),
                 ("category_id", "int"), ("behavior", "string"),
                 ("ts", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"),
                 ("province", "string"), ("city", "string"), ("ts", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"),
              ("ts", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"),
              ("tx_id", "string"), ("ts", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"),
                ("ts", "bigint")],
}
# Record kinds whose time is already in milliseconds (the rest are seconds).
MILLIS_SOURCES = {"sensor"}
# Text fields allowed to be empty; an empty value stands for null.
EMPTY_MEANS_NULL = {("order", "tx_id")}

# \z, unlike $, does not also match before a line break at the end.
_DIGITS = r"\A-?[0-9]+\z"
_EDGE_SPACE = r"\A[\s\p{Z}]|[\s\p{Z}]\z"
_CONTROL = r"[\p{Cc}\p{Cf}]"


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _field_ok(source: str, name: str, kind: str, value: Column) -> Column:
    if kind == "string":
        clean = (~value.rlike(_EDGE_SPACE)) & (~value.rlike(_CONTROL))
        if (source, name) in EMPTY_MEANS_NULL:
            return (value == "") | clean
        return (value != "") & clean
    fits = value.rlike(_DIGITS) & value.try_cast(kind).isNotNull()
    if name == "ts":
        fits = fits & (value.try_cast("bigint") >= 0)
    return fits


def _layout_ok(source: str) -> Column:
    layout = LAYOUTS[source]
    ok = F.size("_f") == len(layout)
    for i, (name, kind) in enumerate(layout):
        ok = ok & F.coalesce(_field_ok(source, name, kind, _field(i)),
                             F.lit(False))
    return ok


def _ts_index(source: str) -> int:
    return [n for n, _ in LAYOUTS[source]].index("ts")


def tag_records(raw: DataFrame) -> DataFrame:
    """Raw rows with split fields ``_f``, ``valid`` and ``ts_ms``."""
    d = raw.withColumn("_f", F.split(F.col("line"), ",", -1))
    valid, ts_ms = F.lit(False), F.lit(None).cast("bigint")
    for source in reversed(list(LAYOUTS)):
        is_src = F.coalesce(F.col("source") == source, F.lit(False))
        raw_ts = _field(_ts_index(source)).try_cast("bigint")
        if source not in MILLIS_SOURCES:
            raw_ts = F.try_multiply(raw_ts, F.lit(1000).cast("bigint"))
        valid = F.when(is_src, _layout_ok(source)).otherwise(valid)
        ts_ms = F.when(is_src, raw_ts).otherwise(ts_ms)
    d = d.withColumn("valid", valid)
    return d.withColumn("ts_ms", F.when(F.col("valid"), ts_ms))


def validate_feed(raw: DataFrame) -> DataFrame:
    """One row per raw row: ``seq, source, valid, ts_ms``."""
    return tag_records(raw).select("seq", "source", "valid", "ts_ms")


def typed_records(tagged: DataFrame, source: str) -> DataFrame:
    """The valid lines of ``source`` as a typed table with ``seq`` first."""
    cols = [F.col("seq")]
    for i, (name, kind) in enumerate(LAYOUTS[source]):
        value = _field(i)
        if (source, name) in EMPTY_MEANS_NULL:
            value = F.nullif(value, F.lit(""))
        cols.append(value.cast(kind).alias(name))
    return tagged.where(F.col("valid") & (F.col("source") == source)).select(*cols)


def quarantine(tagged: DataFrame) -> DataFrame:
    """Invalid lines with their ``seq`` and ``source``."""
    return tagged.where(~F.col("valid")).select("seq", "source", "line")


def fail_fast(tagged: DataFrame) -> DataFrame:
    """``tagged`` that stops the job at the first invalid line it meets."""
    message = F.concat(F.lit("invalid raw line, seq "), F.col("seq").cast("string"))
    return tagged.withColumn(
        "valid", F.when(F.col("valid"), F.lit(True))
        .otherwise(F.raise_error(message).cast("boolean")))


def write_ingested(raw: DataFrame, out_dir: str, strict: bool = False,
                   mode: str = "overwrite") -> None:
    """Write one parquet table per record kind and a quarantine table.

    With ``strict`` the first invalid line fails the job instead of being
    quarantined. The tagged feed is written once, to a new folder under
    ``out_dir/_tagged`` for each run, and the per-kind tables are read back from
    it, so the raw lines are split and checked a single time.
    """
    tagged = tag_records(raw)
    if strict:
        tagged = fail_fast(tagged)
    staged = os.path.join(out_dir, "_tagged", uuid.uuid4().hex)
    tagged.write.partitionBy("source").parquet(staged)
    spark = raw.sparkSession
    stored = spark.read.parquet(staged)
    for source in LAYOUTS:
        typed_records(stored, source).write.mode(mode).parquet(
            os.path.join(out_dir, source))
    quarantine(stored).write.mode(mode).parquet(os.path.join(out_dir,
                                                             "quarantine"))


def _sql_field_ok(source: str, i: int, name: str, kind: str) -> str:
    v = f"f[{i + 1}]"
    if kind == "string":
        clean = (f"NOT regexp_matches({v}, '^[\\s\\p{{Z}}]|[\\s\\p{{Z}}]$') "
                 f"AND NOT regexp_matches({v}, '[\\p{{Cc}}\\p{{Cf}}]')")
        if (source, name) in EMPTY_MEANS_NULL:
            return f"({v} = '' OR ({clean}))"
        return f"({v} <> '' AND {clean})"
    duck_type = "INTEGER" if kind == "int" else "BIGINT"
    ok = (f"regexp_full_match({v}, '-?[0-9]+') "
          f"AND TRY_CAST({v} AS {duck_type}) IS NOT NULL")
    if name == "ts":
        ok += f" AND TRY_CAST({v} AS BIGINT) >= 0"
    return f"({ok})"


def _sql_valid() -> str:
    arms = []
    for source, layout in LAYOUTS.items():
        checks = " AND ".join(_sql_field_ok(source, i, n, k)
                              for i, (n, k) in enumerate(layout))
        arms.append(f"WHEN source = '{source}' THEN coalesce(len(f) = "
                    f"{len(layout)} AND {checks}, false)")
    return "CASE " + " ".join(arms) + " ELSE false END"


def _sql_ts() -> str:
    arms = []
    for source, layout in LAYOUTS.items():
        i = [n for n, _ in layout].index("ts") + 1
        scale = "" if source in MILLIS_SOURCES else " * 1000"
        arms.append(f"WHEN source = '{source}' THEN TRY_CAST(f[{i}] AS BIGINT){scale}")
    return "CASE " + " ".join(arms) + " END"


INGEST_RAW_RECORDS_SQL = f"""
SELECT seq, source, valid, CASE WHEN valid THEN {_sql_ts()} END AS ts_ms FROM (
  SELECT seq, source, f, {_sql_valid()} AS valid
  FROM (SELECT *, string_split(line, ',') AS f FROM raw_feed))
"""
