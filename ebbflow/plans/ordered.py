"""Order-dependent computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task. That is right for most keys, and all the helpers here do where no key
has more than ``target_rows`` rows. A larger key would become one huge sort, so
its rows are cut into ranges ("buckets") of the sort key:

1. the order-dependent expression is computed inside each (key, bucket),
   which Spark spreads over all tasks;
2. a small table with one row per (key, bucket) carries what a bucket needs
   from the buckets before or after it (a prefix total, the last rows, the
   first rows);
3. that table is joined back on (key, bucket). Keys may be null.

Ranges end at quantiles of the whole sort key, ties broken by its later columns.
So each holds about ``target_rows`` rows however unevenly the times lie, and even if
most rows share one time. A key of more than a thousand ranges is cut twice: into
coarse ranges, and each of these into its own. The limits are estimated from a
sample and written down once, so all parts of a plan cut alike. Whether any key is
that large is counted when a helper is called; others always stay whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.session import shared_folder

DEFAULT_TARGET_ROWS = 1 << 20

#: Most ranges that a group is cut into at once; a power of two.
RANGES = 1 << 10
#: Rows sampled for each range: few ranges then stray from their size by a third.
SAMPLED = 200
#: Range limits that are sent to every executor, some tens of MB at most.
SENT_LIMITS = 1 << 20

_B = "_bkt"


def _cols(names: Sequence[str] | str | None) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def _large_keys(df: DataFrame, keys: list[str], target_rows: int) -> DataFrame | None:
    """Rows of each key beyond ``target_rows`` rows, or None without any."""
    if df.count() <= target_rows:
        return None
    sizes = df.groupBy(*[F.col(c).alias(f"_of_{c}") for c in keys]).agg(
        F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > target_rows)
    return None if sizes.isEmpty() else sizes.withColumn(f"_of_{_B}", F.lit(0).cast("long"))


def _limits(df: DataFrame, parts: list[str], order: list[str], sizes: DataFrame,
            target_rows: int) -> DataFrame:
    """Where to cut each group of ``sizes``: the sort keys at which its ranges begin.

    At most ``RANGES`` for each group, from ``SAMPLED`` rows for each range. Also
    returns ``_rows``, what a range should hold.
    """
    wanted = F.least(F.lit(RANGES), F.ceil(F.col("_rows") / target_rows))
    share = F.least(F.lit(1.0), SAMPLED * wanted / F.col("_rows"))
    rows = _match(df.select(*parts, F.struct(*order).alias("_at")), F.broadcast(
        sizes.withColumn("_share", share)), parts, "inner", keep=True).where(
        F.rand(1) < F.col("_share"))
    names = [f"_of_{c}" for c in parts]
    found = rows.groupBy(*names).agg(
        F.sort_array(F.collect_list("_at")).alias("_all"), F.first("_share").alias("_share"))
    held = F.size("_all") / F.col("_share")
    ranges = F.least(F.lit(RANGES), F.ceil(held / target_rows)).cast("int")
    return found.select(*names, (held / ranges).alias("_rows"), F.when(
        ranges > 1, F.transform(F.sequence(F.lit(1), ranges - 1), lambda i: F.get(
            "_all", F.floor(i * F.size("_all") / ranges).cast("int")))).otherwise(
        F.slice("_all", 1, 0)).alias("_bounds"))


def _range_sizes(limits: DataFrame, keys: list[str]) -> DataFrame:
    """About how many rows each range of ``limits`` holds. A limit that repeats, since
    many rows tie, begins one range of so many times the rows."""
    names = [f"_of_{c}" for c in keys]
    starts = limits.select(*names, f"_of_{_B}", "_rows", F.posexplode(
        F.concat(F.array(F.lit(None)), "_bounds")).alias("_at", "_start"))
    return starts.groupBy(*names, f"_of_{_B}", "_start").agg(
        F.max("_at").alias("_at"), F.sum("_rows").alias("_rows"), F.count("*").alias("_n")).select(
        *names, (F.col(f"_of_{_B}") * RANGES + F.col("_at")).alias(f"_of_{_B}"), "_rows", "_n")


def _match(df: DataFrame, small: DataFrame, keys: list[str],
           how: str = "left", keep: bool = False) -> DataFrame:
    """Join a table whose keys are named ``_of_<key>``; null keys match."""
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
    joined = df.join(small, same, how)
    return joined if keep else joined.drop(*[f"_of_{c}" for c in keys])


def _rejoin(df: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Join what each (key, bucket) needs back to its rows."""
    on = [*keys, _B]
    return _match(df, small.withColumnsRenamed({c: f"_of_{c}" for c in on}), on)


def with_bucket(df: DataFrame, keys: Sequence[str] | str | None, order: Sequence[str] | str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame | None:
    """Add the bucket column used by the helpers below; None if no key is large.

    Buckets rise with the sort key ``order``. Only rows that tie in all of it can
    make one larger than twice ``target_rows``.
    """
    keys, order = _cols(keys), _cols(order)
    sizes = _large_keys(df, keys, target_rows)
    if sizes is None:
        return None
    shared_folder(df.sparkSession)
    parts, before = [*keys, _B], float("inf")
    cut = df.withColumn(_B, F.lit(0).cast("long"))
    while True:
        limits = _limits(cut, parts, order, sizes, target_rows).checkpoint()
        ranges = _range_sizes(limits, keys)
        count, largest = ranges.agg(F.sum("_n"), F.max("_rows")).first()
        small = F.broadcast(limits) if count <= SENT_LIMITS else limits
        cut = _reached(_match(cut, small.drop("_rows"), parts), order).withColumn(
            _B, F.col(_B) * RANGES + F.col("_reached")).drop("_bounds", "_reached")
        if largest <= 2 * target_rows or largest > before / 2:  # the rest ties
            return cut
        sizes, before = ranges.where(F.col("_rows") > 2 * target_rows).drop("_n"), largest


def _reached(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_reached``: how many of the ordered ``_bounds`` a row's sort key reaches.

    A binary search with one column for each step. Spark compiles these into the
    join that brings the limits; a lambda would copy all limits for every row.
    """
    df = df.withColumns({"_key": F.struct(*order), "_reached": F.lit(0)})
    for i in range(1, RANGES.bit_length()):
        at, jump = F.col("_reached"), RANGES >> i
        df = df.withColumn("_reached", at + F.when(
            F.get("_bounds", at + (jump - 1)) <= F.col("_key"), jump).otherwise(0))
    return df.drop("_key")


def _window(keys: list[str], *extra: str):
    parts = keys + list(extra)
    return Window.partitionBy(*parts) if parts else Window.partitionBy()


# op -> (within-bucket window aggregate, bucket total, prefix over buckets)
_OPS = {
    "sum": (F.sum, F.sum, F.sum),
    "count": (F.count, F.count, F.sum),
    "max": (F.max, F.max, F.max),
    "min": (F.min, F.min, F.min),
}


def running(df: DataFrame, keys: Sequence[str] | str | None,
            order: Sequence[str] | str, aggs: Mapping[str, tuple[str, Column]],
            exclusive: bool = False,
            target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Running aggregates per key in ``order``, one value per row.

    ``aggs`` maps an output name to ``(op, expr)`` with op one of ``sum``,
    ``count`` (non-null values), ``max``, ``min`` or ``first`` (the value at
    the key's first row). With ``exclusive`` the current row is left out, so
    the value covers strictly earlier rows.
    """
    keys, order = _cols(keys), _cols(order)
    d = with_bucket(df, keys, order, target_rows)
    last = -1 if exclusive else Window.currentRow
    if d is None:
        w = _window(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
        return df.withColumns({
            name: (F.first if op == "first" else _OPS[op][0])(expr).over(w)
            for name, (op, expr) in aggs.items()})
    w_in = _window(keys, _B).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, last)
    w_b = _window(keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(c) for c in order])

    inner, totals, prefix = {}, [], []
    for name, (op, expr) in aggs.items():
        if op == "first":
            inner[f"_in_{name}"] = F.first(expr).over(w_in)
            totals.append(F.min_by(expr, order_key).alias(f"_t_{name}"))
            prefix.append(F.first(F.col(f"_t_{name}")).over(w_b)
                          .alias(f"_off_{name}"))
        else:
            win_fn, tot_fn, pre_fn = _OPS[op]
            inner[f"_in_{name}"] = win_fn(expr).over(w_in)
            totals.append(tot_fn(expr).alias(f"_t_{name}"))
            prefix.append(pre_fn(F.col(f"_t_{name}")).over(w_b)
                          .alias(f"_off_{name}"))
    prefix.append((F.count(F.lit(1)).over(w_b) > 0).alias("_has_prev"))

    offsets = (d.groupBy(*keys, _B).agg(*totals)
               .select(*keys, _B, *prefix))
    out = _rejoin(d.withColumns(inner), offsets, keys)

    final = {}
    for name, (op, _) in aggs.items():
        a, b = F.col(f"_off_{name}"), F.col(f"_in_{name}")
        if op == "sum":
            final[name] = F.coalesce(a + b, b, a)
        elif op == "count":
            final[name] = F.coalesce(a, F.lit(0)) + b
        elif op == "max":
            final[name] = F.greatest(a, b)
        elif op == "min":
            final[name] = F.least(a, b)
        else:
            final[name] = F.when(F.col("_has_prev"), a).otherwise(b)
    drop = [c for c in out.columns if c.startswith(("_in_", "_off_"))]
    return out.withColumns(final).drop(*drop, "_has_prev", _B)


def _last(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def neighbors(df: DataFrame, keys: Sequence[str] | str | None,
              order: Sequence[str] | str, payload: Sequence[str],
              before: int = 0, after: int = 0, position: str | None = None,
              opens=None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Attach the ``before`` preceding and ``after`` following rows of a key.

    Adds ``prev_rows`` (up to ``before`` structs of ``payload``, oldest
    first) and ``next_rows`` (up to ``after`` structs, nearest first) in
    ``order``. This is ``lag``/``lead`` and short row frames without sending
    a whole key to one task. With ``position`` set, also adds that column:
    the row's 1-based position within its key.

    ``opens(prev, cur)`` labels segments in the same pass: given the payload
    structs of a row and of the row before it, it says whether the row opens
    a new segment (the key's first row always does). ``seg_start`` is then
    the struct of ``order`` columns of the opening row of each row's
    segment; ``order`` columns must be part of ``payload``.
    """
    keys, order = _cols(keys), _cols(order)
    if opens is None and before <= 1 and after <= 1:
        return _adjacent(df, keys, order, payload, before, after, position,
                         target_rows)
    d = with_bucket(df, keys, order, target_rows)
    if d is None:
        return _plain_neighbors(df, keys, order, payload, before, after, position, opens)
    item = F.struct(*[F.col(c) for c in payload])
    w = _window(keys, _B).orderBy(*order)
    cols = {"_rn": F.row_number().over(w),
            "_cnt": F.count(F.lit(1)).over(_window(keys, _B))}
    if before:
        cols["_pin"] = F.collect_list(item).over(w.rowsBetween(-before, -1))
    if after:
        cols["_nin"] = F.collect_list(item).over(w.rowsBetween(1, after))
    if opens is not None:
        before = max(before, 1)
        cols["_pin"] = F.collect_list(item).over(w.rowsBetween(-before, -1))
    d = d.withColumns(cols)
    key_of = (lambda v: F.struct(*[v[c].alias(c) for c in order]))
    if opens is not None:
        prev_in = F.get("_pin", F.size("_pin") - 1)
        open_in = F.when(F.col("_rn") > 1, opens(prev_in, item))
        d = d.withColumn("_oin", F.when(open_in, key_of(item)))
        d = d.withColumn("_sin", F.max("_oin").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    edge_rows = d.where((F.col("_rn") <= F.greatest(F.lit(after), F.lit(1)))
                        | (F.col("_rn") > F.col("_cnt") - before)
                        | (F.col("_rn") == F.col("_cnt")))
    fields = [F.col("_rn").alias("rn"), F.col("_cnt").alias("cnt"),
              item.alias("v")]
    if opens is not None:
        fields.append(F.col("_sin").alias("s"))
    edges = edge_rows.groupBy(*keys, _B).agg(F.array_sort(F.collect_list(
        F.struct(*fields))).alias("_e"))
    w_b = _window(keys).orderBy(_B)
    halo = []
    if position:
        halo.append(F.coalesce(F.sum(F.get("_e", 0)["cnt"]).over(
            w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            .alias("_po"))
    if before:
        tails = F.transform(F.filter("_e", lambda x: x["rn"] > x["cnt"] - before),
                            lambda x: x["v"])
        halo.append(_last(F.flatten(F.collect_list(tails).over(
            w_b.rowsBetween(-before, -1))), before).alias("_ph"))
    if after:
        heads = F.transform(F.filter("_e", lambda x: x["rn"] <= after),
                            lambda x: x["v"])
        halo.append(F.slice(F.flatten(F.collect_list(heads).over(
            w_b.rowsBetween(1, after))), 1, after).alias("_nh"))
    edges = edges.select(*keys, _B, *halo, *(["_e"] if opens else []))
    if opens is not None:
        first = F.get("_e", 0)["v"]
        prev_last = F.get("_ph", F.size("_ph") - 1)
        first_open = prev_last.isNull() | F.coalesce(opens(prev_last, first),
                                                      F.lit(False))
        edges = edges.withColumn("_fo", F.when(first_open, key_of(first)))
        end_state = F.greatest(F.get("_e", F.size("_e") - 1)["s"], F.col("_fo"))
        edges = edges.withColumn("_carry", F.max(end_state).over(
            w_b.rowsBetween(Window.unboundedPreceding, -1))).drop("_e")

    out = _rejoin(d, edges, keys)
    final = {}
    empty = F.array().cast(F.ArrayType(item_type(df, payload)))
    if before:
        final["prev_rows"] = _last(F.concat(F.coalesce("_ph", empty),
                                            F.col("_pin")), before)
    if after:
        final["next_rows"] = F.slice(F.concat(F.col("_nin"),
                                              F.coalesce("_nh", empty)), 1, after)
    if position:
        final[position] = (F.col("_po") + F.col("_rn")).cast("long")
    if opens is not None:
        final["seg_start"] = F.greatest(F.col("_sin"), F.col("_fo"),
                                        F.col("_carry"))
    out = out.withColumns(final)
    return out.drop(*[c for c in ("_rn", "_cnt", "_pin", "_nin", "_ph", "_nh",
                                  "_po", "_oin", "_sin", "_fo", "_carry", _B)
                      if c in out.columns])


def _plain_neighbors(df: DataFrame, keys: list[str], order: list[str],
                     payload: Sequence[str], before: int, after: int,
                     position: str | None, opens) -> DataFrame:
    """:func:`neighbors` with one window over each whole key."""
    w = _window(keys).orderBy(*order)
    item = F.struct(*[F.col(c) for c in payload])
    cols = {}
    if before:
        cols["prev_rows"] = F.collect_list(item).over(w.rowsBetween(-before, -1))
    if after:
        cols["next_rows"] = F.collect_list(item).over(w.rowsBetween(1, after))
    if position:
        cols[position] = F.row_number().over(w).cast("long")
    if opens is not None:
        cols["_prev"] = F.lag(item).over(w)
    out = df.withColumns(cols)
    if opens is None:
        return out
    opened = F.col("_prev").isNull() | F.coalesce(opens(F.col("_prev"), item), F.lit(False))
    return out.withColumn("_open", F.when(opened, F.struct(*[F.col(c) for c in order]))
                          ).withColumn("seg_start", F.max("_open").over(w.rowsBetween(
                              Window.unboundedPreceding, Window.currentRow))
                          ).drop("_prev", "_open")


def _adjacent(df: DataFrame, keys: list[str], order: list[str],
              payload: Sequence[str], before: int, after: int,
              position: str | None, target_rows: int) -> DataFrame:
    """:func:`neighbors` for at most one row on each side.

    A bucket's first and last rows are ``min_by``/``max_by`` aggregates over
    the input, combined map-side, so only one window pass touches the rows.
    """
    d = with_bucket(df, keys, order, target_rows)
    if d is None:
        return _plain_neighbors(df, keys, order, payload, before, after, position, None)
    item = F.struct(*[F.col(c) for c in payload])
    order_key = F.struct(*[F.col(c) for c in order])
    w = _window(keys, _B).orderBy(*order)
    empty = F.array().cast(F.ArrayType(item_type(df, payload)))
    cols = {}
    if before:
        cols["_pin"] = F.lag(item).over(w)
    if after:
        cols["_nin"] = F.lead(item).over(w)
    if position:
        cols["_rn"] = F.row_number().over(w)
    d = d.withColumns(cols)
    edges = d.groupBy(*keys, _B).agg(F.min_by(item, order_key).alias("_hd"),
                                     F.max_by(item, order_key).alias("_tl"),
                                     F.count(F.lit(1)).alias("_n"))
    w_b = _window(keys).orderBy(_B)
    halo = []
    if before:
        halo.append(F.lag("_tl").over(w_b).alias("_ph"))
    if after:
        halo.append(F.lead("_hd").over(w_b).alias("_nh"))
    if position:
        halo.append(F.coalesce(F.sum("_n").over(
            w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            .alias("_po"))
    out = _rejoin(d, edges.select(*keys, _B, *halo), keys)
    final = {}
    if before:
        prev = F.coalesce(F.col("_pin"), F.col("_ph"))
        final["prev_rows"] = F.when(prev.isNull(), empty).otherwise(F.array(prev))
    if after:
        nxt = F.coalesce(F.col("_nin"), F.col("_nh"))
        final["next_rows"] = F.when(nxt.isNull(), empty).otherwise(F.array(nxt))
    if position:
        final[position] = (F.col("_po") + F.col("_rn")).cast("long")
    out = out.withColumns(final)
    return out.drop(*[c for c in ("_pin", "_nin", "_rn", "_ph", "_nh", "_po",
                                  _B) if c in out.columns])


def item_type(df: DataFrame, payload: Sequence[str]):
    """Struct type of ``payload`` columns of ``df``."""
    from pyspark.sql.types import StructType
    fields = {f.name: f for f in df.schema.fields}
    return StructType([fields[c] for c in payload])


def row_number(df: DataFrame, keys: Sequence[str] | str | None,
               order: Sequence[str] | str, name: str = "rn",
               target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running(df, keys, order, {name: ("count", F.lit(1))},
                   target_rows=target_rows)


def running_set(df: DataFrame, keys: Sequence[str] | str | None,
                order: Sequence[str] | str, value: str, name: str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Sorted distinct non-null ``value``s of the key seen so far, per row.

    The set changes only where a value first appears, so each set is built once,
    there. Rows carry just its size through the scan and get the set itself from a
    last join: long sets are neither collected, sorted nor shuffled for each row.
    Rows that tie in ``order`` see each other's values.
    """
    keys, order = _cols(keys), _cols(order)
    firsts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.min(F.struct(*order)).alias("_at"))
    w = _window(keys).orderBy("_at", value)
    sets = firsts.select(*keys, "_at", F.row_number().over(w).alias("_size"), F.sort_array(
        F.collect_set(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).alias(name))
    line = df.withColumn("_row", F.lit(1)).unionByName(sets.select(
        *keys, *[F.col("_at")[c].alias(c) for c in order], "_size", F.lit(0).alias("_row")),
        allowMissingColumns=True)
    sized = running(line, keys, [*order, "_row"], {"_size": ("max", F.col("_size"))},
                    target_rows=target_rows).where(F.col("_row") == 1).drop("_row")
    on = [*keys, "_size"]
    out = _match(sized, sets.drop("_at").withColumnsRenamed({c: f"_of_{c}" for c in on}), on)
    return out.withColumn(name, F.coalesce(
        name, F.array().cast(F.ArrayType(df.schema[value].dataType)))).drop("_size")


def _chain_top(df: DataFrame, part: list[str], order: list[str],
               value: Column, k: int, prefix: str) -> DataFrame:
    """Running k largest values as columns prefix1..prefixk (descending).

    The j-th largest so far is the running maximum, over rows, of the
    smaller of the row's value and the (j-1)-th largest just before it.
    """
    w = _window(part).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn(f"{prefix}1", F.max(value).over(run))
    for j in range(2, k + 1):
        prev = F.lag(f"{prefix}{j - 1}").over(w)
        df = df.withColumn(f"_cand{j}", F.when(prev.isNotNull() & value.isNotNull(),
                                               F.least(value, prev)))
        df = df.withColumn(f"{prefix}{j}", F.max(f"_cand{j}").over(run))
        df = df.drop(f"_cand{j}")
    return df


def running_top(df: DataFrame, keys: Sequence[str] | str | None,
                order: Sequence[str] | str, value: str, k: int, name: str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The ``k`` largest non-null ``value``s of the key so far, descending.

    Duplicates are kept. Each bucket computes its own running top-k; the
    top-k of all earlier buckets comes from the same computation run over a
    small table of per-bucket top-k lists, and the two lists are merged.
    """
    keys, order = _cols(keys), _cols(order)
    d = with_bucket(df, keys, order, target_rows)
    tops = F.array_compact(F.array(*[F.col(f"_m{j}") for j in range(1, k + 1)]))
    if d is None:
        return _chain_top(df, keys, order, F.col(value), k, "_m").withColumn(
            name, tops).drop(*[f"_m{j}" for j in range(1, k + 1)])
    d = _chain_top(d, keys + [_B], order, F.col(value), k, "_m")
    d = d.withColumn("_in", tops)
    order_key = F.struct(*[F.col(c) for c in order])
    per_bucket = (d.groupBy(*keys, _B).agg(F.max_by("_in", order_key).alias("_t"))
                  .select(*keys, _B, F.posexplode_outer("_t").alias("_i", "_x"))
                  .withColumn("_i", F.coalesce("_i", F.lit(0))))
    chained = _chain_top(per_bucket, keys, [_B, "_i"], F.col("_x"), k, "_p")
    through = (chained.groupBy(*keys, _B).agg(F.max_by(
        F.array_compact(F.array(*[F.col(f"_p{j}") for j in range(1, k + 1)])),
        "_i").alias("_thr")))
    before = through.select(*keys, _B, F.lag("_thr").over(
        _window(keys).orderBy(_B)).alias("_pre"))
    out = _rejoin(d, before, keys)
    empty = F.array().cast(F.ArrayType(df.schema[value].dataType))
    merged = F.slice(F.sort_array(F.concat(F.coalesce("_pre", empty),
                                           F.col("_in")), asc=False), 1, k)
    return (out.withColumn(name, merged)
            .drop("_in", "_pre", _B, *[f"_m{j}" for j in range(1, k + 1)]))
