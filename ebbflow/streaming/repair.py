"""Put right what late rows would have changed in a stream's output.

A stream with a watermark answers without the rows that arrive behind it.
``streams.start_split_late`` keeps those. Here the batch job runs again, but only
over what they touch: their keys or, if results depend on nearby rows alone, their
keys' stretches of time. The other results stay as the stream wrote them, and
together they equal the batch job over the whole log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT = "_slot"


@dataclass(frozen=True)
class Nearby:
    """Results depend only on rows of their key within ``reach`` of their own time.

    ``time`` is the column with the time of a result, ``row_time`` that of a row. The
    job runs again over whole slots of at least ``slot``; longer ones mean fewer,
    larger pieces.
    """

    time: str
    reach: int
    row_time: str = "ts"
    slot: int = 0

    def slot_of(self, time: str | Column) -> Column:
        return F.floor((F.col(time) if isinstance(time, str) else time) / max(self.slot, self.reach, 1))


def repaired(results: DataFrame, log: DataFrame, late: DataFrame, keys: list[str],
             job: Callable[[DataFrame], DataFrame], nearby: Nearby | None = None) -> DataFrame:
    """The stream's ``results`` with those that the ``late`` rows touch computed anew.

    ``log`` holds all rows, the late ones too, and ``job`` is the batch job, whose
    results carry the columns ``keys``. Without ``nearby``, all results of a late
    row's key are replaced; with it, only those it can reach. Late rows that change
    nothing do no harm, and neither do rows given twice. Results that the stream still
    holds back are missing here as well, unless a late row touches them.
    """
    if nearby is None:
        touched = late.select(*keys).distinct()
        again = job(log.join(touched, keys, "left_semi"))
        return results.join(touched, keys, "left_anti").unionByName(again.select(*results.columns))
    at, reach = F.col(nearby.row_time), F.lit(nearby.reach)
    touched = late.where(at.isNotNull()).select(*keys, F.explode(F.sequence(
        nearby.slot_of(at - reach), nearby.slot_of(at + reach))).alias(_SLOT)).distinct()
    around = touched.withColumn(_SLOT, F.explode(F.sequence(
        F.col(_SLOT) - 1, F.col(_SLOT) + 1))).distinct()
    on = [*keys, _SLOT]
    rows = log.withColumn(_SLOT, nearby.slot_of(nearby.row_time)).join(around, on, "left_semi")
    again = job(rows.drop(_SLOT)).withColumn(_SLOT, nearby.slot_of(nearby.time))
    kept = results.withColumn(_SLOT, nearby.slot_of(nearby.time)).join(touched, on, "left_anti")
    return kept.unionByName(again.join(touched, on, "left_semi").select(*kept.columns)).drop(_SLOT)
