"""How late rows are treated: the stream leaves them out, the batch repair counts them.

:func:`late_data_report` compares the buckets a stream emitted with the same buckets
recomputed in batch over all rows, and lists what the stream missed per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["dau_feed", "views", "likes", "dau_mess", "messages"]


def late_data_report(stream_buckets: DataFrame, batch_buckets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per bucket and slice: counts emitted by the stream, counts in batch, and the difference.

    A bucket the batch has but the stream never emitted shows stream counts of 0.
    """
    by = list(by if by is not None else ["os"])
    s = stream_buckets.select("ts", *by, *[F.col(c).alias(f"stream_{c}") for c in COUNTS]).alias("s")
    b = batch_buckets.select("ts", *by, *[F.col(c).alias(f"batch_{c}") for c in COUNTS]).alias("b")
    cond = F.col("s.ts") == F.col("b.ts")
    for k in by:
        cond = cond & F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
    j = b.join(s, cond, "left")
    cols = [F.col("b.ts").alias("ts"), *[F.col(f"b.{k}").alias(k) for k in by]]
    for c in COUNTS:
        stream_c = F.coalesce(F.col(f"s.stream_{c}"), F.lit(0)).cast("long")
        cols += [stream_c.alias(f"stream_{c}"), F.col(f"b.batch_{c}").alias(f"batch_{c}"),
                 (F.col(f"b.batch_{c}") - stream_c).alias(f"missed_{c}")]
    cols.append(F.col("s.stream_views").isNotNull().alias("emitted"))
    return j.select(*cols)
