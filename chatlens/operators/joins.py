"""Join helpers: broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes up to which a lookup side is broadcast. Word lists and catalogs sit far
# below it; anything larger is joined by shuffle instead.
BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its values take at most ``max_bytes``.

    Spark's own estimate is far off after a filter or an aggregate, so the
    values are measured, in one small job. Over the limit the plain frame is
    returned and Spark chooses the join.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns), F.lit(16))
    size = df.select(width.alias("width")).agg(F.sum("width")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
