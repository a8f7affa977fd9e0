"""Join helpers: broadcasting a lookup only when its size is known to be small.

Dimension tables such as channels or dial codes are short in practice, but
nothing in the data bounds them.  ``small_side`` measures the lookup before
hinting a broadcast: up to ``max_rows`` rows it is broadcast (every executor
gets a copy and the large side is not shuffled); beyond that it is returned
as is, so the join is planned as a shuffle join and adaptive execution may
still switch to a broadcast from the runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows a lookup may have to be broadcast: a few hundred thousand narrow rows
# stay well within the default broadcast size of executors and the driver.
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows (a parquet table answers it
    from file metadata), so it stays cheap whatever the size of ``df``.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
