"""Size-checked broadcasting.

A side is broadcast only after its row count has been measured against a limit; beyond
the limit the join is left to the planner (sort-merge, with adaptive skew splitting).
The small side is first written as a table in the shared work folder, so measuring it
does not compute it twice and its lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.session import new_run_dir

# Rows a broadcast side may hold. Each such table here has a handful of narrow columns.
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a table in the shared work folder and read it back.

    Unlike an RDD checkpoint, this computes the data a single time, and the written
    table survives the loss of the executors that computed it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows, else unhinted."""
    small = materialize(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
