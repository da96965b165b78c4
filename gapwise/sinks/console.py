"""Console sink: one printed line per session result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.formatting import session_result_line


def format_sessions(results: DataFrame) -> DataFrame:
    """Session results with the console line printed for each."""
    start_ms = F.unix_millis(F.col("session_start_time"))
    return results.select(
        "user_id",
        "session_start_time",
        session_result_line(F.col("user_id"), F.col("total_clicks"), start_ms).alias("line"),
    )


def print_on_executors(lines: DataFrame, column: str = "line") -> None:
    """Print each line on the stdout of the executor that holds it.

    Nothing passes through the driver, so this scales with the batch.  The
    callback is defined inline so it ships by value and executors need no
    copy of this package.
    """

    def print_partition(rows) -> None:
        for row in rows:
            print(row[0])

    lines.select(column).foreachPartition(print_partition)
