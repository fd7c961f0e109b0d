"""Console sink."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.functions.text import NULL_TEXT


def print_texts(df: DataFrame, column: str) -> None:
    """Print a text column to executor stdout without truncation, with one write per Arrow batch.

    Spark's built-in console sink would collect the batch on the driver and show only its first rows.
    """

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.ListArray.from_arrays(
                [0, batch.num_rows], batch[0].cast(pa.string())
            )
            print(pc.binary_join(lines, "\n")[0].as_py(), flush=True)
        yield from ()

    text_df = df.select(F.coalesce(column, F.lit(NULL_TEXT)).alias("text"))
    text_df.mapInArrow(print_batches, "text string").write.format("noop").mode(
        "append"
    ).save()
