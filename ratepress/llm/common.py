"""Helpers shared by the training-data operators."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepress.session import materialize

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# What a Python task is handed at once: long texts then cost tens of MB, not gigabytes.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500", "spark.sql.execution.arrow.maxBytesPerBatch": "8388608"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    for key, value in BATCH.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that later steps don't repeat its work."""
    return materialize(df, df.sparkSession, name)


def whole_row(df: DataFrame):
    """All columns of `df` as one struct, so that no name among them clashes with a job's own columns."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added while `df` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def cells_for(rows: int) -> int:
    """A power of two near the square root of `rows`: so many cells of so many rows each."""
    return 1 << max(0, math.ceil(math.log2(max(rows, 1)) / 2))


def hash_cell(key: str, cells: int):
    """Which of `cells` equal ranges of the 64-bit hash column `key` a row falls in."""
    bits = cells.bit_length() - 1
    return F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")


def utf8_batches(batches, column: str = "text", most: int = 4 << 20):
    """Yield (rows, bytes buffer, offsets) of a string column; a null text is empty.

    Batches are cut so that a buffer holds about `most` bytes, or one longer text.
    """
    for batch in batches:
        col = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_binary())
        ends = np.frombuffer(col.buffers()[1], np.int64, len(col) + 1, col.offset * 8)
        data = np.frombuffer(col.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(col):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start), data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start]
            start = stop


def merge_spans(spans) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching spans."""
    out: list = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]
