"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked.  A row's
fractional rank (rank - 1/2) / (rows of its source) says how far through its
source it stands, so sorting all rows by it interleaves the sources in
proportion, and cutting that order into equal runs gives shards whose mixtures
match and whose row counts differ by one at most.

No step ranks a whole source or the whole table in one task.  Ranks are taken
within cells of about sqrt(rows) rows and added to the running total of the
cells before them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.llm.common import cells_for, free_name, hash_cell, read_table, stage, whole_row


def _starts(df: DataFrame, group: list[str], cell: str) -> DataFrame:
    """Rows in the cells before each cell of its group, and the rows of the group."""
    per_cell = df.groupBy(*group, cell).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    return per_cell.select(*group, cell, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(Window.partitionBy(*group)).alias("_total"))


def interleave(rows: DataFrame, stratum: str, order_key: str, shards: int, seed: int = 17) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (position in the shard, from 0) to every row.

    `rows` should hold ids and sizes, not texts.  Null strata form a stratum of
    their own.  Rows equal in every column are interchangeable; rows that share
    only the key are ordered by their other columns.  An empty table stays empty.
    A column of `rows` named `shard` or `slot` stays, and the new one is `shard_` or `slot_`.
    """
    shard, slot = free_name(rows, "shard"), free_name(rows, "slot")
    total = rows.count()
    cells = cells_for(total)
    keyed = rows.select(
        whole_row(rows).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), F.col(order_key)).alias("_hash")).withColumn("_cell", hash_cell("_hash", cells))
    starts = stage(_starts(keyed, ["_stratum"], "_cell"), "shard-cells")
    within = Window.partitionBy("_stratum", "_cell").orderBy("_hash", "_row")
    ranked = stage(
        keyed.withColumn("_n", F.row_number().over(within)).join(starts, ["_stratum", "_cell"])
        .select("_row", "_stratum", "_hash",
                ((F.col("_before") + F.col("_n") - 0.5) / F.col("_total")).alias("_fraction")), "shard-ranks")
    ranked = ranked.withColumn("_cell", F.floor(F.col("_fraction") * cells))
    starts = stage(_starts(ranked.withColumn("_all", F.lit(0)), ["_all"], "_cell").drop("_all"), "shard-starts")
    within = Window.partitionBy("_cell").orderBy("_fraction", "_stratum", "_hash", "_row")
    place = F.col("_before") + F.col("_n") - 1
    return (ranked.withColumn("_n", F.row_number().over(within)).join(starts, "_cell")
            .select("_row", place.alias("_place"), "_total")
            .withColumn("_shard", F.expr(f"(_place * {shards}) div _total").cast("int"))
            .select("_row.*", F.col("_shard").alias(shard),
                    (F.col("_place") - F.expr(f"(_shard * _total + {shards - 1}) div {shards}")).alias(slot)))


def shard_documents(spark, data_dir, shards: int = 8):
    """Every document's shard and slot; each shard holds the mixture of sources of the whole table."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(rows, "source", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
