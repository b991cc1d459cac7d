"""Sharding through a fixed set of virtual slots.

Records hash into thousands of slots once and for all. Shards own slots, not
records: a small table maps each slot to its shard, is stored under a version
number, and is edited when the collection grows or a shard is added. Moving a
slot moves about one slot's share of the data and leaves every other record
where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import text_of
from lodestar.session import fresh_path
from lodestar.tables import read_table

SLOTS = 4096
ROW_OVERHEAD = 8


def with_slots(docs: DataFrame, id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, a hash of the id. Rows with a null id share a slot."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int"))


def assign_slots(loads: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Map slots to shards so that the shards' bytes are near equal.

    ``loads`` has ``virtual_slot, bytes`` (one row per slot, a fixed number).
    Slots of the ``previous`` map (``virtual_slot, shard``) stay while their
    shard is below the mean load; only the overflow, slots of removed shards
    and new slots are dealt out, largest first, to the shard with the least
    load. Returns ``virtual_slot, shard``.
    """
    if previous is None:
        settled = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        owned = loads.join(F.broadcast(previous.select("virtual_slot", "shard")), "virtual_slot", "left")
        filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
        mean = owned.agg((F.sum("bytes") / shards).alias("mean"))
        settled = (owned.withColumn("filled", filled).join(F.broadcast(mean))
                   .withColumn("shard", F.when((F.col("shard") < shards) & (F.col("filled") <= F.col("mean")),
                                               F.col("shard"))))
    # One row holds all slots: their number is fixed, whatever the data's size.
    folded = settled.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("minus_bytes"), "virtual_slot", "shard")))
        .alias("all_slots"))
    return folded.selectExpr(f"""
        explode(aggregate(
            filter(all_slots, s -> s.shard is null),
            named_struct(
                'loads', transform(sequence(0, {shards - 1}), k -> aggregate(
                    filter(all_slots, s -> s.shard = k), 0L, (sum, s) -> sum - s.minus_bytes)),
                'placed', transform(filter(all_slots, s -> s.shard is not null),
                                    s -> named_struct('virtual_slot', s.virtual_slot, 'shard', s.shard))),
            (state, s) -> named_struct(
                'loads', transform(state.loads, (load, k) ->
                    if(k = array_position(state.loads, array_min(state.loads)) - 1, load - s.minus_bytes, load)),
                'placed', concat(state.placed, array(named_struct(
                    'virtual_slot', s.virtual_slot,
                    'shard', cast(array_position(state.loads, array_min(state.loads)) - 1 as int))))),
            state -> state.placed)) as placed""").select("placed.virtual_slot", "placed.shard")


def store_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a map as ``version``; an existing version is never replaced."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place_rows(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and the row's ``slot`` in it, numbered from 0 without gaps.

    ``rows`` has ``doc_id, virtual_slot``. Rows are numbered within each virtual
    slot, and each virtual slot starts where the one before it in the same
    shard ends, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("virtual_slot").count().join(F.broadcast(slot_map), "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    return (rows.withColumn("inside", inside).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("first") + F.col("inside")).cast("long")).drop("first", "inside"))


def shard_documents(docs: DataFrame, shards: int, map_folder: str, version: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row in a shard and store the slot map it used.

    Continues from the stored map of the version before, if ``version`` is
    above 0. Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``;
    a null text counts 8 bytes and has the checksum of the empty text. An
    empty table gives an empty result and an empty map.
    """
    spark = docs.sparkSession
    text = text_of(text_col)
    rows = with_slots(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "doc_id")
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    previous = load_map(spark, map_folder, version - 1) if version else None
    store_map(assign_slots(loads, shards, previous), map_folder, version)
    return place_rows(rows, load_map(spark, map_folder, version))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal size in bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), 24, fresh_path(spark, "slot-maps"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
