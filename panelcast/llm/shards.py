"""Contiguous shards of near-equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import running_totals
from panelcast.session import materialize, work_path


#: Groups up to this share of a shard stay whole; larger ones may be cut, or shards would differ too much.
WHOLE_SHARE = 0.05


def _moved_cuts(lined: DataFrame, shards: int, size: str, together: str, total: int) -> list[tuple[float, float]]:
    """(old, new) place of each cut that would split a small group: the nearer end of the group.

    Only the groups at a cut are looked at, which are fewer than the shards.
    """
    begin, end = F.col("_line_end") - F.col(size), F.col("_line_end")
    at_cut = F.floor(begin * shards / total) != F.floor(end * shards / total)
    keys = [row[0] for row in lined.where(at_cut).select(together).distinct().collect()]
    groups = lined.where(F.col(together).isin(keys)).groupBy(together).agg(F.min(begin).alias("begin"), F.max(end).alias("end")).collect()
    cuts, moved = [total * k / shards for k in range(1, shards)], []
    for group in groups:
        inside = [cut for cut in cuts if group["begin"] < cut < group["end"]]
        if inside and group["end"] - group["begin"] <= WHOLE_SHARE * total / shards:
            moved += [(cut, min(group["begin"], group["end"], key=lambda x, cut=cut: abs(x - cut))) for cut in inside]
    return moved


def balanced_shards(
    rows: DataFrame, shards: int, size: str = "size", order_by: Sequence[str] = ("doc_id",), together: str | None = None
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, gapless from 0).

    All rows are laid end to end in the order of ``order_by``; the line is cut
    at equal byte targets and a row belongs to the shard that holds its
    midpoint, so a shard misses its target by at most one row's size. Rows
    with the same value of ``together``, the first column of the order, stay in
    one shard: the cut moves to the nearer end of their group. Groups of over
    5% of a shard may be cut. ``size`` must be positive. Repeated rows each
    take their own slot, null keys sort first, and an empty table gives no
    rows. One row larger than a target may leave a neighbouring shard empty.
    """
    spark = rows.sparkSession
    lined = running_totals(rows.withColumn("_one", F.lit(1).cast("long")), order_by, {"_line_end": size, "_rank": "_one"})
    lined = materialize(lined, work_path(spark, "lined"))
    total = lined.agg(F.max("_line_end")).first()[0] or 1
    middle = F.col("_line_end") - F.col(size) / 2
    shard = F.least(F.floor(middle * shards / total), F.lit(shards - 1))
    for old, new in _moved_cuts(lined, shards, size, together, total) if together else ():
        between = (middle >= min(old, new)) & (middle < max(old, new))
        shard = shard + F.when(between, 1 if new < old else -1).otherwise(0)
    cut = lined.withColumn("shard", shard.cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("_rank").alias("_first_rank"))
    return cut.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_rank") - F.col("_first_rank")).cast("long").alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document with its size in bytes, text checksum, shard and slot.

    The size is the UTF-8 length of the text plus one (a separator); a null
    text has size 1 and a null checksum is taken as that of an empty text.
    Documents are lined up by checksum, so equal texts share a shard (unless
    they fill over 5% of one) and the order is unrelated to how the corpus was
    collected. Only ids, sizes
    and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(light, shards, order_by=("text_crc32", "doc_id"), together="text_crc32")
