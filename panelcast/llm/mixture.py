"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import running_totals
from panelcast.session import materialize, work_path


def count_words(text: str = "text") -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to rows of (source, weight, source_size): each source's share of the total size, the ``budget``.

    Shares follow the weights, but no source gets more than ``max_repeats``
    times its size; what it can't use goes to the others by weight. Sources
    are filled in order of size per weight: as long as a source's cap lies
    under the level that the rest of the budget allows, it is capped; all
    others get the same level times their weight.
    """
    cap = F.col("source_size") * max_repeats
    order = [(cap / F.col("weight")).asc(), F.col("source").asc()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = sizes.withColumn("budget", F.sum("source_size").over(every)).withColumn(
        "level",
        (F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward),
    )
    capped = cap <= F.col("level") * F.col("weight")
    # The first source that is not capped sets the level of all that follow.
    level = F.min(F.when(~capped, F.struct(cap / F.col("weight"), F.col("level").alias("level")))).over(every)["level"]
    return levels.withColumn("target", F.when(capped, cap).otherwise(level * F.col("weight")).cast("double")).drop("level")


def rotating_weights(sizes: DataFrame, weights: int = 3) -> DataFrame:
    """Adds ``weight`` to rows of (source, source_size): 1, 2, ... ``weights``, 1, 2, ... in source order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (place - 1) % weights + 1)


def mix_sources(rows: DataFrame, targets: DataFrame, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of (doc_id, source, size): adds source_size, target and ``copies``.

    Every source's rows are shuffled by a seeded hash and queued up to
    ``max_repeats`` times over. A queued row's virtual finish time is the
    source's cumulative size up to it, divided by the source's target; the mix
    is all queues merged by that time and cut where its size reaches the
    total of all sizes. So each source ends within about one document of its
    target. ``targets`` holds source, source_size, target and budget, one row
    per source. A row of size 0 is taken with its neighbours in the queue; rows of
    a source whose target is 0 are never taken. Repeated rows count one by
    one, and null sources form a source of their own. Reruns agree, as the
    order depends on the rows alone.
    """
    shuffled = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    queued = running_totals(shuffled, ["draw", "doc_id", "size"], {"queue_end": "size"}, by="source")
    queued = queued.withColumnsRenamed({"part": "row_part", "part_row": "row_in_part"})
    shares = targets.select(F.col("source").alias("of_source"), "source_size", "target", "budget")
    queued = queued.join(shares, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    turns = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).where("target > 0")
    finish = (F.col("turn") * F.col("source_size") + F.col("queue_end")) / F.col("target")
    lined = running_totals(
        turns.select("*", finish.alias("finish")),
        ["finish", "source", "draw", "doc_id", "turn", "row_part", "row_in_part"],
        {"mix_end": "size"},
    )
    taken = (
        lined.where("mix_end <= budget")
        .groupBy("row_part", "source", "row_in_part")
        .agg(F.count("*").alias("copies"))
        .withColumnRenamed("source", "of_source")
        .withColumnsRenamed({"row_part": "of_part", "row_in_part": "of_row"})
    )
    same = (
        (F.col("row_part") == F.col("of_part"))
        & (F.col("row_in_part") == F.col("of_row"))
        & F.col("source").eqNullSafe(F.col("of_source"))
    )
    return queued.join(taken, same, "left").select(
        *rows.columns, "source_size", "target", F.coalesce("copies", F.lit(0)).cast("int").alias("copies")
    )


def document_copies(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The mix of all documents with rotating source weights: one light row per document, see ``mix_sources``."""
    sizes = materialize(docs.select("doc_id", "source", count_words().alias("size")), work_path(docs.sparkSession, "sizes"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sizes, source_targets(rotating_weights(totals), max_repeats), max_repeats)


def mixed_documents(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: some not at all, some several times.

    Rows that share a doc_id (or have none) are all taken as often as the one
    of them that is taken most.
    """
    copies = document_copies(docs, max_repeats).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_doc_id")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
