"""Exact top-k inner products of a query set against all vectors, with norm and partial-sum bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize, work_path

#: Vectors per block on either side, and the rotated dimensions that the first bound looks at.
BLOCK, HEAD = 4096, 16
#: Blocks of queries that are sent to all vectors at once.
SENT_BLOCKS = 32
#: Relative room for rounding in bounds; scores themselves are exact integers.
_SLACK = 1e-6


def _rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """The singular directions of all vectors, strongest first, from their summed outer products."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = _matrix(batch["vector"], dims)
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(dims * dims), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(products, "cell int, value double")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().set_index("cell")["value"]
    gram = sums.reindex(range(dims * dims), fill_value=0.0).to_numpy().reshape(dims, dims)
    return np.linalg.eigh(gram)[1][:, ::-1]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), dims))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _block_top(queries: dict, candidates: dict, least: np.ndarray, k: int, rotation: np.ndarray) -> pd.DataFrame:
    """Each query's k best candidates of one block that may still reach its threshold ``least``.

    Candidates come by descending length. In slices, those whose length times
    the query's can't reach the threshold end the search; the others are
    bounded by the inner product over the strongest directions plus the product
    of what is left of both lengths, and only survivors are multiplied out.
    """
    q, c = queries["vectors"], candidates["vectors"]
    q_turned, c_turned = q @ rotation, c @ rotation
    q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    q_rest, c_rest = np.linalg.norm(q_turned[:, HEAD:], axis=1), np.linalg.norm(c_turned[:, HEAD:], axis=1)
    least = least.copy()
    found = [[] for _ in q]
    for start in range(0, len(c), 256):
        part = slice(start, start + 256)
        room = _SLACK * (1 + q_length * c_length[start])
        active = np.flatnonzero(q_length * c_length[start] + room >= least)
        if not len(active):
            break
        bound = q_turned[active, :HEAD] @ c_turned[part, :HEAD].T + np.outer(q_rest[active], c_rest[part])
        rows, columns = np.nonzero(bound + room[active, None] >= least[active, None])
        if 16 * len(rows) < bound.size:
            scores = np.einsum("ij,ij->i", q[active[rows]], c[start + columns])
        else:  # Picking out the vectors of many pairs takes more time and memory than a whole product.
            scores = (q[active] @ c[part].T)[rows, columns]
        reached = scores >= least[active[rows]]
        rows, columns, scores = rows[reached], columns[reached], scores[reached]
        ids = candidates["ids"][start + columns]
        first = np.searchsorted(rows, np.arange(len(active) + 1))
        for i in np.flatnonzero(np.diff(first)):
            query, own = active[i], slice(first[i], first[i + 1])
            other = ids[own] != queries["ids"][query]
            if not other.any():
                continue
            best = found[query] = sorted([*found[query], *zip(-scores[own][other], ids[own][other], strict=True)])[:k]
            if len(best) == k:
                least[query] = max(least[query], -best[-1][0])
    return pd.DataFrame(
        [(queries["ids"][i], int(v), -int(s)) for i, best in enumerate(found) for s, v in best],
        columns=["query_id", "vec_id", "score"],
    ).astype("int64")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors by inner product, ties to the smaller vec_id.

    Both tables hold vec_id and ``vector``, an array of whole numbers (as
    doubles, of up to 2^53 in any inner product), so scores are exact. A query
    is not compared with the vector of its own id. Vectors are laid into blocks
    by descending length. Queries first meet the block of the longest vectors,
    which gives each a threshold that its answers must reach; then blocks meet
    if their longest vectors could reach it, and the bounds prune further. Null vectors, null ids and vectors with null or non-finite components take
    no part; shorter vectors count as if they ended in zeros. Repeated rows
    are repeated candidates. Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors, queries = vectors.where(usable), queries.where(usable)
    shape = vectors.agg(F.max(F.size("vector")).alias("dims"), F.count("*").alias("rows")).first()
    if not shape["rows"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = max(1, shape["dims"], queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    rotation = spark.sparkContext.broadcast(_rotation(vectors, dims))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        for block, rows in pd.concat(held).groupby("block"):
            matrix = _matrix(rows["vector"], dims)
            lengths = np.linalg.norm(matrix, axis=1)
            order = np.argsort(-lengths, kind="stable")
            yield pd.DataFrame(
                [(block, rows["vec_id"].to_numpy()[order].tobytes(), matrix[order].tobytes(), lengths.max())],
                columns=["block", "ids", "vectors", "length"],
            )

    def unpacked(row: dict) -> dict:
        return {"ids": np.frombuffer(row["ids"], np.int64), "vectors": np.frombuffer(row["vectors"]).reshape(-1, dims)}

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    blocks = max(1, -(-shape["rows"] // BLOCK))
    by_length = vectors.select("vec_id", "vector", length.alias("length")).repartitionByRange(blocks, F.desc("length"), "vec_id")
    schema = "block int, ids binary, vectors binary, length double"
    packed = materialize(by_length.withColumn("block", F.spark_partition_id()).mapInPandas(pack, schema), work_path(spark, "vectors"))
    query_blocks = max(1, -(-queries.count() // BLOCK))
    asked = queries.select("vec_id", "vector").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    asked = materialize(asked.repartition(query_blocks, "block").mapInPandas(pack, schema), work_path(spark, "queries"))

    def search(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.to_dict("records"):
                own = {"ids": row["query_ids"], "vectors": row["query_vectors"]}
                own = unpacked(own)
                least = np.frombuffer(row["least"]) if row["least"] is not None else np.full(len(own["ids"]), -np.inf)
                top = _block_top(own, unpacked(row), least, k, rotation.value)
                yield top.assign(block=row["query_block"])

    asked = asked.withColumnsRenamed({c: f"query_{c}" for c in ("block", "ids", "vectors", "length")})
    result = "query_id long, vec_id long, score long, block int"
    longest = packed.agg(F.min("block")).first()[0]
    first_pairs = asked.join(packed.where(F.col("block") == longest), F.lit(True)).withColumn("least", F.lit(None).cast("binary"))
    first = materialize(first_pairs.mapInPandas(search, result), work_path(spark, "first"))

    def thresholds(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(block["query_ids"].iloc[0], np.int64)
        ranked = found.groupby("query_id")["score"]
        least = ranked.min()[ranked.size() >= k]
        least = least.reindex(ids).fillna(-np.inf).to_numpy(float)
        return pd.DataFrame({"query_block": block["query_block"].iloc[:1], "least": [least.tobytes()], "lowest": [least.min()]})

    # Grouped side by side, so that a block's ids come once and not with every score.
    scored = first.select("block", "query_id", "score").groupBy("block")
    least = asked.select("query_block", "query_ids").groupBy("query_block").cogroup(scored)
    least = least.applyInPandas(thresholds, "query_block int, least binary, lowest double")
    # Two blocks meet only if their longest vectors could reach the lowest threshold, so the rest is never sent anywhere.
    reach = F.col("query_length") * F.col("length")
    may_matter = (F.col("block") != longest) & (reach + _SLACK * (1 + reach) >= F.col("lowest"))
    asked = materialize(asked.join(least, "query_block"), work_path(spark, "asked"))
    best = first
    # Queries are sent to the vectors, a bounded number of blocks at a time, so that no pair of blocks is stored or shuffled.
    for start in range(0, query_blocks, SENT_BLOCKS):
        sent = asked.where(F.col("query_block").between(start, start + SENT_BLOCKS - 1))
        best = best.union(packed.join(F.broadcast(sent), may_matter).mapInPandas(search, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
