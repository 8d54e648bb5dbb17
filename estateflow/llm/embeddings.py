"""Near-duplicate embeddings: random-hyperplane signs, exact cosine, connected components.

Each of several tables gives a vector a code: on which sides of some random hyperplanes it
lies. Vectors with the same code in a table are compared exactly. The number of planes
grows with the number of vectors, so that codes stay equally selective, and the number of
tables follows from it for the same recall at every size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.llm.components import connected_components
from estateflow.llm.texts import list_array
from estateflow.session import cut_lineage

# Part of the pairs at the threshold itself that share a code; closer pairs do more often.
RECALL = 0.995
# Vectors that share a code on average, were they spread evenly.
PER_CODE = 256
# Vectors per block; one task compares two blocks.
BLOCK_ROWS = 2000


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, seed: int = 7) -> DataFrame:
    """Per vector: how many others it is linked with, and the smallest key it reaches by links.

    Two vectors of equal length are linked if their cosine, in double precision, is at least
    ``cosine``. Vectors that are null, zero, or hold nulls or numbers that aren't finite have
    no links, and neither have rows without a key. Rows that repeat a key count as vectors of
    their own, under one key. Returns the key, ``n_links``, ``component_id`` and ``kept``,
    which is true for the one vector to keep of each component.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    coded = cut_lineage(rows.mapInArrow(_as_bytes, "id long, digest binary, data binary"))
    same = coded.where("digest is not null and id is not null").groupBy("digest")
    distinct = cut_lineage(same.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("data").alias("data")))

    agree = 1 - math.acos(cosine) / math.pi
    planes = max(1, round(math.log2(max(2, distinct.count() / PER_CODE))))
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree**planes))
    signed = cut_lineage(distinct.select("id", "copies", "data").mapInArrow(_signs(planes, tables, seed), "id long, copies long, data binary, codes array<long>"))
    dealt = signed.select("*", F.posexplode("codes").alias("place", "code"))
    # Codes that many vectors share are cut into blocks, and each pair of blocks is a task.
    full = signed.select(F.posexplode("codes").alias("place", "code")).groupBy("place", "code").count().where(F.col("count") > BLOCK_ROWS)
    full = full.select("place", "code", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    dealt = dealt.join(full, ["place", "code"], "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("id"), "blocks"), F.lit(0)))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)
    dealt = dealt.withColumn("other", F.explode(others))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    found = cut_lineage(dealt.groupBy("place", "code", "low", "high").applyInArrow(_compare(cosine), "id long, links long, first long"))

    component = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_copy = distinct.join(links, "id", "left").join(component, F.col("id") == F.col("node"), "left").where("copies > 1 or links is not null")
    of_copy = of_copy.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = coded.select("id", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(of_copy, "digest", "left")
    smallest = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), smallest.alias("component_id"), F.col("id").eqNullSafe(smallest).alias("kept"))


def _as_bytes(batches):
    for batch in batches:
        digest, data = [], []
        for x in batch.column("vector"):
            v = x.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0 if x.is_valid else np.zeros(0)
            usable = len(v) and np.isfinite(v).all() and v.any()
            if usable:
                v = v / np.abs(v).max()  # keeps squares of very large and small numbers finite
            digest.append(xxhash.xxh3_128_digest(v.tobytes()) if usable else None)
            data.append(v.tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digest, pa.binary()), pa.array(data, pa.binary())], ["id", "digest", "data"])


def _signs(planes: int, tables: int, seed: int):
    def run(batches):
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            data = batch.column("data").to_pylist()
            length = np.array([len(x) // 8 for x in data])
            codes = np.zeros((len(data), tables), np.int64)
            for n in np.unique(length).tolist():
                if n not in normals:
                    normals[n] = np.random.default_rng([seed, n]).standard_normal((n, tables * planes))
                rows = np.flatnonzero(length == n)
                side = np.frombuffer(b"".join(data[i] for i in rows), np.float64).reshape(-1, n) @ normals[n] > 0
                # Vectors of different lengths never share a code.
                codes[rows] = side.reshape(-1, tables, planes) @ (1 << np.arange(planes)) + (n << 40)
            at = np.arange(len(data) + 1) * tables
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(pa.array(codes.reshape(-1)), at)], [*batch.schema.names, "codes"])

    return run


def _compare(cosine: float):
    def run(group: pa.Table) -> pa.Table:
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        place = group.column("place")[0].as_py()
        v = np.frombuffer(b"".join(group.column("data").to_pylist()), np.float64).reshape(len(ids), -1)
        v = v / np.linalg.norm(v, axis=1, keepdims=True)
        codes = np.array(group.column("codes").to_pylist())[:, :place]
        split = group.column("low")[0].as_py() != group.column("high")[0].as_py()
        order = np.argsort(ids)
        ids, copies, block, v, codes = (x[order] for x in (ids, copies, block, v, codes))
        links, pairs = np.zeros(len(ids), np.int64), []
        for start in range(0, len(ids), 512):
            near = v[start : start + 512] @ v.T >= cosine
            i, j = np.nonzero(near)
            i += start
            keep = (i < j) & ((block[i] != block[j]) | (not split))
            i, j = i[keep], j[keep]
            pairs.append((i, j))
            # A pair counts in the first table that puts it together, so only once in all.
            new = np.ones(len(i), bool)
            for t in range(place):
                new &= codes[i, t] != codes[j, t]
            np.add.at(links, i[new], copies[j[new]])
            np.add.at(links, j[new], copies[i[new]])
        i, j = (np.concatenate(x) for x in zip(*pairs))
        first = np.arange(len(ids))
        while True:  # the smallest vector that each one reaches here
            least, before = np.minimum(first[i], first[j]), first.copy()
            np.minimum.at(first, i, least)
            np.minimum.at(first, j, least)
            first = first[first]
            if (first == before).all():
                break
        linked = (links > 0) | (first != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "links": links[linked], "first": ids[first[linked]]})

    return run
