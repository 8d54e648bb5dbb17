"""Seeded train / validate / test splits with exact sizes.

Rows are ordered by a seeded 64-bit hash of their content, so the assignment does not
depend on partitioning or input order. The split boundaries are the ranks
``ceil(0.2 n)`` and ``ceil(0.2 n) + ceil(0.3 (n - test))`` in that order; they are found
with the distributed order-statistic passes, never with a global sort or a window over
all rows. Rows sharing a hash (repeated identical rows) are ordered by a row id fixed
when the input is materialised; which copy goes where cannot change the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow.operators.quantiles import join_null_safe, order_statistics
from estateflow.session import checked_broadcast, cut_lineage

SPLITS = ("train", "validate", "test")


def split_sizes(n: int, test_size: float = 0.2, validate_size: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) sizes: test = ceil(0.2 n), validate = ceil(0.3 (n - test))."""
    test = math.ceil(test_size * n) if n else 0
    validate = math.ceil(validate_size * (n - test)) if n - test else 0
    return n - test - validate, validate, test


def _row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])


def _prepare(df: DataFrame, seed: int) -> DataFrame:
    return cut_lineage(df.withColumn("__h", _row_hash(df, seed)).withColumn("__u", F.monotonically_increasing_id()))


def _boundaries(hashes: DataFrame, ranks: list[int]) -> list[dict | None]:
    """For each rank r, the hash of the r-th row in hash order and how many of its rows belong
    before the boundary (``need`` of ``n_equal``); None when r is 0."""
    found = order_statistics(hashes, "__h", [(i, r - 1) for i, r in enumerate(ranks) if r > 0]) if max(ranks) > 0 else []
    by_rank = {s["t"]: s | {"need": ranks[s["t"]] - s["n_less"]} for s in found}
    return [by_rank.get(i) for i in range(len(ranks))]


def _with_row_id(base: DataFrame, b: dict | None):
    """(hash, row id) of a boundary; no row id if all rows of its hash lie before it."""
    if b is None or b["need"] >= b["n_equal"]:
        return b and (b["value"], None)
    u = order_statistics(base.where(F.col("__h") == b["value"]).select("__u"), "__u", [(0, b["need"] - 1)])[0]
    return b["value"], u["value"]


def _at_or_before(b, h: Column, u: Column) -> Column:
    if b is None:
        return F.lit(False)
    t, uid = b
    tie = (h == F.lit(t)) if uid is None else ((h == F.lit(t)) & (u <= F.lit(uid)))
    return (h < F.lit(t)) | tie


def three_way_split(
    df: DataFrame,
    seed: int = 123,
    test_size: float = 0.2,
    validate_size: float = 0.3,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split``: exactly ceil(0.2 n) 'test' rows, ceil(0.3 (n - test)) 'validate', rest 'train'.

    Only the hashes are stored to find the boundaries; ``df`` is read again for the result, so
    it must give the same rows each time. If a boundary parts repeated rows, these need row
    ids, and the whole table is stored with them.
    """
    hashes = cut_lineage(df.select(_row_hash(df, seed).alias("__h")))
    _, n_val, n_test = split_sizes(hashes.count(), test_size, validate_size)
    found = _boundaries(hashes, [n_test, n_test + n_val])
    if any(b and b["need"] < b["n_equal"] for b in found):
        base = _prepare(df, seed)
    else:
        base = df.withColumns({"__h": _row_hash(df, seed), "__u": F.lit(0)})
    b1, b2 = (_with_row_id(base, b) for b in found)
    h, u = F.col("__h"), F.col("__u")
    label = F.when(_at_or_before(b1, h, u), "test").when(_at_or_before(b2, h, u), "validate").otherwise("train")
    return base.withColumn(split_col, label).drop("__h", "__u")


def largest_remainder(total: int, weights: dict, order) -> dict:
    """Integer quotas proportional to ``weights`` that sum to ``total``.

    Each gets the floor of its share; the rest go to the largest fractional parts, ties
    broken by ``order`` (the strata in sorted order).
    """
    wsum = sum(weights.values())
    if wsum == 0 or total == 0:
        return {k: 0 for k in weights}
    shares = {k: total * w / wsum for k, w in weights.items()}
    quota = {k: math.floor(s) for k, s in shares.items()}
    rank = {k: i for i, k in enumerate(order)}
    left = total - sum(quota.values())
    for k in sorted(weights, key=lambda k: (-(shares[k] - quota[k]), rank[k]))[:left]:
        quota[k] += 1
    return quota


def stratified_three_way_split(
    df: DataFrame,
    stratum: str,
    seed: int = 123,
    test_size: float = 0.2,
    validate_size: float = 0.3,
    split_col: str = "split",
) -> DataFrame:
    """Three-way split with each stratum's share kept in every split.

    Totals match :func:`three_way_split`; per stratum, test and validate counts are the
    largest-remainder quotas of the totals. Strata counts are the only values collected.
    """
    base = _prepare(df, seed)
    counts = {r[stratum]: int(r["count"]) for r in base.groupBy(stratum).count().collect()}
    n = sum(counts.values())
    _, n_val, n_test = split_sizes(n, test_size, validate_size)
    order = sorted(counts, key=lambda k: (k is not None, k))
    tq = largest_remainder(n_test, counts, order)
    vq = largest_remainder(n_val, {k: counts[k] - tq[k] for k in counts}, order)
    spark = df.sparkSession
    stype = base.schema[stratum].dataType.simpleString()
    targets = [(k, 0, tq[k] - 1) for k in counts if tq[k] > 0] + [
        (k, 1, tq[k] + vq[k] - 1) for k in counts if tq[k] + vq[k] > 0
    ]
    bounds_schema = f"`{stratum}` {stype}, cut int, h bigint, u bigint"
    if not targets:
        bounds = spark.createDataFrame([], bounds_schema)
    else:
        tdf = spark.createDataFrame(targets, f"`{stratum}` {stype}, t int, k bigint")
        stats = order_statistics(base.select(stratum, "__h"), "__h", tdf, [stratum])
        stats = cut_lineage(
            stats.withColumn("need", F.col("k") + 1 - F.col("n_less")).withColumnRenamed("t", "cut")
        )
        tied = stats.where(F.col("need") < F.col("n_equal"))
        tie_rows = join_null_safe(
            base.select(stratum, "__h", "__u"),
            tied.select(stratum, F.col("value").alias("__h"), "cut"),
            [stratum, "__h"],
        )
        tie_targets = tied.select(stratum, "cut", F.lit(0).alias("t"), (F.col("need") - 1).alias("k"))
        tie_u = order_statistics(tie_rows.select(stratum, "cut", "__u"), "__u", tie_targets, [stratum, "cut"])
        bounds = join_null_safe(
            stats.select(stratum, "cut", F.col("value").alias("h")),
            tie_u.select(stratum, "cut", F.col("value").alias("u")),
            [stratum, "cut"],
            "left",
        )
    b = bounds.groupBy(stratum).agg(
        F.max(F.when(F.col("cut") == 0, F.struct("h", "u"))).alias("b1"),
        F.max(F.when(F.col("cut") == 1, F.struct("h", "u"))).alias("b2"),
    )
    b, _ = checked_broadcast(b)
    j = join_null_safe(base, b, [stratum], "left")
    h, u = F.col("__h"), F.col("__u")

    def before(bc: str) -> Column:
        bh, bu = F.col(f"{bc}.h"), F.col(f"{bc}.u")
        tie = (h == bh) & (bu.isNull() | (u <= bu))
        return F.col(bc).isNotNull() & ((h < bh) | tie)

    label = F.when(before("b1"), "test").when(before("b2"), "validate").otherwise("train")
    return j.withColumn(split_col, label).drop("__h", "__u", "b1", "b2")
