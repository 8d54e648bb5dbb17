"""Kinds of homes whose valuation error is largest, by combinations of traits."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.operators.quantiles import exact_quantiles
from estateflow.plans.clean import cleaned_table
from estateflow.session import cut_lineage

TRAITS = {
    "county": "string", "regionidcity": "long", "regionidzip": "long", "propertylandusedesc": "string",
    "heatingorsystemdesc": "string", "bedroomcnt": "double", "age_bin": "int", "value_quarter": "int",
}
MOST_TRAITS = 3
LEAST_SHARE = 0.01


def common_cells(cells: DataFrame, traits: list[str], least_rows: float) -> DataFrame:
    """The cells with null for every trait value that has fewer than ``least_rows`` rows, added up.

    No segment of that size uses such a value, so the segments are those of ``cells``.
    """
    sizes = cells.groupingSets([[F.col(t)] for t in traits], *traits).agg(F.sum("rows").alias("rows"))
    common = sizes.where(F.col("rows") >= F.lit(least_rows)).collect()
    kept = [F.when(F.col(t).isin([r[t] for r in common if r[t] is not None]), F.col(t)).alias(t) for t in traits]
    return cells.groupBy(*kept).agg(*[F.sum(c).alias(c) for c in ("rows", "n", "s", "q")])


def standout_segments(rows: DataFrame, traits: list[str], value: str, most_traits: int = MOST_TRAITS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Segments, given by up to ``most_traits`` traits, whose mean ``value`` is above that of every broader one.

    A segment has at least ``least_share`` of all rows, and fewer rows than each broader
    one. Rows are first counted per combination of all traits, and only these counts, without
    the rare values, are added up for each choice of traits. Returns the traits (null if not used), ``rows``,
    ``mean`` and ``t_stat``, Welch's t of the segment against all other rows.
    """
    x = nan_to_null(value)
    centre = rows.agg(F.avg(x)).first()[0] or 0.0
    d = x - F.lit(centre)
    cells = cut_lineage(rows.groupBy(*traits).agg(F.count("*").alias("rows"), F.count(x).alias("n"), F.sum(d).alias("s"), F.sum(d * d).alias("q")))
    whole = cells.agg(*[F.sum(c).alias(f"all_{c}") for c in ("rows", "n", "s", "q")]).first()
    least_rows = least_share * (whole["all_rows"] or 0)

    choices = [c for k in range(most_traits + 1) for c in combinations(range(len(traits)), k)]
    found = common_cells(cells, traits, least_rows).groupingSets([[F.col(traits[i]) for i in c] for c in choices], *traits).agg(
        *[F.sum(c).alias(c) for c in ("rows", "n", "s", "q")], F.array(*[F.grouping(t) == 0 for t in traits]).alias("used")
    )
    for i, t in enumerate(traits):
        found = found.where(~F.col("used")[i] | F.col(t).isNotNull())
    # At most 1 / least_share segments are left for each choice of traits.
    found = found.where(F.col("rows") >= F.lit(least_rows))
    found = found.withColumn("mean", F.lit(centre) + F.try_divide("s", "n"))
    # A segment's name holds the values of the traits that it uses, so those of broader ones follow from it.
    named = cut_lineage(found.withColumn("name", F.array(*[F.coalesce(F.col(t).cast("string"), F.lit("")) for t in traits])))

    def key(used, name):
        return F.to_json(F.struct(used.alias("used"), name.alias("name")))

    masks = F.array(*[F.array(*[F.lit(i in c) for i in range(len(traits))]) for c in choices])
    inside = F.filter(masks, lambda m: (m != F.col("used")) & F.forall(F.zip_with(m, "used", lambda a, b: ~a | b), lambda ok: ok))
    pairs = named.select(key(F.col("used"), F.col("name")).alias("segment"), "name", F.explode(inside).alias("mask"))
    pairs = pairs.select("segment", key(F.col("mask"), F.zip_with("mask", "name", lambda m, v: F.when(m, v).otherwise(""))).alias("broader"))
    known = named.select(key(F.col("used"), F.col("name")).alias("broader"), "rows", "mean")
    limits = pairs.join(known, "broader").groupBy("segment").agg(F.min("rows").alias("fewest"), F.max("mean").alias("highest"))

    n, s, q = F.col("n"), F.col("s"), F.col("q")
    others = [F.lit(whole[f"all_{c}"]) - F.col(c) for c in ("n", "s", "q")]

    def spread(n, s, q):
        return F.try_divide(F.greatest(q - s * F.try_divide(s, n), F.lit(0.0)), (n - 1) * n)

    t_stat = F.try_divide(F.try_divide(s, n) - F.try_divide(others[1], others[0]), F.sqrt(spread(n, s, q) + spread(*others)))
    out = named.withColumn("segment", key(F.col("used"), F.col("name"))).join(limits, "segment")
    return out.where("rows < fewest and mean > highest").select(*traits, "rows", "mean", t_stat.alias("t_stat"))


def segment_traits(cleaned: DataFrame) -> DataFrame:
    """The traits of each cleaned sale, with the quarter of its tax value, and the size of its error."""
    value = nan_to_null("taxvaluedollarcnt")
    limits = exact_quantiles(cleaned, "taxvaluedollarcnt", [0.25, 0.5, 0.75])["q"]
    quarter = F.lit(1)
    for q in limits:
        quarter = quarter + (value > F.lit(q)).cast("int")
    # Cleaning drops columns that are mostly empty.
    known = cleaned.withColumn("value_quarter", quarter)
    traits = [(F.col(t) if t in known.columns else F.lit(None)).cast(kind).alias(t) for t, kind in TRAITS.items()]
    return known.select(*traits, "abs_logerror")


def worst_valued_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of homes, by up to three traits, with a larger error than every broader kind."""
    found = standout_segments(segment_traits(cleaned_table(spark, tables_dir)), list(TRAITS), "abs_logerror")
    return found.withColumnRenamed("mean", "mean_abs_logerror")
