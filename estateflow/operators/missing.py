"""Missing-value profiles, pruning of sparse columns and rows, fills and imputation.

NaN in a floating-point column counts as missing everywhere, as does null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.functions.columns import FLOAT_TYPES, missing_flags, nan_to_null


def column_null_profile(df: DataFrame, group_col: Column | None = None, group_name: str = "county") -> DataFrame:
    """One row per column: number_missing_rows and percent_rows_missing (a 0-1 fraction).

    All columns are counted in one aggregation pass and then unpivoted; with
    ``group_col`` the same is done per group.
    """
    flags = missing_flags(df)
    names = list(flags)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(flag).alias(f"__m{i}") for i, flag in enumerate(flags.values())
    ]
    if group_col is None:
        wide = df.agg(*aggs)
        keys = []
    else:
        wide = df.groupBy(group_col.alias(group_name)).agg(*aggs)
        keys = [group_name]
    pairs = F.inline(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"__m{i}").alias("number_missing_rows")) for i, n in enumerate(names)])
    )
    long = wide.select(*keys, F.col("__rows").alias("rows"), pairs)
    return long.select(
        *keys,
        "column_name",
        *(["rows"] if keys else []),
        F.col("number_missing_rows").cast("long"),
        F.try_divide("number_missing_rows", "rows").cast("double").alias("percent_rows_missing"),
    )


def missing_count(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Per-row number of missing fields among ``columns`` (all by default)."""
    flags = list(missing_flags(df, columns).values())
    total = F.lit(0)
    for flag in flags:
        total = total + flag.cast("int")
    return total


def row_null_histogram(df: DataFrame) -> DataFrame:
    """Rows counted by how many fields they lack, in ascending order."""
    width = len(df.columns)
    counts = df.select(missing_count(df).alias("num_cols_missing")).groupBy("num_cols_missing").count()
    return counts.select(
        F.col("num_cols_missing").cast("int"),
        (F.col("num_cols_missing") / F.lit(width) * 100).cast("double").alias("pct_cols_missing"),
        F.col("count").cast("long").alias("num_rows"),
    ).orderBy("num_cols_missing")


def fill_defaults(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace null (and NaN in a double column) with a default; other values stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    repl = {}
    for c, value in fills.items():
        if c not in types:
            continue
        base = nan_to_null(F.col(c)) if isinstance(types[c], FLOAT_TYPES) else F.col(c)
        repl[c] = F.coalesce(base, F.lit(value).cast(types[c]))
    return df.withColumns(repl)


def round_half_even(x: float) -> int:
    """Python's round: halves go to the even neighbour (24.5 gives 24)."""
    return int(round(x))


@dataclass
class SparsityPruner:
    """Fitted pruning: the kept columns and the row threshold over them."""

    kept_columns: list[str]
    row_threshold: int
    column_threshold: int
    rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        kept = df.select(*[F.col(f"`{c}`") for c in self.kept_columns])
        present = F.lit(len(self.kept_columns)) - missing_count(kept)
        return kept.where(present >= self.row_threshold)


def fit_sparsity_pruner(df: DataFrame, p_col: float = 0.55, p_row: float = 0.7, always_keep: tuple[str, ...] = ()) -> SparsityPruner:
    """Keep columns with at least round(p_col x rows) values, then rows with at least
    round(p_row x kept columns) values. One aggregation pass finds every column's count."""
    flags = missing_flags(df)
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~flag).alias(f"__p{i}") for i, flag in enumerate(flags.values())],
    ).first()
    rows = int(row["__rows"])
    col_threshold = round_half_even(p_col * rows)
    kept = [c for i, c in enumerate(flags) if row[f"__p{i}"] >= col_threshold or c in always_keep]
    return SparsityPruner(kept, round_half_even(p_row * len(kept)), col_threshold, rows)


@dataclass
class TrainImputer:
    """Fills learnt on training rows: modes for codes and exact medians for amounts."""

    fills: dict[str, object]

    def transform(self, df: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        repl = {}
        for c, value in self.fills.items():
            if value is None or c not in types:
                continue
            base = nan_to_null(F.col(c)) if isinstance(types[c], FLOAT_TYPES) else F.col(c)
            repl[c] = F.coalesce(base, F.lit(value).cast(types[c]))
        return df.withColumns(repl)


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value per column, the lowest value on a tie.

    Columns of one type are stacked as (column, value) rows and counted with a single
    distributed ``groupBy``; the winner per column is the first by falling count
    and rising value, which aggregates partially map-side, so a hot value or a column's distinct
    values never meet in one task. A column with no value gets None.
    """
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    out: dict[str, object] = {c: None for c in columns}
    for same in by_type.values():
        values = [
            F.struct(
                F.lit(c).alias("column_name"),
                (nan_to_null(F.col(c)) if isinstance(df.schema[c].dataType, FLOAT_TYPES) else F.col(c)).alias("v"),
            )
            for c in same
        ]
        counts = (
            df.select(F.inline(F.array(*values)))
            .where(F.col("v").isNotNull())
            .groupBy("column_name", "v")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        best = counts.groupBy("column_name").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode"))
        for r in best.collect():
            out[r["column_name"]] = r["mode"]
    return out


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns in one set of passes (columns stacked as groups)."""
    from estateflow.operators.quantiles import grouped_quantiles

    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
    )
    got = {r["column_name"]: r["median"] for r in grouped_quantiles(stacked, "v", ["column_name"], [0.5], ["median"]).collect()}
    return {c: got.get(c) for c in columns}


def fit_train_imputer(train: DataFrame, mode_columns: list[str], median_columns: list[str]) -> TrainImputer:
    fills: dict[str, object] = dict(column_modes(train, mode_columns)) if mode_columns else {}
    if median_columns:
        fills.update(column_medians(train, median_columns))
    return TrainImputer(fills)
