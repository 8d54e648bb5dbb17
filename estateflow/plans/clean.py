"""Clean: filter, prune, fill, remove outliers and derive features on the wide table.

The result is the study table that every analysis and the model preparation start from.
Each fitted step (sparsity thresholds, outlier fences, year bands) keeps its statistics
so the run can be audited and reproduced.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.functions.columns import nan_to_null
from estateflow.operators.features import YearBins, add_abs_error, add_age, add_county, add_ratios, fit_year_bins
from estateflow.operators.missing import SparsityPruner, fill_defaults, fit_sparsity_pruner
from estateflow.operators.outliers import SequentialFences, fit_sequential_fences
from estateflow.plans.acquire import acquire_wide_table
from estateflow.session import job_dir
from estateflow.sources.saved_copy import latest_complete, materialise, read_state, save_state

# Land-use codes of single-family style residences kept for the study.
LAND_USE_CODES = (260, 261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
# Plausible-house limits: fewer than 8 bedrooms and 7 bathrooms, built 1920 or later,
# more than 800 square feet of living area.
MAX_BEDROOMS = 8
MAX_BATHROOMS = 7
MIN_YEAR_BUILT = 1920
MIN_LIVING_AREA = 800
# Default fills applied before pruning: one unit, and no recorded heating.
DEFAULT_FILLS = {"unitcnt": 1.0, "heatingorsystemdesc": "None"}
# Minimum share of non-missing values for a column, then for a row, to be kept.
COLUMN_SHARE = 0.55
ROW_SHARE = 0.7
# Identifier, duplicate and administrative columns removed after pruning.
DROP_COLUMNS = (
    "propertylandusetypeid",
    "calculatedbathnbr",
    "heatingorsystemtypeid",
    "parcelid",
    "propertyzoningdesc",
    "id",
    "rawcensustractandblock",
    "fips",
    "fullbathcnt",
    "buildingqualitytypeid",
    "roomcnt",
    "assessmentyear",
    "finishedsquarefeet12",
    "propertycountylandusecode",
)
# Outlier fences: k times the interquartile range, columns judged in this order.
OUTLIER_K = 3.0
OUTLIER_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "logerror",
)
# Column order of the cleaned table; columns outside this list follow in input order.
CLEANED_ORDER = (
    "prediction_id", "latitude", "longitude", "bedroomcnt", "bathroomcnt", "yearbuilt",
    "calculatedfinishedsquarefeet", "unitcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt",
    "taxamount", "regionidzip", "regionidcity", "censustractandblock", "structuretaxvaluedollarcnt",
    "lotsizesquarefeet", "regionidcounty", "logerror", "transactiondate", "loaded_at",
    "heatingorsystemdesc", "propertylandusedesc", "county", "age", "taxrate", "dollars_per_sqft",
    "age_bin", "abs_logerror",
)


def filter_land_use(df: DataFrame, codes=LAND_USE_CODES) -> DataFrame:
    return df.where(F.col("propertylandusetypeid").isin(list(codes)))


def filter_ranges(df: DataFrame) -> DataFrame:
    """Keep plausible houses; a null or NaN in any judged column drops the row."""
    return df.where(
        (nan_to_null("bedroomcnt") < MAX_BEDROOMS)
        & (nan_to_null("bathroomcnt") < MAX_BATHROOMS)
        & (nan_to_null("yearbuilt") >= MIN_YEAR_BUILT)
        & (nan_to_null("calculatedfinishedsquarefeet") > MIN_LIVING_AREA)
    )


def drop_present(df: DataFrame, columns=DROP_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def order_columns(df: DataFrame, preferred=CLEANED_ORDER) -> DataFrame:
    first = [c for c in preferred if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


@dataclass
class CleanRun:
    """A cleaning run: the lazy cleaned table and what was fitted on the way."""

    table: DataFrame
    pruner: SparsityPruner
    fences: SequentialFences
    bins: YearBins
    stage_rows: dict[str, int]
    stage_columns: dict[str, int]

    def state_json(self) -> str:
        """What the run fitted and counted, for audit and reuse."""
        return json.dumps(
            {
                "stage_rows": self.stage_rows,
                "stage_columns": self.stage_columns,
                "kept_columns": self.pruner.kept_columns,
                "column_threshold": self.pruner.column_threshold,
                "row_threshold": self.pruner.row_threshold,
                "fences": [asdict(s) for s in self.fences.steps],
                "year_bins": {"lo": self.bins.lo, "hi": self.bins.hi},
            }
        )


def clean(wide: DataFrame) -> CleanRun:
    """Apply the cleaning steps in order to the wide table.

    The steps before the outlier fences only choose columns and drop rows, so no copy of
    their result is stored: ``wide`` is read again, and must give the same rows each time.
    Stage row counts come from passes the steps need anyway: one aggregation counts the
    two filters, and the outlier fences report the rows entering and leaving them.
    """
    rows: dict[str, int] = {}
    cols: dict[str, int] = {}
    ranged = filter_ranges(filter_land_use(wide))
    counts = filter_land_use(wide).agg(
        F.count(F.lit(1)).alias("land_use"),
        F.count_if(
            (nan_to_null("bedroomcnt") < MAX_BEDROOMS)
            & (nan_to_null("bathroomcnt") < MAX_BATHROOMS)
            & (nan_to_null("yearbuilt") >= MIN_YEAR_BUILT)
            & (nan_to_null("calculatedfinishedsquarefeet") > MIN_LIVING_AREA)
        ).alias("ranges"),
    ).first()
    rows["land_use"], rows["ranges"] = int(counts["land_use"]), int(counts["ranges"])
    cols["land_use"] = cols["ranges"] = len(wide.columns)

    filled = fill_defaults(ranged, DEFAULT_FILLS)
    pruner = fit_sparsity_pruner(filled, COLUMN_SHARE, ROW_SHARE, always_keep=("prediction_id",))
    pruned = pruner.transform(filled)
    cols["sparse"] = len(pruned.columns)

    shaped = drop_present(add_county(pruned))
    fences = fit_sequential_fences(shaped, [c for c in OUTLIER_COLUMNS if c in shaped.columns], OUTLIER_K)
    kept = fences.transform(shaped)
    rows["sparse"] = fences.steps[0].rows_in if fences.steps else pruned.count()
    rows["outliers"] = fences.steps[-1].rows_kept if fences.steps else rows["sparse"]

    derived = add_ratios(add_age(kept))
    bins = fit_year_bins(derived)
    out = order_columns(add_abs_error(bins.transform(derived)))
    cols["outliers"] = len(kept.columns)
    return CleanRun(out, pruner, fences, bins, rows, cols)


def cleaned_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the cleaned copies made from the newest wide table are kept."""
    acquire_wide_table(spark, tables_dir)
    source = latest_complete(spark, job_dir(spark, "wide_table", tables_dir))
    return f"{job_dir(spark, 'cleaned_table_copy', tables_dir)}/{source.rsplit('/', 1)[-1]}"


def cleaned_version(spark: SparkSession, tables_dir: str) -> str:
    """Name of the newest cleaned copy (built if missing); copies derived from it are kept under it."""
    cleaned_table(spark, tables_dir)
    return "/".join(latest_complete(spark, cleaned_root(spark, tables_dir)).rsplit("/", 2)[-2:])


def cleaned_table(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The cleaned study table, served from its saved copy (built on first use or refresh).

    A new version of the wide table makes a new copy. A build also saves the run's fitted state (stage counts, pruning thresholds, fences,
    year bands) beside the copy, keyed by the copy's version.
    """
    root = cleaned_root(spark, tables_dir)
    runs: list[CleanRun] = []

    def build() -> DataFrame:
        runs.append(clean(acquire_wide_table(spark, tables_dir)))
        return runs[-1].table

    table = materialise(spark, root, build, refresh=refresh)
    if runs:
        save_state(spark, root, latest_complete(spark, root), runs[-1].state_json())
    return table


def cleaning_run_state(spark: SparkSession, tables_dir: str) -> dict:
    """The fitted state saved with the newest cleaned copy; the copy is rebuilt when its
    state is missing (a copy from a stopped run, or from before states were saved)."""
    root = cleaned_root(spark, tables_dir)
    version = latest_complete(spark, root)
    text = None if version is None else read_state(spark, root, version)
    if text is None:
        cleaned_table(spark, tables_dir, refresh=True)
        text = read_state(spark, root, latest_complete(spark, root))
    return json.loads(text)
