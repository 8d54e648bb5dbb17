"""estateflow: Spark-native preparation of property valuation-error tables.

The library turns raw parcel, valuation-error and code-lookup tables into a clean,
model-ready study table and the summaries behind it: joins and decoding, missing-value
profiles and pruning, sequential interquartile outlier removal, derived features,
exact-size seeded splits, train-fitted imputation and scaling, k-means clustering,
one-hot encoding, baselines, statistical tests and streaming upkeep of the wide table.

Every step is a DataFrame transformation or a small fitted model whose ``fit`` only
collects statistics, so plans stay lazy and Catalyst keeps predicate pushdown, column
pruning and whole-stage code generation.
"""

__version__ = "0.1.0"
