"""DataFrame operators: relational steps, missing values, outliers, features, splits,
scaling, encoding, clustering, baselines and statistics."""
