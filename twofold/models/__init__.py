"""Train and inspect classifiers on a DataFrame with ``label`` and ``features`` columns."""
