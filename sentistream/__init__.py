"""Learning from labelled short texts with Spark.

The package turns raw JSON line captures into cleaned, stemmed and hashed
feature vectors, trains naive Bayes, linear classifiers and two-means
clustering incrementally, batch by batch, and reports per-batch and
cumulative metrics.  Every step is a DataFrame transformation, so the same
code runs over a table of captured lines or inside a Structured Streaming
``foreachBatch`` callback.
"""

import sys

try:
    from pyspark import cloudpickle

    # Ship the grouped-map functions with their code, so executors need not
    # have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass

CLASSES = (0, 4)
"""Sentiment labels: 0 negative, 4 positive."""

N_FEATURES = 1 << 20
"""Width of the hashed feature space."""

__all__ = ["CLASSES", "N_FEATURES"]
