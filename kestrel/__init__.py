"""kestrel: tabular classification on Spark.

Derive labels, encode and scale features, make exact repeatable splits and folds, reduce
dimensions, train and cross-validate classifiers, combine them by voting, bagging,
stacking and boosting, and score them with confusion-matrix metrics, all as DataFrame
jobs that partition and shuffle on the cluster.
"""

__version__ = "0.1.0"
