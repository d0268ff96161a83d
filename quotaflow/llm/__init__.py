"""Preparing text corpora for language-model training, on Spark.

Toxicity scoring, near-duplicate removal, document fingerprints, secret
detection, quality rules, language-model scoring, token counting, source
mixing, sequence packing and chat formatting. Each module holds one operator
(DataFrame in, DataFrame out) and a ready-to-run job over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that it
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
