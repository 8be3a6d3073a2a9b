"""Corpus preparation for LLM training: archive, extract, filter, deduplicate, redact, pack and shard."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
