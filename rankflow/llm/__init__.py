"""Operators for building language-model training data on Spark: filters,
classifiers, near-duplicate detection, packing, sharding and token files.

Nothing else in the library imports this subpackage.
"""
