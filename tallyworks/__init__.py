"""Spark jobs for epidemic reporting, property records, installment credit and text corpora."""

__version__ = "0.2.0"
