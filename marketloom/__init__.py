"""Marketloom: a marketplace warehouse and its analytics, written as Spark jobs."""

import sys

from pyspark import cloudpickle

from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse"]

# Pickle this package by value so executors do not need it installed. They still need numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
