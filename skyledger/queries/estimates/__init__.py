"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from skyledger.scratch import new_scratch_path
from skyledger.sources.warehouse import Warehouse
