"""Batch jobs that chain operators and persist their stores, models and logs in a ``Workspace``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Lazy loader for invoice lines with a date column. Jobs call it only when there is no stored result to reuse.
LoadLines = Callable[[], DataFrame]
