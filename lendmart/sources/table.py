"""The interface that target tables implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SlicedTable(Protocol):
    """A table that is overwritten one slice at a time, such as a day or a month.

    Writes match columns by name, cast them to the declared schema and return the number of rows
    written. The table is left unchanged if the input is empty or fails during evaluation.
    """

    name: str
    schema: StructType
    slice_column: str

    def read(self) -> DataFrame:
        """Read the full table."""

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table."""

    def replace_slice(self, df: DataFrame, value: object) -> int:
        """Overwrite the slice ``value`` with ``df``. The write fails if any row belongs to another slice."""

    def replace_slices(self, df: DataFrame) -> int:
        """Overwrite every slice present in ``df``."""
