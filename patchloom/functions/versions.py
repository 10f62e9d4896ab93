"""Column expressions for dotted version strings, such as build and revision numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, split, when


def version_sort_key(version: Column, max_parts: int) -> Column:
    """Build a sort key for a version of up to ``max_parts`` parts of one to nine digits, or null for other input.

    Parts are compared numerically and missing parts default to 0, so 1.10 sorts after 1.9 and 2 equals 2.0.
    """
    is_valid = version.rlike(rf"\A[0-9]{{1,9}}(\.[0-9]{{1,9}}){{0,{max_parts - 1}}}\z")
    padded_parts = split(concat(version, lit(".0" * (max_parts - 1))), r"\.")
    return when(is_valid, F.slice(padded_parts, 1, max_parts).try_cast("array<int>"))
