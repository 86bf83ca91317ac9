"""Company number and fiscal year taken from a filing's file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed filing name: company number, underscore, four-digit year, ".htm", and nothing after it.
FILENAME_PATTERN = r"^(\d+)_(\d{4})\.htm\z"


def is_well_formed(filename: Column) -> Column:
    return F.coalesce(filename.rlike(FILENAME_PATTERN), F.lit(False))


def fiscal_year(filename: Column) -> Column:
    """The four digits after the underscore of a well-formed name, else null."""
    return F.when(is_well_formed(filename), F.regexp_extract(filename, FILENAME_PATTERN, 2))


def company(filename: Column) -> Column:
    """The digits before the underscore of a well-formed name, else null."""
    return F.when(is_well_formed(filename), F.regexp_extract(filename, FILENAME_PATTERN, 1))
