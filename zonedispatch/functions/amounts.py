"""Sales amounts stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional minus, digits, optionally a dot and one or two digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def plain_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """The amount of plain decimal text, null for any other text or one too large."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))
