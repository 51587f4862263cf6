"""Encoding the tables as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placement times keep all six fraction digits, so a record decodes to the same instant.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def encode(df: DataFrame, key: str) -> DataFrame:
    """key and the text of one JSON object per row; null fields are left out."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(key, record.alias("json"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Writes the JSON text of each record as one line."""
    records.select("json").write.mode("errorifexists").text(path)
