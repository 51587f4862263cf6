"""Comparisons and table folders shared by the tests."""

import tempfile

from zonedispatch import schemas


def _key(row):
    return tuple((v is None, v) for v in row)


def rows_of(df, cols=None):
    """Rows of a DataFrame as sorted tuples, with nulls sorting last."""
    data = df.select(*(cols or df.columns)).collect()
    return sorted((tuple(r) for r in data), key=_key)


def sort_rows(rows):
    return sorted((tuple(r) for r in rows), key=_key)


def folder_of(spark, **tables):
    """A folder with every table, holding the given rows or none."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
