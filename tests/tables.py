"""Build small landed-table folders for tests from lists of row dicts."""

from __future__ import annotations

import uuid

from tryline.schemas import TABLE_SCHEMAS


def write_tables(spark, root: str, **tables) -> str:
    """Write every landed table under a fresh folder in ``root``; tables not
    given are written empty. Returns the folder."""
    folder = f"{root}/tables-{uuid.uuid4().hex[:8]}"
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def frame(spark, schema, rows: list[dict]):
    """Rows of one landed table; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
