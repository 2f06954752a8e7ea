"""Tables written once to the shared work folder, so later steps start from files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from popflow.sources.sinks import work_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation
    of everything before.  The files stay until the work folder is cleared.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/popflow/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
