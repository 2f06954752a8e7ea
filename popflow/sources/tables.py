"""Readers for the input register and the estimates.

Inputs live under one *location*: a folder or a bucket prefix, in which each
table is ``<location>/<name>.parquet``, one file or a folder of part files; or a
database of the session's catalog, which has them as tables.  Every reader applies the declared schema of :mod:`popflow.schemas`
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.schemas import ESTIMATES, INPUT_SCHEMAS


OLD_ID = "globalid"


def table_path(location: str, name: str) -> str:
    """Path of input table ``name`` under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def is_database(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` names a database rather than a folder."""
    return "/" not in location and spark.catalog.databaseExists(location)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one register table under its declared schema."""
    if is_database(spark, location):
        return spark.table(f"`{location}`.{name}").to(INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(location, name))


def _checked_cast(c: Column, to: T.DataType, what: str) -> Column:
    """Cast that fails the job on a value that cannot be read, whatever the ANSI setting."""
    cast = c.try_cast(to)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c.cast("string")))).otherwise(cast)


def conform_estimates(raw: DataFrame) -> DataFrame:
    """Bring delivered estimate rows to the declared estimates schema.

    The settlement id may be under ``global_id`` or, in older files,
    ``globalid``; where both columns exist each row has one of them.  Every row
    is kept (repeats and nulls included) and no text is trimmed or re-cased.
    Numbers stored as text are converted; a value that cannot be read as a
    number fails the job rather than becoming null, as does an absent column.
    """
    cols = set(raw.columns)
    if OLD_ID in cols:
        old = F.col(OLD_ID)
        raw = raw.withColumn("global_id", F.coalesce("global_id", old) if "global_id" in cols else old)
    absent = [f.name for f in ESTIMATES.fields if f.name not in raw.columns]
    if absent:
        raise ValueError(f"estimates lack the column {', '.join(absent)}")
    out = []
    for field in ESTIMATES.fields:
        c = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            out.append(c.alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.IntegerType)):
            out.append(_checked_cast(c, field.dataType, field.name).alias(field.name))
        else:
            out.append(c.cast(field.dataType).alias(field.name))
    return raw.select(out)


# What a column reads as in a file that lacks it, by type: a value that no estimate has.
ABSENT = {"string": "'(column absent)'", "double": "-1.7976931348623157E308D", "int": "-2147483648", "timestamp": "TIMESTAMP '1000-01-01 00:00:00 UTC'"}


def estimates_file_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with both spellings of the settlement id, and marks for columns that single files lack.

    Spark fills an absent column with its default instead of nulls, which
    :func:`checked_estimates` tells from what was delivered.
    """
    ids = [T.StructField(c, T.StringType()) for c in ("global_id", OLD_ID) if c not in schema.fieldNames()]
    marks = {f.name: ABSENT.get(f.dataType.simpleString()) for f in [*schema.fields, *ids]}
    return T.StructType([T.StructField(f.name, f.dataType, True, {k: marks[f.name] for k in ("EXISTS_DEFAULT", "CURRENT_DEFAULT") if marks[f.name]}) for f in [*schema.fields, *ids]])


def checked_estimates(files: DataFrame) -> DataFrame:
    """Estimate files read under :func:`estimates_file_schema`; a file that lacks a column fails the job by name.

    ``source`` and ``gender`` are checked where the value is read, so filters on
    them still reach the files.  A file without ``loaded_at`` counts as delivered
    before all others.
    """

    def is_absent(name: str) -> Column:
        mark = ABSENT.get(files.schema[name].dataType.simpleString())
        return F.coalesce(F.col(name) == F.expr(mark), F.lit(False)) if mark else F.lit(False)

    def present(value: Column, *names: str) -> Column:
        for name in names:
            value = F.when(is_absent(name), F.raise_error(F.concat(F.lit(f"estimates lack the column {name}: "), F.col("_metadata.file_path")))).otherwise(value)
        return value

    either = F.coalesce(*(F.when(~is_absent(c), F.col(c)) for c in ("global_id", OLD_ID)))
    neither = is_absent("global_id") & is_absent(OLD_ID)
    missing_id = F.raise_error(F.concat(F.lit("estimates lack the column global_id: "), F.col("_metadata.file_path")))
    own = [c for c in ("ward_code", "age_group_to") if c in files.columns]
    columns = {"global_id": F.when(neither, missing_id).otherwise(either), **{c: present(F.col(c), c) for c in own}}
    if "value" in files.columns:
        columns["value"] = present(F.col("value"), *(c for c in ("value", "source", "gender") if c in files.columns))
    return files.withColumns(columns).drop(OLD_ID)


def read_estimates(spark: SparkSession, location: str, name: str = "pop_estimates", file_format: str = "parquet") -> DataFrame:
    """Read delivered estimate files and conform them to the estimates schema.

    Column types are taken from a file's own footer (or header for CSV); the
    conversion itself is lazy, and so is the check that every file has all columns.
    """
    if is_database(spark, location):
        return conform_estimates(spark.table(f"`{location}`.{name}"))
    path = f"{location.rstrip('/')}/{name}.{file_format}" if file_format == "parquet" else f"{location.rstrip('/')}/{name}"
    reader = spark.read.format(file_format)
    if file_format == "csv":
        return conform_estimates(reader.option("header", "true").load(path))
    found = reader.load(path).schema
    return conform_estimates(checked_estimates(spark.read.schema(estimates_file_schema(found)).format(file_format).load(path)))
