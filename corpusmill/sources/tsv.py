"""Tab-separated corpus exports that read back exactly.

Fields holding tabs, quotes or newlines are quoted (quotes doubled),
leading and trailing blanks are kept, NULL is written as nothing and the
empty string as ``""``, booleans as 1 and 0, and doubles in Java's
round-trip notation, so reading an export with its schema gives back the
same rows bit for bit.  Spark writes a folder of part files per export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.schemas import EXPORT
from corpusmill.session import full_path
from corpusmill.sources.places import folder_of

_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""',
}


_EMPTY = "\u0000"


def _for_writing(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = c.cast("int")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a tab-separated folder with a header line (the path must be new)."""
    _for_writing(df).write.mode("errorifexists").options(**_OPTIONS).csv(path)


def replace_tsv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the export ``folder/name`` and return that path; an earlier one moves to ``folder/_earlier``.

    The rows are written beside it first, so ``df`` may come from the export that it replaces.
    """
    spark = df.sparkSession
    folder, version = folder.rstrip("/"), uuid.uuid4().hex
    path, fs = folder_of(spark, f"{folder}/{name}")
    beside, earlier = (spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{x}/{name}-{version}") for x in ("_new", "_earlier"))
    write_tsv(df, str(beside))
    if fs.exists(path):
        fs.mkdirs(earlier.getParent())
        if not fs.rename(path, earlier):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(beside, path):
        raise RuntimeError(f"could not publish {path}")
    return str(path)


def _rows(spark: SparkSession, schema: T.StructType, **more: str) -> DataFrameReader:
    text_schema = T.StructType([
        T.StructField(f.name, T.IntegerType() if isinstance(f.dataType, T.BooleanType) else f.dataType)
        for f in schema.fields])
    # A quoted empty field is the empty string and an unquoted one is NULL;
    # the reader marks the former so that it is not taken for the latter.
    opts = dict(_OPTIONS, emptyValue=_EMPTY, multiLine="true", mode="FAILFAST")
    return spark.read.schema(text_schema).options(**opts, **more)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType = EXPORT) -> DataFrame:
    """Read an export back with its declared schema; 1/0 become booleans again.

    ``multiLine`` lets quoted newlines through; it keeps each part file in
    one task, and part files are as large as the partitions that wrote them.
    """
    return _typed(_rows(spark, schema).csv(path), schema)


def read_exports(spark: SparkSession, folder: str, schema: T.StructType = EXPORT) -> DataFrame:
    """The rows of all exports in ``folder``, each with its export's name in ``dataset``.

    An export may be one file or a folder of part files.  Names that start with ``_`` or ``.`` are left out.
    """
    base = folder_of(spark, full_path(spark, folder))[0].toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substr(path, F.locate(base, path) + len(base))
    named = _rows(spark, schema, recursiveFileLookup="true").csv(folder).withColumn("dataset", F.substring_index(below, "/", 1))
    return _typed(named, schema, "dataset")


def _typed(df: DataFrame, schema: T.StructType, *more: str) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = c.cast("boolean")
        elif isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols, *more)
