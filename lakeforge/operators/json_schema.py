"""Union schema of a column of JSON documents, inferred by Spark's own JSON reader in one pass."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.cdc import is_json_object


def flatten_struct_type(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, type) pairs of a StructType, objects included."""
    out = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType):
            out.append((path, "struct"))
            out += flatten_struct_type(f.dataType, path)
        elif isinstance(f.dataType, T.ArrayType):
            out.append((path, "array"))
        else:
            out.append((path, f.dataType.simpleString()))
    return out


#: Stands in for the fields of an empty object, which the reader would leave out of the schema.
_EMPTY = "__empty"


def _settled(kind: T.DataType) -> T.DataType:
    """The inferred type without stand-ins, and with bigint for integers of any length."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _settled(f.dataType)) for f in kind if f.name not in (_EMPTY, "_corrupt_record")])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_settled(kind.elementType))
    return T.LongType() if isinstance(kind, T.DecimalType) else kind


def infer_json_schema(df: DataFrame, column: str) -> T.StructType:
    """The union schema of all JSON objects in ``column``, at any depth. Other documents take no part.

    Names that differ only in case are different fields. Integers give bigint, fractions or a mix of both double;
    always-null fields and other mixes give string; an object that is always empty gives a struct without fields.
    """
    spark = df.sparkSession
    # Valid JSON has no unquoted names, so the stand-in can't be mistaken; within a text it changes no type.
    texts = df.where(is_json_object(F.col(column))).select(
        F.regexp_replace(F.col(column).cast("string"), r"\{\s*\}", f"{{{_EMPTY}:null}}"))
    documents = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark._jsparkSession.read().option("allowUnquotedFieldNames", True)
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        return _settled(T.StructType.fromJson(json.loads(reader.json(documents).schema().json())))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def read_json_records(df: DataFrame, column: str) -> DataFrame:
    """A column of JSON documents turned into a table with the inferred union schema; documents that do
    not parse give all-null rows."""
    schema = infer_json_schema(df, column)
    return df.select(F.from_json(F.col(column).cast("string"), schema).alias("__r")).select("__r.*")
