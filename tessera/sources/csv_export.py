"""Headed CSV exports, read by column name, with the records that don't fit told apart.

Spark assigns CSV fields to a schema by position and turns what does not parse
into NULL.  Here the header decides which column a field belongs to, and every
record says whether it fits and, if not, why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes inside a quoted field are doubled, as in RFC 4180; white space is part of the text.
DIALECT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}
# A number as exports write it, with the exponent that very large and small ones get.
NUMBER_TEXT = {
    T.LongType(): r"^[+-]?[0-9]+\z",
    T.DoubleType(): r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}
_BROKEN = "_broken_record"


def _parsed(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``; NULL when it is not written as one or is out of range."""
    if dtype == T.StringType():
        return text
    return F.when(text.rlike(NUMBER_TEXT[dtype]), text.try_cast(dtype))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    multi_line: bool = False) -> DataFrame:
    """The typed columns of ``schema``, plus ``record`` and ``reason``, one row per CSV record.

    ``reason`` is NULL when the record fits: it has as many fields as the
    header, and every number parses.  ``record`` is the record's text; a record
    whose fields are in order is written anew, so optional quotes may be gone.
    Empty fields are NULL.  ``schema`` may hold text, whole and floating-point
    numbers.

    ``multi_line`` accepts line breaks inside quoted fields.  A file is then
    read by one task, so large exports should come in several files.  Files
    with another order of columns than the first one stop the read.
    """
    options = {**DIALECT, "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    fields = T.StructType([T.StructField(name, T.StringType()) for name in [*header, _BROKEN]])
    texts = spark.read.options(**options, enforceSchema=False, mode="PERMISSIVE",
                               columnNameOfCorruptRecord=_BROKEN).schema(fields).csv(path)
    text = {name: F.col(f"`{name}`") for name in header}
    reason = F.when(F.col(_BROKEN).isNotNull(), "wrong number of fields")
    for field in schema:
        if field.dataType != T.StringType():
            unparsed = text[field.name].isNotNull() & _parsed(text[field.name], field.dataType).isNull()
            reason = reason.when(unparsed, f"{field.name} is not a number")
    rewritten = F.to_csv(F.struct(*text.values()), {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                                                    "ignoreTrailingWhiteSpace": "false", "emptyValue": ""})
    return texts.select(*[_parsed(text[f.name], f.dataType).alias(f.name) for f in schema],
                        F.coalesce(F.col(_BROKEN), rewritten).alias("record"), reason.alias("reason"))
