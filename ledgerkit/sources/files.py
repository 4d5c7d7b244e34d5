"""Delimited files in and out.

* ``read_csv``: headered CSV with an explicit schema (or inference for
  exploration), a separator, an encoding and a list of NULL tokens.
* ``load_csv_typed``: bulk load by column position into a declared schema;
  rows that do not fit are kept with their raw text in ``_corrupt_record``.
* ``load_csv_tagged``: several files in one scan, each row stamped with a
  label derived from the file it came from (such as a region per file).
* ``write_csv`` / ``write_csv_by_group``: headered CSV folders, one pass,
  nested columns as JSON text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Read for blank fields, so that only they are NULL and a quoted empty text stays a text.
BLANK = "\u0001"


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
             sep: str = ",", encoding: str = "UTF-8", null_values: Sequence[str] = (),
             header: bool = True, multi_line: bool = False) -> DataFrame:
    """Headered CSV. Pass a schema in production; without one, types are inferred.

    Quotes are doubled inside quoted fields (``escape='"'``). Each token in
    ``null_values`` reads as NULL (Spark takes one token, so the rest are
    mapped afterwards on string columns). With ``multi_line``, quoted fields
    may hold line breaks and each file is read by one task.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
              .option("escape", '"').option("multiLine", multi_line).option("lineSep", "\n")
              .option("nullValue", null_values[0] if null_values else BLANK))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    extra = list(null_values[1:])
    if extra:
        df = df.select(*[F.when(F.col(f.name).isin(*extra), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in df.schema.fields])
    return df


def load_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   sep: str = ",", skip_header: bool = True, multi_line: bool = False) -> DataFrame:
    """Load by column position into ``schema``; the header line is skipped, not
    used for names. Rows whose fields do not parse keep their raw line in
    ``_corrupt_record`` (their typed fields are NULL) instead of failing the load."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt).option("header", skip_header).option("enforceSchema", True)
            .option("sep", sep).option("escape", '"').option("mode", "PERMISSIVE").option("nullValue", BLANK)
            .option("multiLine", multi_line).option("lineSep", "\n")
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))


def file_name() -> Column:
    """Base name of the file a row was read from; of its folder where Spark wrote that as parts."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+?)(?:/part-[^/]*)?$", 1)


def unreadable_fields(schema: T.StructType, sep: str = ",") -> Column:
    """Names of the fields that kept a line from loading; empty where their number is wrong."""
    text = F.from_csv(F.col(CORRUPT), F.lit(", ".join(f"`{f.name}` string" for f in schema.fields)),
                      {"sep": sep, "escape": '"', "nullValue": BLANK})
    return F.array_compact(F.array(*(F.when(F.col(f.name).isNull() & text[f.name].isNotNull(), F.lit(f.name))
                                     for f in schema.fields)))


def load_csv_tagged(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                    tags: Mapping[str, str], tag_column: str, sep: str = ",",
                    file_column: str | None = "source_file", multi_line: bool = False) -> DataFrame:
    """Load several files in one scan and stamp each row with the tag of its
    file (matched on the file's base name); optionally keep the base name."""
    df = read_csv(spark, path, schema, sep=sep, multi_line=multi_line)
    base = file_name()
    tag = F.lit(None).cast("string")
    for name, value in tags.items():
        tag = F.when(base == name, F.lit(value)).otherwise(tag)
    out = df.select("*", tag.alias(tag_column), base.alias("_file"))
    return out.withColumnRenamed("_file", file_column) if file_column else out.drop("_file")


def _flatten(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text so that CSV can hold them."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested)
                       else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write a headered CSV folder (by default only where nothing exists yet)."""
    (_flatten(df).write.mode(mode).option("header", True).option("sep", sep).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_csv_by_group(df: DataFrame, key: str, path: str, folder_column: str = "group") -> str:
    """One CSV folder per distinct ``key`` (the key stays in the files); NULL
    keys go to Spark's default partition folder.

    Rows are brought together by group first: small groups get one file each,
    and a large group is split over tasks, so the number of files follows the
    data's size and not the number of tasks."""
    (_flatten(df).withColumn(folder_column, F.col(key)).hint("rebalance", folder_column).write.mode("errorifexists")
     .partitionBy(folder_column).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
