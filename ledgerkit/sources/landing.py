"""Text files landed as lines: ``(file_name, line_no, line)`` rows.

A landing table holds every line of every file of a landing folder, so one
Spark scan serves many small files. Helpers here select a folder, rebuild a
multi-line document, and parse JSON-lines records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file_name, line_no, line)``.

    ``line_no`` is 1-based within each file. Files are read whole
    (``wholetext``) so line numbers are exact however Spark splits the input;
    this suits landing files, which are small and many.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_name"), "value"))
    return raw.select("file_name", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line")) \
              .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                      F.regexp_replace("line", "\r$", "").alias("line"))


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of files whose name starts with ``folder/``."""
    prefix = folder.rstrip("/") + "/"
    return lines.filter(F.col("file_name").startswith(prefix))


def documents(lines: DataFrame) -> DataFrame:
    """Rebuild each file as one text, lines joined by newlines in ``line_no`` order.

    Meant for small documents such as configuration files: all lines of a
    file meet in one task. ``n_lines`` and ``n_distinct_lines`` expose files
    landed more than once (repeated line numbers).
    """
    return (lines.groupBy("file_name")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("line_no").alias("n_distinct_lines"))
            .select("file_name", "n_lines", "n_distinct_lines",
                    F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("text")))


def read_json_rules(spark: SparkSession, path: str) -> DataFrame:
    """A JSON document of named sections mapping keys to numbers (pretty-printed
    over several lines) as ``(section, key, rate)`` rows."""
    doc = spark.read.text(path, wholetext=True)
    sections = doc.select(F.explode(F.from_json("value", "map<string, map<string, double>>"))
                          .alias("section", "entries"))
    return sections.select("section", F.explode("entries").alias("key", "rate"))
