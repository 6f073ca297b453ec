"""The country file: a headed, quoted, 11-column CSV.

The file arrives as a table of text lines (line_no, line), or is read from a
path into that form.  Fields are split at commas outside double quotes;
lines with another field count are reported, never silently shifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.text import csv_fields, csv_unquote

# Output column, and whether it is an integer code, in file order.
COUNTRY_COLUMNS: list[tuple[str, bool]] = [
    ("name", False),
    ("alpha_2", False),
    ("alpha_3", False),
    ("country_code", True),
    ("iso_3166_2", False),
    ("region", False),
    ("sub_region", False),
    ("intermediate_region", False),
    ("region_code", True),
    ("sub_region_code", True),
    ("intermediate_region_code", True),
]
FIELD_COUNT = len(COUNTRY_COLUMNS)


def lines_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into (line_no, line), numbering lines from 1.

    The country file is a single small file, so it is read whole and its
    lines are numbered in order.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1))
    ).select((F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("line"))


def _data_lines(lines: DataFrame, header_line: int) -> DataFrame:
    return lines.filter(F.col("line_no") > F.lit(header_line)).withColumn("_fields", csv_fields(F.col("line")))


def read_country_csv(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Well-formed data lines as typed rows.

    Integer codes are read in base 10 ('004' is 4); other fields keep their
    text exactly, inner commas and non-ASCII letters included; empty fields,
    quoted or bare, are null; the text 'NA' stays text.
    """
    d = _data_lines(lines, header_line).filter(F.size("_fields") == F.lit(FIELD_COUNT))
    cols = []
    for i, (name, is_int) in enumerate(COUNTRY_COLUMNS):
        v = csv_unquote(F.col("_fields")[i])
        cols.append((v.try_cast("int") if is_int else v).alias(name))
    return d.select(*cols)


def malformed_country_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Data lines whose field count is not 11: (line_no, fields, line)."""
    d = _data_lines(lines, header_line)
    return d.filter(F.size("_fields") != F.lit(FIELD_COUNT)).select(
        "line_no", F.size("_fields").cast("int").alias("fields"), "line"
    )
