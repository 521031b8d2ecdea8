"""Readers for source tables in Parquet or CSV format."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from riskmart import catalog
from riskmart.functions.parsing import parse_date
from riskmart.operators.frames import union_by_name
from riskmart.sources import schemas

MALFORMED_COLUMN = "malformed"

# Tables that a source directory may contain, each as <name>.parquet or <name>.csv.
SOURCE_SCHEMAS = {
    **schemas.RAW,
    "ledger_resend": schemas.RAW[catalog.LEDGER],
    "feature_archive": schemas.LABELLED_FEATURES,
    "model_scores": schemas.PREDICTIONS,
    "model_bank": schemas.SCORECARDS,
}

# RFC 4180 with a header: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_CSV_PARSE_OPTIONS = {
    **{option: str(value) for option, value in CSV_DIALECT.items()},
    "columnNameOfCorruptRecord": "line",
}
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet source table from a single file or a directory of files."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def _to_string_schema(schema: StructType) -> StructType:
    return schemas.build_schema(
        schemas.columns_of_type("string", [*schema.names, "line"])
    )


def _ends_inside_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _is_header(line: Column, schema: StructType) -> Column:
    return line.rlike(
        r"(?i)\A\uFEFF?" + ",".join(f'"?{name}"?' for name in schema.names) + r"\z"
    )


def _detect_multiline_files(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, bool]:
    """Map each file's glob-escaped path to whether it contains a multiline value. Raises on a missing header."""
    line, multiline_by_file = F.col("value"), {}
    file_stats_df = (
        spark.read.text(path)
        .groupBy(_FILE_PATH_COLUMN)
        .agg(F.max(_is_header(line, schema)), F.max(_ends_inside_quotes(line)))
    )
    for file_uri, has_header, is_multiline in file_stats_df.collect():
        if not has_header:
            raise ValueError(f"{file_uri} lacks the header {','.join(schema.names)}")
        multiline_by_file[re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_uri))] = (
            is_multiline
        )
    return multiline_by_file


def _parse_single_line_csv(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    line = F.col("value")
    lines_df = spark.read.text(paths).filter((line != "") & ~_is_header(line, schema))
    fields = F.inline(
        F.array(F.from_csv(line, _to_string_schema(schema).toDDL(), _CSV_PARSE_OPTIONS))
    )
    parsed_df = lines_df.select(line, F.col(_FILE_PATH_COLUMN).alias("file")).select(
        "*", fields
    )
    return parsed_df.withColumn(
        "line", F.when(_ends_inside_quotes(line), line).otherwise(F.col("line"))
    ).drop("value")


def _parse_multiline_csv(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    reader = spark.read.schema(_to_string_schema(schema)).options(
        **_CSV_PARSE_OPTIONS, enforceSchema=False, multiLine=True
    )
    return reader.csv(paths).withColumn("file", F.col(_FILE_PATH_COLUMN))


def scan_csv(
    spark: SparkSession, folder: str, name: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV source table, keeping malformed records. Raises if a header does not match the declared schema.

    A record is malformed if it has the wrong number of fields or a value that cannot be cast to its column's type. All
    its declared columns are null, and its ``file`` and ``line`` are stored in the ``MALFORMED_COLUMN`` struct.

    Files are split across tasks unless an initial scan finds a multiline value, in which case a single task must read
    that file. With ``multi_line=False`` it is split anyway, and the lines of a multiline record are marked malformed.
    """
    path = f"{folder}/{name}.csv"
    schema = SOURCE_SCHEMAS[name]
    files_by_parser = defaultdict(list)
    for file, is_multiline in (
        _detect_multiline_files(spark, path, schema) or {path: False}
    ).items():
        files_by_parser[
            (
                _parse_multiline_csv
                if is_multiline and multi_line
                else _parse_single_line_csv
            )
        ].append(file)
    parsed_df = union_by_name(
        parser(spark, paths, schema) for parser, paths in files_by_parser.items()
    )

    def cast_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        return (
            parse_date(raw_value)
            if isinstance(field.dataType, DateType)
            else raw_value.try_cast(field.dataType)
        )

    cast_failures = (
        cast_field(field).isNull() & (F.col(field.name) != "")
        for field in schema
        if field.dataType != StringType()
    )
    reconstructed_line = F.to_csv(F.struct(*schema.names), _CSV_PARSE_OPTIONS)
    flagged_df = parsed_df.withColumn(
        "line",
        F.coalesce(
            "line", F.when(reduce(or_, cast_failures, F.lit(False)), reconstructed_line)
        ),
    )
    return flagged_df.select(
        *(
            F.when(F.isnull("line"), cast_field(field)).alias(field.name)
            for field in schema
        ),
        F.when(F.isnotnull("line"), F.struct("file", "line")).alias(MALFORMED_COLUMN),
    )


def require_well_formed(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises when a malformed record is read, for jobs that do not quarantine rejects."""
    if MALFORMED_COLUMN not in df.columns:
        return df
    malformed_error = F.raise_error(
        F.concat_ws(
            ": ",
            F.lit("malformed record"),
            f"{MALFORMED_COLUMN}.file",
            f"{MALFORMED_COLUMN}.line",
        )
    )
    guarded_columns = {
        name: F.when(F.isnull(MALFORMED_COLUMN), F.col(name)).otherwise(malformed_error)
        for name in df.columns
    }
    return df.withColumns(guarded_columns).drop(MALFORMED_COLUMN)


def read_csv(
    spark: SparkSession, folder: str, name: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV source table, failing on malformed records (see :func:`require_well_formed`)."""
    return require_well_formed(scan_csv(spark, folder, name, multi_line))


READERS = {
    "parquet": read_parquet,
    "csv": scan_csv,
    "single-line-csv": partial(scan_csv, multi_line=False),
}


def read_extracts(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    datasets: Iterable[str] = catalog.EXTRACTS,
) -> dict[str, DataFrame]:
    """Read the raw extracts from a source directory, keyed by dataset name."""
    return {
        dataset: READERS[file_format](spark, folder, dataset) for dataset in datasets
    }
