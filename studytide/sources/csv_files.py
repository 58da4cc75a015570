"""Read and write RFC 4180 CSV with a header row. Strings round-trip unchanged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.errors import MissingInputError
from studytide.functions.dates import parse_date, parse_instant
from studytide.operators.ordering import number_rows
from studytide.sources.schemas import Schema, conform_to_schema
from studytide.sources.versions import get_current_path, new_version

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
PARSE_ERRORS_COLUMN = "unreadable"
# Gzip is not splittable (one task reads each file), so limit the rows per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}


def write_csv(df: DataFrame, folder: str, *, compress: bool = False) -> None:
    """Publish ``df`` as a new version of ``folder``, with one file per partition (sized in bytes by Spark).

    ``compress`` writes gzip files with a capped row count instead. ``read_csv`` supports both forms.
    """
    options = DIALECT | (GZIP_OPTIONS if compress else {})
    with new_version(df.sparkSession, folder) as version:
        df.write.options(**options, timeZone="UTC").csv(
            version.path, timestampFormat=TIMESTAMP_FORMAT
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
    *,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read a CSV file or folder into ``schema``, matching columns by header name or through ``aliases``.

    Columns not in the schema are dropped. Missing columns, empty strings and unparseable values
    become null, and the row is kept. The exception is a missing ``position`` column, which is
    filled with row numbers in file order. Mismatched headers across files raise an error.

    ``keep_unreadable`` adds ``PARSE_ERRORS_COLUMN``: a JSON object with the raw text of each numeric
    or boolean value in the row that failed to parse, or null if none failed.
    """
    current_path = get_current_path(spark, path)
    if current_path is None:
        raise MissingInputError(f"No CSV at {path}.")
    raw_df = spark.read.options(**DIALECT).csv(
        current_path,
        multiLine=_has_multiline_records(spark, current_path),
        enforceSchema=False,
    )
    headers = raw_df.columns
    if renames := {
        old: new
        for old, new in (aliases or {}).items()
        if old in headers and new not in headers
    }:
        raw_df = raw_df.withColumnsRenamed(renames)
    if position and position not in headers:
        sort_columns = {
            "_file": F.input_file_name(),
            "_split": F.input_file_block_start(),
        }
        sort_columns["_line"] = F.monotonically_increasing_id()
        raw_df = number_rows(
            raw_df.withColumns(sort_columns), list(sort_columns), position
        ).rows
    source_columns = set(raw_df.columns)
    parsed_columns = {
        name: _parse(F.col(name), dtype)
        for name, dtype in schema.items()
        if name in source_columns
    }
    columns_to_check = [
        name
        for name in parsed_columns
        if keep_unreadable and schema[name] not in ("string", "date", "timestamp")
    ]
    raw_columns = (F.col(name).alias(f"_text_{name}") for name in columns_to_check)
    # Parse each value once. Reparsing for the error check makes the generated code too large for the JVM to compile.
    parsed_df = raw_df.select(
        *(column.alias(name) for name, column in parsed_columns.items()), *raw_columns
    )
    if columns_to_check:
        parsed_df = parsed_df.withColumn(
            PARSE_ERRORS_COLUMN,
            _build_parse_errors(
                {name: F.col(f"_text_{name}") for name in columns_to_check}
            ),
        )
    return conform_to_schema(
        parsed_df,
        {**schema, PARSE_ERRORS_COLUMN: "string"} if keep_unreadable else schema,
    )


def _build_parse_errors(raw_columns: Mapping[str, Column]) -> Column:
    """Return a JSON object of the non-empty raw values that parsed to null, or null if there are none."""
    unparsed_values = [
        F.when(F.col(name).isNull() & (raw_value != ""), raw_value).alias(name)
        for name, raw_value in raw_columns.items()
    ]
    return F.when(
        F.coalesce(*unparsed_values).isNotNull(),
        F.to_json(F.struct(*unparsed_values), {"ignoreNullFields": "true"}),
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check whether any line ends inside a quoted field. Only then must each file be read by a single task."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _parse(raw_value: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.when(raw_value != "", raw_value)
    if dtype == "date":
        return parse_date(raw_value)
    if dtype == "timestamp":
        return parse_instant(raw_value)
    if dtype.endswith("int"):
        # DataFrame libraries write integer columns containing nulls as floats, e.g. "12.0".
        return F.coalesce(
            raw_value.try_cast(dtype),
            F.regexp_replace(raw_value, r"\.0*\s*$", "").try_cast(dtype),
        )
    return raw_value.try_cast(dtype)
