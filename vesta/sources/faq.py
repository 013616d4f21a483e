"""The FAQ export: read with its schema, map missing tokens, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vesta.functions.text import null_if_missing
from vesta.sources.tables import SCHEMAS, read_table

FAQ_COLUMNS = ["faq_id", "question", "answer", "link", "topic", "updated_at"]
PROCESSED_SCHEMA = SCHEMAS["faq_entries"] + ", question_processed string"

# CSV options under which every value round-trips: quotes are doubled, quoted
# fields may span lines, edge white space is kept, and timestamps keep their
# microseconds and offset. Null is an unquoted empty field; "" is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def map_missing_tokens(df: DataFrame) -> DataFrame:
    """Every string column: a value equal to a missing-value token becomes null."""
    return df.select([
        null_if_missing(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def scan_faq_export(df: DataFrame) -> DataFrame:
    """The FAQ export as read: declared columns, missing tokens as null."""
    return map_missing_tokens(df.select(*FAQ_COLUMNS))


def read_faq_export(spark: SparkSession, folder: str) -> DataFrame:
    return scan_faq_export(read_table(spark, folder, "faq_entries"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep only rows with a question, an answer and a link (the FAQ view)."""
    return df.dropna(subset=["question", "answer", "link"])


def write_faq_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header and no index column."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_faq_csv(spark: SparkSession, path: str, schema: str = PROCESSED_SCHEMA) -> DataFrame:
    """Read a CSV written by :func:`write_faq_csv` back with its schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
