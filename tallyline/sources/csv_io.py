"""CSV export and import of the raw tables with an exact round trip.

The options are chosen so that every value survives: quotes are escaped by doubling (the
convention of most CSV producers, not Spark's default backslash), so backslashes stay
literal; values may span lines; leading and trailing blanks are kept (Spark trims them on write
by default); an unquoted empty field is NULL and a quoted one is the empty string; timestamps
carry microseconds, and instants carry their UTC offset.  Reading declares
the schema and checks the header names against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas
from tallyline.sources.store import TableStore

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


# On read, the parser hands an unquoted empty field over as this marker, which is then taken
# as NULL; a quoted empty field stays the empty string.  The marker never occurs in text.
_NULL_MARKER = "\u0000"


def _writer_options() -> dict[str, str]:
    opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None}
    opts.update({"quoteAll": "false", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"})
    return opts


def _reader_options() -> dict[str, str]:
    opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None and k != "emptyValue"}
    opts.update({"mode": "FAILFAST", "enforceSchema": "false", "emptyValue": "", "nullValue": _NULL_MARKER,
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return opts


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder at a path that does not exist yet."""
    df.write.mode("errorifexists").options(**_writer_options()).csv(path)


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field holds a line break: only then has some line an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", CSV_OPTIONS["quote"], ""))
    return bool(spark.read.text(path).where(quotes % 2 == 1).take(1))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with a declared schema; a header that disagrees fails the read.

    Files whose fields hold no line breaks are cut into parts that many tasks read at once; the others are read whole.
    """
    whole = str(fields_span_lines(spark, path)).lower()
    return spark.read.schema(schema).options(multiLine=whole, **_reader_options()).csv(path)


def export_csv(store: TableStore, df: DataFrame, name: str) -> str:
    """Write ``df`` as the next committed CSV version of ``name``; returns its folder.

    Earlier versions are not deleted, they are superseded: readers take the newest committed one.
    """
    path = store.new_version_path(name)
    write_csv(df, path)
    return path


def read_latest_csv(spark: SparkSession, store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    path = store.latest_path(name)
    if path is None:
        raise FileNotFoundError(f"no committed CSV export {name!r}")
    return read_csv(spark, path, schema)


class CsvInputs:
    """The two raw exports as CSV files, read with their declared schemas.

    Interchangeable with ``InputTables`` for the daily run, which only asks for the web
    events and the opportunities.
    """

    def __init__(self, spark: SparkSession, events_path: str, opportunities_path: str):
        self.spark = spark
        self.events_path = events_path
        self.opportunities_path = opportunities_path

    def web_events(self) -> DataFrame:
        return read_csv(self.spark, self.events_path, schemas.WEB_EVENTS)

    def opportunities(self) -> DataFrame:
        return read_csv(self.spark, self.opportunities_path, schemas.OPPORTUNITIES)


# The round trip returns the web events unchanged, so their table is its reference statement.
EXPORT_RAW_CSV_SQL = """SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, ingested_at
FROM web_events"""
