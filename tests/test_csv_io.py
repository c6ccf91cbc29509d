"""Exact CSV round trip of awkward values (made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from tallyline import schemas
from tallyline.sources import csv_io

UTC = dt.timezone.utc

ROWS = [
    # quotes of both kinds, an apostrophe, commas, a backslash, a line break, non-ASCII letters
    ("20260201", 1, "purchase", "u1", "[{'key': \"it's\"}, \\\\ \"q\" ,\n line2 été]",
     dt.datetime(2026, 2, 1, 1, 2, 3, 456789, tzinfo=UTC)),
    # empty strings stay empty, NULLs stay NULL
    ("", None, None, "", "", None),
    # leading and trailing blanks are kept
    ("  20260202 ", 2, " page_view", "u2 ", "x" * 5000, dt.datetime(2026, 2, 2, tzinfo=UTC)),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(ROWS, schemas.WEB_EVENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "events")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, schemas.WEB_EVENTS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_large_files_are_read_in_parts(spark):
    """Unless a field holds a line break; then one task reads the file as a whole."""
    folder = tempfile.mkdtemp(prefix="csv-")
    plain = [(f"{n}", n, 'say "hi"', "'u'", 'a,"b",' * 20, None) for n in range(5000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        for name, rows, several in (("plain", plain, True), ("spanning", [*plain, ROWS[0]], False)):
            path = os.path.join(folder, name)
            frame = spark.createDataFrame(rows, schemas.WEB_EVENTS).coalesce(1)
            csv_io.write_csv(frame, path)
            back = csv_io.read_csv(spark, path, schemas.WEB_EVENTS)
            assert (back.rdd.getNumPartitions() > 1) == several
            assert Counter(map(tuple, back.collect())) == Counter(map(tuple, frame.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_supersedes_without_deleting(spark):
    from tallyline.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame(ROWS, schemas.WEB_EVENTS)
    first = csv_io.export_csv(store, df, "export/events")
    second = csv_io.export_csv(store, df, "export/events")
    assert os.path.isdir(first) and first != second
    back = csv_io.read_latest_csv(spark, store, "export/events", schemas.WEB_EVENTS)
    assert back.count() == len(ROWS)
