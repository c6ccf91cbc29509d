"""Updates of a table in parts, on made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.store import TableStore

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.LongType())])


def test_an_update_rewrites_only_touched_parts_and_counts_at_once(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="keyed-"))
    table = KeyedTable(store, "t", SCHEMA, "id", parts=8)
    newest = lambda rows: rows.groupBy("id").agg(F.max("value").alias("value"))
    rows = lambda values: spark.createDataFrame(values, SCHEMA)
    content = lambda: {r.id: r.value for r in KeyedTable(store, "t", SCHEMA, "id").read().collect()}
    assert table.read().count() == 0 and not table.exists()
    table.merge(rows([(str(n), n) for n in range(50)] + [(None, 7)]), newest)
    before = table._folders()
    for _ in range(2):  # the same update twice changes nothing
        table.merge(rows([("3", 100), ("3", 1)]), newest)
    assert content() == {**{str(n): n for n in range(50)}, "3": 100, None: 7}
    assert sum(one != other for one, other in zip(before, table._folders())) == 1
    write = store.write_version
    monkeypatch.setattr(store, "write_version", lambda df, name, *more: 1 / 0 if name.endswith("folders") else write(df, name, *more))
    with pytest.raises(ZeroDivisionError):
        table.merge(rows([("4", 200)]), newest)
    assert content()["4"] == 4
    table.merge(rows([]), newest)
    assert len(content()) == 51
