"""Parse and query the nested parameter text of analytics events.

The export stores each event's parameters as text: a list of ``{key, value: {T: V}}`` entries
with ``T`` one of ``string_value``, ``double_value`` or ``int_value``.  Most rows are written as
a Python literal with single quotes, some as JSON; Spark's JSON reader accepts both quote kinds,
so one ``from_json`` per row turns the text into an array of structs inside the JVM.  Text is
never evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.schemas import EVENT_PARAMS

# The text is read as one element of a list that ends with an empty one, so that text after it is noticed.
_WRAPPED = T.StructType([T.StructField("lists", T.ArrayType(EVENT_PARAMS))])
# Keys that JSON may also hold without quotes, as a number, truth value, list or object.
_MAYBE_NOT_TEXT = r"^(-?[0-9].*|true|false|[\[{].*)$"
# A plain decimal number, as opposed to the suffixes, hexadecimal digits and words that a cast accepts.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Blank characters allowed around the list brackets.
_BLANKS = " \t\r\n"


def _parsed(text: Column) -> Column:
    """The lists that the text holds, and an empty one; two in all if the text is one list."""
    return F.from_json(F.concat(F.lit('{"lists":['), text, F.lit(",[]]}")), _WRAPPED)


def _keys_are_text(text: Column) -> Column:
    """Whether every key is quoted; reads the text again, so only for keys that leave a doubt."""
    keys = F.try_parse_json(F.get_json_object(text, "$[*].key"))
    return F.coalesce(F.schema_of_variant(keys).isin("STRING", "ARRAY<STRING>"), F.lit(False))


def readable_params(text: Column, parsed: Column) -> Column:
    """The entries in ``parsed`` when ``text`` is a readable list, else NULL.

    Readable means: a list (``[...]``, possibly empty) whose every element is an object with a
    text key and an object value.  ``from_json`` alone is too lenient for this: it wraps a lone
    object into a one-element array and nulls out a non-object value, so both are checked.
    """
    trimmed = F.btrim(text, F.lit(_BLANKS))
    is_list = trimmed.startswith("[") & trimmed.endswith("]")
    entries = F.get(parsed["lists"], F.lit(0))
    entries_ok = F.forall(entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    doubtful = F.exists(entries, lambda e: e["key"].rlike(_MAYBE_NOT_TEXT))
    return F.when(is_list & (F.size(parsed["lists"]) == 2) & entries_ok
                  & F.when(doubtful, _keys_are_text(text)).otherwise(F.lit(True)), entries)


def parse_event_params(text: Column) -> Column:
    """Array of parameter entries, or NULL when the text is not a readable list.

    As a single column expression this evaluates ``from_json`` twice; DataFrame code should
    use ``with_parsed_params``, which parses each row once.
    """
    return readable_params(text, _parsed(text))


def with_parsed_params(df: DataFrame, text_col: str = "event_params", params_col: str = "params") -> DataFrame:
    """Add the parsed parameters of ``text_col`` (NULL when unreadable), parsing each row once.

    The JSON parse is produced by a generator (``inline`` of a one-element array).  The
    optimizer can push a filter through a projection by copying the projected expression into
    it, which would parse the text a second time; it cannot push a filter on a generator's
    output below the generator, so the parse stays single however the result is filtered.
    """
    raw = F.struct(_parsed(F.col(text_col)).alias("_raw_params"))
    generated = df.select("*", F.inline(F.array(raw)))
    return generated.withColumn(params_col, readable_params(F.col(text_col), F.col("_raw_params"))).drop(
        "_raw_params"
    )


def _usable_with_key(params: Column, key: str) -> Column:
    """Entries with ``key`` holding a string or double value, in list order; int-only entries are skipped."""
    return F.filter(
        params,
        lambda e: (e["key"] == F.lit(key))
        & (e["value"]["string_value"].isNotNull() | e["value"]["double_value"].isNotNull()),
    )


def param_text(params: Column, key: str) -> Column:
    """Text of parameter ``key`` from its last usable entry: the string value, else the double as text."""
    texts = F.transform(
        _usable_with_key(params, key),
        lambda e: F.coalesce(e["value"]["string_value"], e["value"]["double_value"].cast("string")),
    )
    return F.try_element_at(texts, F.lit(-1))


def param_double(params: Column, key: str) -> Column:
    """Number of parameter ``key`` from its last usable entry: numeric text is parsed, other text gives NULL."""
    numbers = F.transform(
        _usable_with_key(params, key),
        lambda e: F.when(
            e["value"]["string_value"].isNotNull(),
            F.when(e["value"]["string_value"].rlike(_NUMBER), e["value"]["string_value"].try_cast("double")),
        ).otherwise(e["value"]["double_value"]),
    )
    return F.try_element_at(numbers, F.lit(-1))


def has_param(params: Column, key: str) -> Column:
    """Whether any entry has exactly ``key``, whatever its value; false for unreadable text."""
    return F.coalesce(F.exists(params, lambda e: e["key"] == F.lit(key)), F.lit(False))
