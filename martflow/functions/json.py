"""Schema-driven JSON projection.

One ``from_json`` per record reads every wanted key at once. With string
fields Spark keeps a string value as is, renders any other value (number,
object, array) as its JSON text, and gives NULL for a missing or null key or
an unparseable record, which is exactly how typed log tables read payloads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_struct(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys])


def json_fields(text: Column, keys: list[str]) -> Column:
    """Parse ``text`` into a struct holding ``keys`` as strings; NULL unless it is one valid JSON value.

    An object is read as the only element of an array, which checks and parses it in one go.
    """
    fields = string_struct(keys)
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(fields), STRICT)
    # The lambda names the parsed array, so that it is not parsed once for each use.
    only = F.get(F.transform(F.array(rows), lambda r: F.when(F.size(r) == 1, F.get(r, F.lit(0)))), F.lit(0))
    return F.when(text.startswith("{"), only).otherwise(F.when(is_one_value(text), F.from_json(text, fields, STRICT)))


#: Options under which the parser accepts only standard JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is a single JSON value with nothing after it.

    The parser stops at the end of the first value, so the text is read as the
    only element of an array: trailing text then breaks the array.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))
