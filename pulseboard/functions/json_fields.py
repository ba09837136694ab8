"""Column expressions that read fields out of app log bodies.

A body is the JSON text an app sent. It is parsed once into a struct of
text fields, which is NULL for bodies that are not exactly one JSON object
(truncated text, text after the object, single quotes, arrays, bare values). Text fields keep the value
exactly as sent: a JSON string is unquoted, any other value is its JSON
text, and JSON null or a missing key is NULL.

Number fields are parsed apart, with integer types (``ts``, a time in
milliseconds, may have a fraction): a value that is not such a number (a string "5", a fraction, an overflow) turns into NULL for
that field alone, and the other fields keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Body fields read as text. Wire names, case-sensitive.
TEXT_FIELDS = [
    "logType", "mid", "uid", "appId", "area", "os", "channel", "version", "eventId",
]

#: Body fields read as JSON integers.
INT_FIELDS = {
    "pageId": T.IntegerType(),
    "nextPageId": T.IntegerType(),
    "itemId": T.LongType(),
    "ts": T.DoubleType(),  # a decimal type would take text as well
}

_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TEXT_FIELDS])

#: JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INT_FIELDS.items()])


def one_of_array(body: Column) -> Column:
    """The body as the text of a JSON array, which text after an object breaks."""
    return F.concat(F.lit("["), body, F.lit("]"))


def only_element(found: Column) -> Column:
    """The element of an array that has just one; otherwise NULL. The array is computed once."""
    one = F.transform(F.array(found), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return F.get(one, F.lit(0))


def parse_text_fields(body: Column) -> Column:
    """Struct of the text fields; NULL unless the body is one JSON object."""
    return only_element(F.from_json(one_of_array(body), T.ArrayType(_TEXT_SCHEMA), _STRICT))


def parse_int_fields(body: Column) -> Column:
    """Struct of the integer fields; each is NULL unless a JSON integer."""
    return F.from_json(body, _INT_SCHEMA, {"mode": "PERMISSIVE"})


def is_object(parsed: Column) -> Column:
    """True when the parsed body was a JSON object (never NULL)."""
    return parsed.isNotNull()


def has_user(uid: Column) -> Column:
    """A uid names a user when it is present and not the empty text."""
    return F.coalesce(uid != F.lit(""), F.lit(False))
