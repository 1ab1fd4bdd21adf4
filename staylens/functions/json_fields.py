"""Tolerant access to fields of JSON text.

Topic values arrive as JSON objects whose producers disagree on details:
numbers are sometimes quoted, a field may be spelled ``UserId`` instead of
``userid``, and extra fields come and go.  The value is parsed once into a
string map; fields are then looked up ignoring case, and numbers are read
from either a JSON number or text holding an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
END_MARK = "end"


def json_object(value: Column) -> Column:
    """The JSON object in ``value`` as MAP<STRING, STRING>; NULL for NULL, broken or non-object text.

    The parser stops after the first object it reads, so the value is put in
    a list before an end mark of its own. Only when the list holds exactly
    these two has the value been read to its end.
    """
    text = F.concat(F.lit("["), value, F.lit(f', {{"": "{END_MARK}"}}]'))
    objects = F.from_json(text, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    # Inside a lambda the parsed list is computed once, however often it is used.
    return F.transform(F.array(objects), lambda o: F.when((F.size(o) == 2) & (F.try_element_at(o[1], F.lit("")) == END_MARK), o[0]))[0]


def field(obj: Column, name: str) -> Column:
    """Value of the first non-NULL entry whose key equals ``name`` ignoring case."""
    wanted = name.lower()
    hits = F.filter(F.map_entries(obj), lambda e: (F.lower(e["key"]) == F.lit(wanted)) & e["value"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["value"]


def integer(text: Column, dtype: str = "bigint") -> Column:
    """An integer from a JSON number or integer text; anything else gives NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def text_field(obj: Column, name: str) -> Column:
    """Text of a field under its usual lower-case name, else under any other case.

    Well-formed records are read with a plain map lookup and never pay for the search.
    """
    return F.coalesce(F.try_element_at(obj, F.lit(name)), field(obj, name))
