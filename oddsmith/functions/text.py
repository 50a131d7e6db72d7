"""Expressions that normalise names and parse messy CSV and JSON text, all evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'

# The only formats accepted for each type; Spark's built-in casts would also accept " 7", "1e3" or "2025-1".
_TYPE_PATTERNS = {
    "int": "[0-9]+",
    "bigint": "[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "double": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def name_key(name: Column | str) -> Column:
    """Lowercase a name, remove everything but letters, numbers and whitespace, and trim both ends."""
    cleaned = regexp_replace(lower(name), r"(?U)[^\p{L}\p{N}\s]", "")
    return regexp_replace(cleaned, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null if a field has an unterminated quote."""

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(field.substr(lit(2), length(field) - 2), '""', '"')
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    terminated = concat(line, lit(","))
    fields = transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"), fields
    )


def cast_csv_field(field: str, data_type: str) -> str:
    """Return SQL that casts a CSV field to ``data_type``; null if it is empty or not in that type's strict format."""
    if data_type == "string":
        return f"if({field} = '', null, {field})"
    return rf"if({field} rlike r'\A{_TYPE_PATTERNS[data_type]}\z', try_cast({field} as {data_type}), null)"


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string; null unless the entire string is a single value that matches ``schema``.

    On its own, ``from_json`` accepts an object as a one-element array, nulls out fields of the wrong type and
    ignores trailing text. Wrapping the input in an object makes it report the first two as corrupt records.
    Trailing text is caught because only a single value is valid both as an object field and as an array element.
    """
    wrapped = concat(lit('{"value": '), text, lit("}"))
    record = from_json(wrapped, f"value {schema}, corrupt string", _STRICT_JSON_OPTIONS)
    valid_records = F.filter(array(record), lambda x: x["corrupt"].isNull())
    is_single_value = json_array_length(concat(lit("["), text, lit(", 0]"))) == 2
    return when(is_single_value, get(valid_records, 0)["value"])
