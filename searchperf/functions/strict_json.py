"""Strict JSON parsing that accepts exactly one object matching a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

_END_SENTINEL = "_end_of_searchperf_input"
_CORRUPT_RECORD_COLUMN = "_corrupt"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct. Returns null unless it is one complete JSON object whose known fields match `schema`.

    On its own, `from_json` stops at the end of the first object and ignores trailing content. To detect this,
    the text is wrapped in an array and followed by a sentinel, which is parsed as the second element only if
    the text was exactly one value.
    """
    element_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )
    envelope = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.array_size(values) == 2)
            & F.get(values, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(values, 0).dropFields(_END_SENTINEL))

    # Bind the parsed value to a lambda variable to avoid reparsing a large payload on every reference.
    return F.transform(
        F.array(F.from_json(wrapped, envelope, _OPTIONS)), extract_if_valid
    )[0]
