"""JSON column functions: strict shape checks, value types and exact element text.

Values are typed through Spark's VARIANT: ``from_json(text, 'struct<k variant>')``
keeps a missing key (SQL NULL) apart from an explicit JSON null (a variant
null), and ``schema_of_variant`` names the JSON type. A number written without
fraction or exponent becomes an integral variant; ``5.0`` becomes a DECIMAL, so
integers and other numbers stay distinguishable.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options for strict JSON: no single quotes, no NaN or Infinity literals,
# no leading zeros, no comments, no unquoted names.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
}

# Texts whose elements are cut together.
CUT_TOGETHER = 64

# JSON value type names reported by the library.
JSON_TYPES = ("object", "array", "string", "boolean", "null", "integer", "number")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def looks_like(text, opener: str, closer: str) -> Column:
    """The text is one JSON value between these brackets, with nothing but white space around it.

    Spark's JSON reader stops after the first complete value. Put in front of
    another element, a text with more after its value no longer makes two elements.
    """
    t = F.btrim(_col(text), F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    return t.startswith(opener) & t.endswith(closer) & F.coalesce(alone, F.lit(False))


def array_elements(text) -> Column:
    """The elements of a JSON array as JSON text, or NULL when it is no array.

    Elements keep their value and number kind (``5`` stays ``5``, ``5.0`` stays
    ``5.0``, explicit nulls and key order survive) but are re-serialised, so
    whitespace, escapes and exponent notation may differ from the source. A JSON
    null element becomes NULL. A string element loses its quotes, unless it would
    then read as an object.
    """
    text = F.btrim(_col(text), F.lit(" \t\r\n"))
    # Read with an empty array behind it, the text must make one of two elements: more
    # after its end would make a third. So one parse checks the shape and cuts the text.
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",[]]")), T.ArrayType(T.ArrayType(T.StringType())), STRICT_JSON)
    values = F.from_json(text, T.ArrayType(T.VariantType()), STRICT_JSON)
    hidden_object = text.rlike(r'[\[,]\s*"\s*\{')

    def elements(pair):
        quoted = F.zip_with(pair[0], values, lambda t, v: F.when(
            F.schema_of_variant(v) == "STRING", F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t))
        return F.when(F.size(pair) == 2, F.when(hidden_object, quoted).otherwise(pair[0]))

    brackets = text.startswith("[") & text.endswith("]")
    return F.when(brackets, F.get(F.transform(F.array(both), elements), F.lit(0)))


def object_keys(text) -> Column:
    """Top-level keys of a JSON object in source order, or NULL when it is none."""
    text = _col(text)
    return F.when(looks_like(text, "{", "}"), F.json_object_keys(text))


def is_json_object(text) -> Column:
    return object_keys(text).isNotNull()


def variant_fields(text, names) -> Column:
    """Parse the named top-level fields of a JSON object as variants.

    A field is SQL NULL when the key is absent, and a variant null when the JSON
    value is null. Other keys are skipped without being materialised.
    """
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    return F.from_json(_col(text), schema, STRICT_JSON)


def _type_from_schema(s: Column) -> Column:
    precision = F.regexp_extract(s, r"^DECIMAL\((\d+),0\)$", 1)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        # An integer literal too long for BIGINT is kept as a scale-0 decimal;
        # shorter scale-0 decimals come from literals such as 5.0.
        .when((precision != "") & (precision.cast("int") > 18), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def json_type(v) -> Column:
    """JSON type name of a variant value, NULL when the value is absent.

    The variant's schema is bound once (through a one-element array and a
    lambda), so the classification does not re-derive it for every branch.
    """
    schema = F.array(F.schema_of_variant(_col(v)))
    return F.transform(schema, _type_from_schema)[0]


def type_name_sql(schema: str) -> str:
    """SQL text mapping a ``schema_of_variant`` result to a JSON type name.

    ``schema`` is SQL text of the schema string; NULL (an absent value) stays
    NULL. Integer literals too long for BIGINT arrive as DECIMAL(p,0) with
    p > 18; shorter scale-0 decimals come from literals such as 5.0.
    """
    s = schema
    return (f"CASE WHEN {s} IS NULL THEN NULL "
            f"WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN {s} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 'integer' "
            f"WHEN {s} RLIKE '^DECIMAL[(](19|[2-9][0-9]),0[)]$' THEN 'integer' "
            f"ELSE 'number' END")


def strict_options_sql() -> str:
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in STRICT_JSON.items()) + ")"


def _exact_split_one(text):
    if text is None:
        return None
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    n = len(text)
    i = _skip_ws(text, 0)
    if i >= n or text[i] != "[":
        return None
    i = _skip_ws(text, i + 1)
    out = []
    if i < n and text[i] == "]":
        return out if _skip_ws(text, i + 1) == n else None
    while True:
        try:
            _, end = decoder.raw_decode(text, i)
        except ValueError:
            return None
        out.append(text[i:end])
        i = _skip_ws(text, end)
        if i >= n:
            return None
        if text[i] == ",":
            i = _skip_ws(text, i + 1)
            continue
        if text[i] == "]":
            return out if _skip_ws(text, i + 1) == n else None
        return None


def _skip_ws(text: str, i: int) -> int:
    n = len(text)
    while i < n and text[i] in " \t\n\r":
        i += 1
    return i


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


@F.arrow_udf(T.ArrayType(T.StringType()))
def exact_array_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Elements of a strict JSON array as their exact source text; NULL if no array.

    Texts are cut a few at a time, so a batch of large ones isn't held as Python strings at once.
    """
    for texts in batches:
        for at in range(0, len(texts), CUT_TOGETHER):
            some = texts.slice(at, CUT_TOGETHER).to_pylist()
            yield pa.array(map(_exact_split_one, some), pa.list_(pa.string()))
