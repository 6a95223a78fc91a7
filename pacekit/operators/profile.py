"""Column profiling, SQL type inference and value coercion for typed loads.

The profile is one ``agg`` over the whole table: per column a non-null count,
a 0/1-domain test, integer digits and string length, all combined map-side, so
the table is scanned once and only one small row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

# Load types of numbers from narrow to wide, and that of a column without values.
NUMBER_TYPES = ["INTEGER", "BIGINT", "DOUBLE"]
NO_VALUES = "VARCHAR(255)"

# Columns of the profile and of the inferred types.
PROFILE_SCHEMA = ("ordinal int, column_name string, spark_type string, non_null bigint, "
                  "boolean_domain boolean, max_digits int, max_length int, max_text int, "
                  "row_count bigint")
PROFILE_COLUMNS = [column.split()[0] for column in PROFILE_SCHEMA.split(", ")]
TYPES_SCHEMA = "ordinal int, column_name string, sql_type string, load_type string"


def _present(c: Column, dtype) -> Column:
    """The value with NaN turned into NULL, so both count as missing."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def text_form(c: Column, dtype) -> Column:
    """Text written for a value with no SQL type of its own (timestamps, nested, binary)."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    return c.cast("string")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _present_sql(q: str, dtype) -> str:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"nanvl({q}, CAST(NULL AS {dtype.simpleString()}))"
    return q


def _text_sql(q: str, dtype) -> str:
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return f"to_json({q})"
    if isinstance(dtype, T.BinaryType):
        return f"hex({q})"
    return f"CAST({q} AS STRING)"


def _profile_aggs(df: DataFrame) -> list[str]:
    """Aggregate expressions (SQL text) for one pass over every column."""
    aggs = ["count(1) AS rows"]
    for i, field in enumerate(df.schema.fields):
        q, dt = _q(field.name), field.dataType
        v = _present_sql(q, dt)
        aggs.append(f"count({v}) AS n{i}")
        if isinstance(dt, INTEGRAL + FRACTIONAL):
            aggs.append(f"count(CASE WHEN {v} NOT IN (0, 1) THEN 1 END) AS o{i}")
        if isinstance(dt, INTEGRAL):
            aggs.append(f"max({q}) AS hi{i}")
            aggs.append(f"min({q}) AS lo{i}")
        if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
            aggs.append(f"max(length({q})) AS len{i}")
        if not isinstance(dt, INTEGRAL + FRACTIONAL + (T.StringType, T.BooleanType)):
            aggs.append(f"max(length({_text_sql(q, dt)})) AS txt{i}")
    return aggs


def _digits_sql(c: str) -> str:
    return f"length(replace(CAST({c} AS STRING), '-', ''))"


def profile_columns(df: DataFrame, by: str | None = None) -> DataFrame:
    """One row per column: ordinal, name, Spark type and the profile measures.

    All measures come from a single aggregation over the table. With ``by`` the rows
    of each value of that column are profiled for themselves.
    """
    keys = [] if by is None else [by]
    df, grouped = df.drop(*keys), df.groupBy(*keys)
    one = grouped.agg(*[F.expr(measure) for measure in _profile_aggs(df)])
    rows = []
    for i, field in enumerate(df.schema.fields):
        dt = field.dataType
        n = f"n{i}"
        if isinstance(dt, T.BooleanType):
            boolean = f"{n} > 0"
        elif isinstance(dt, INTEGRAL + FRACTIONAL):
            boolean = f"{n} > 0 AND o{i} = 0"
        else:
            boolean = "false"
        digits = (f"greatest({_digits_sql(f'hi{i}')}, {_digits_sql(f'lo{i}')})"
                  if isinstance(dt, INTEGRAL) else "NULL")
        length = f"len{i}" if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)) else "NULL"
        text = (f"txt{i}" if not isinstance(dt, INTEGRAL + FRACTIONAL + (T.StringType,
                                                                          T.BooleanType))
                else "NULL")
        name = field.name.replace("\\", "\\\\").replace("'", "\\'")
        rows.append(
            f"named_struct('ordinal', CAST({i + 1} AS INT), 'column_name', '{name}', "
            f"'spark_type', '{dt.simpleString()}', 'non_null', CAST({n} AS BIGINT), "
            f"'boolean_domain', {boolean}, "
            f"'max_digits', CAST(CASE WHEN {n} > 0 THEN {digits} END AS INT), "
            f"'max_length', CAST(CASE WHEN {n} > 0 THEN {length} END AS INT), "
            f"'max_text', CAST(CASE WHEN {n} > 0 THEN {text} END AS INT), "
            f"'row_count', CAST(rows AS BIGINT))")
    return one.selectExpr(*map(_q, keys), f"inline(array({', '.join(rows)}))")


def _kind(dtype) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, INTEGRAL):
        return "integer"
    if isinstance(dtype, FRACTIONAL):
        return "fractional"
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    return "other"


def types_from_profile(profile: DataFrame, schema: T.StructType) -> DataFrame:
    """Apply the ordered inference rules to a profile (first matching rule wins).

    1 no values: VARCHAR(255); 2a boolean: BOOLEAN; 2b numeric 0/1 only: sql
    BOOLEAN, load type by rules 3-4; 3 integers: BIGINT from 10 digits, else
    INTEGER; 4 fractional: FLOAT, loaded as DOUBLE; 5 strings: VARCHAR(n),
    loaded as VARCHAR(max(n, 1)); 6 anything else: VARCHAR(255), loaded as
    VARCHAR(max(255, longest text form)).
    """
    kinds = F.create_map(*[x for f in schema.fields
                           for x in (F.lit(f.name), F.lit(_kind(f.dataType)))])
    kind = kinds[F.col("column_name")]
    none = F.col("non_null") == 0
    int_type = F.when(F.col("max_digits") >= 10, F.lit("BIGINT")).otherwise(F.lit("INTEGER"))
    numeric_load = F.when(kind == "integer", int_type).otherwise(F.lit("DOUBLE"))
    varchar = F.concat(F.lit("VARCHAR("), F.col("max_length").cast("string"), F.lit(")"))
    varchar_load = F.concat(F.lit("VARCHAR("),
                            F.greatest(F.col("max_length"), F.lit(1)).cast("string"), F.lit(")"))
    other_load = F.concat(F.lit("VARCHAR("),
                          F.greatest(F.coalesce(F.col("max_text"), F.lit(0)), F.lit(255))
                          .cast("string"), F.lit(")"))
    sql_type = (F.when(none, F.lit("VARCHAR(255)"))
                .when(kind == "boolean", F.lit("BOOLEAN"))
                .when(F.col("boolean_domain"), F.lit("BOOLEAN"))
                .when(kind == "integer", int_type)
                .when(kind == "fractional", F.lit("FLOAT"))
                .when(kind == "string", varchar)
                .otherwise(F.lit("VARCHAR(255)")))
    load_type = (F.when(none, F.lit("VARCHAR(255)"))
                 .when(kind == "boolean", F.lit("BOOLEAN"))
                 .when(F.col("boolean_domain"), numeric_load)
                 .when(kind == "integer", int_type)
                 .when(kind == "fractional", F.lit("DOUBLE"))
                 .when(kind == "string", varchar_load)
                 .otherwise(other_load))
    keys = [c for c in profile.columns if c not in PROFILE_COLUMNS]
    return profile.select(*keys, "ordinal", "column_name", sql_type.alias("sql_type"),
                          load_type.alias("load_type"))


def infer_column_types(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal, column_name, sql_type, load_type."""
    return types_from_profile(profile_columns(df), df.schema)


def spark_load_type(load_type: str) -> str:
    """The Spark type a load type is written as (VARCHAR widths live in DDL only)."""
    t = load_type.upper()
    if t.startswith("VARCHAR"):
        return "string"
    return {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
            "BOOLEAN": "boolean"}[t]


def coerce(df: DataFrame, load_types: dict[str, str]) -> DataFrame:
    """Cast every column to its load type, keeping each value's meaning.

    Integers are narrowed only where inference proved they fit; NaN becomes
    NULL; values without a SQL type of their own become their text form.
    """
    cols = []
    for field in df.schema.fields:
        c, dt = F.col(f"`{field.name}`"), field.dataType
        target = spark_load_type(load_types[field.name])
        v = _present(c, dt)
        if target == "string" and _kind(dt) == "other":
            v = text_form(c, dt)
        elif target == "boolean" and not isinstance(dt, T.BooleanType):
            v = v.cast("boolean")
        cols.append(v.cast(target).alias(field.name))
    return df.select(*cols)


def _measured(df: DataFrame) -> tuple[list, DataFrame]:
    """The profile's rows, from one pass over the table, and the types inferred from them."""
    rows = profile_columns(df).collect()
    profile = df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)
    return rows, types_from_profile(profile, df.schema)


def collect_load_types(df: DataFrame) -> tuple[dict[str, str], int, DataFrame]:
    """Run the profile job once; returns (load types by column, row count, types).

    The row count comes from the same single pass and is later compared with
    what the sink wrote.
    """
    rows, types = _measured(df)
    typed = {r.column_name: r.load_type for r in types.collect()}
    total = rows[0].row_count if rows else df.count()
    return typed, total, types


def collect_value_types(df: DataFrame) -> tuple[dict[str, str], int]:
    """Load types of the columns that hold any value, and the row count, in one pass."""
    rows, types = _measured(df)
    valued = {r.column_name for r in rows if r.non_null}
    typed = {r.column_name: r.load_type for r in types.collect() if r.column_name in valued}
    return typed, rows[0].row_count if rows else df.count()


def collect_value_types_by(df: DataFrame, key: str) -> list[tuple[object, dict[str, str]]]:
    """For each value of ``key`` in ascending order, the load types of the columns with values.

    One pass over the table; a row per key and column reaches the driver.
    """
    profile = profile_columns(df, by=key)
    rows = profile.collect()
    typed = types_from_profile(df.sparkSession.createDataFrame(rows, profile.schema), df.drop(key).schema)
    valued = {(row[key], row.column_name) for row in rows if row.non_null}
    found = {row[key]: {} for row in rows}
    for row in typed.collect():
        if (row[key], row.column_name) in valued:
            found[row[key]][row.column_name] = row.load_type
    return sorted(found.items())


def common_type(stored: str, new: str) -> str:
    """The load type that holds the values of both: the wider number or the longer text."""
    types = [stored, new]
    if all(t in NUMBER_TYPES for t in types):
        return max(types, key=NUMBER_TYPES.index)
    if all(t.startswith("VARCHAR") for t in types):
        return max(types, key=lambda t: int(t[len("VARCHAR("):-1]))
    if stored != new:
        raise ValueError(f"no common type for {stored} and {new}")
    return stored


def widen_types(stored: dict[str, str], new: dict[str, str]) -> dict[str, str]:
    """Types for stored and new values together; a column that only one side has values for takes its type."""
    return {c: common_type(stored.get(c, new.get(c)), new.get(c, stored.get(c))) for c in {**stored, **new}}


def complete_types(value_types: dict[str, str], columns: list[str]) -> dict[str, str]:
    """A load type for every column; those without values get the type of an unknown text."""
    return {c: value_types.get(c, NO_VALUES) for c in columns}
