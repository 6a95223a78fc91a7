"""From landed API responses to validated, flat activity and athlete rows.

The flow is: split unusable responses off as errors, cut every successful
activities page into records, check each record's required fields, and project
the valid ones to flat rows. Parsing is a narrow transformation over the
responses. The de-duplication of re-landed responses runs on the narrow parsed
rows rather than on the raw bodies. The only other shuffle is the round-robin
spread of a scan that has fewer splits than the cluster has cores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.functions.json import (
    array_elements, exact_array_elements, is_json_object, json_type, looks_like,
    strict_options_sql, type_name_sql, variant_fields,
)
from pacekit.functions.activity import coordinate, full_name, nested_field
from pacekit.schemas import ACTIVITY_COLUMNS
from pacekit.sources.tables import spread_for_cpu

# Keys an activity record must carry, in the order the flat row uses them.
ACTIVITY_KEYS = [
    "id", "name", "athlete", "type", "start_date_local", "distance", "elapsed_time",
    "elev_high", "elev_low", "average_speed", "max_speed", "start_latlng", "end_latlng",
]
INTEGER_KEYS = ["id", "elapsed_time"]
NUMBER_KEYS = ["distance", "elev_high", "elev_low", "average_speed", "max_speed"]
STRING_KEYS = ["name", "type", "start_date_local"]
LATLNG_KEYS = ["start_latlng", "end_latlng"]

# Keys an athlete profile must carry.
PROFILE_KEYS = ["id", "firstname", "lastname"]
# Typed fields of a profile: strings kept unchanged, a boolean and a double.
PROFILE_STRING_KEYS = ["username", "firstname", "lastname", "city", "state", "country",
                       "sex", "created_at", "updated_at"]

ON_INVALID = ("fail", "quarantine", "keep")


class InvalidRecords(ValueError):
    """Raised when records fail validation and the caller asked to fail."""


# ---------------------------------------------------------------- responses

def error_kind(responses: DataFrame) -> Column:
    """Why a response cannot be parsed, or NULL when it is usable.

    'transport': no status; 'http': a status other than 200; 'malformed': a 200
    whose body is not a JSON array (activities) or object (athlete).
    """
    status, endpoint, body = F.col("status"), F.col("endpoint"), F.col("body")
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(status != 200, F.lit("http"))
        .when((endpoint == "activities") & array_elements(body).isNull(), F.lit("malformed"))
        .when((endpoint == "athlete") & ~F.coalesce(is_json_object(body), F.lit(False)),
              F.lit("malformed"))
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """One row per distinct unusable response, with its kind and message."""
    msg = variant_fields("body", ["message"])["message"]
    errors = (
        spread_for_cpu(responses
                       .select("response_id", "request_id", "run_id", "account_id", "endpoint",
                               "page", "attempt", "status", "body"))
        .withColumn("error_kind", error_kind(responses))
        .filter(F.col("error_kind").isNotNull())
        .withColumn(
            "message",
            F.when(F.coalesce(is_json_object("body"), F.lit(False))
                   & (json_type(msg) == "string"),
                   F.try_variant_get(msg, "$", "string")))
        .drop("body")
    )
    return errors.dropDuplicates(["response_id"])


def activity_pages(responses: DataFrame) -> DataFrame:
    """Successful activities pages, with their elements as JSON text (not de-duplicated)."""
    bodies = spread_for_cpu(
        responses
        .filter((F.col("endpoint") == "activities") & (F.col("status") == 200))
        .select("response_id", "request_id", "run_id", "account_id", "page", "fetched_at",
                "body"))
    return (bodies
            .select("response_id", "request_id", "run_id", "account_id", "page", "fetched_at",
                    array_elements("body").alias("elements"))
            .filter(F.col("elements").isNotNull()))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page: its 0-based position and JSON text."""
    return pages.select(
        "response_id", "request_id", "run_id", "account_id", "page", "fetched_at",
        F.posexplode("elements").alias("position", "record"))


def page_record_ids(responses: DataFrame) -> DataFrame:
    """(run_id, account_id, response_id, record_id) for page elements with an integer id.

    A light parse: only the ``id`` field of each element is read.
    """
    def id_field(e):
        return F.struct(variant_fields(e, ["id"])["id"].alias("v"))

    def integer_id(x):
        return F.when(json_type(x["v"]) == "integer", F.try_variant_get(x["v"], "$", "bigint"))

    ids = F.transform(F.transform("elements", id_field), integer_id)
    return (activity_pages(responses)
            .select("run_id", "account_id", "response_id", F.explode(ids).alias("record_id"))
            .filter(F.col("record_id").isNotNull()))


def scan_activity_pages(responses: DataFrame) -> DataFrame:
    """Split every distinct successful activities page into its elements' exact text.

    Pages whose elements re-serialise to exactly the stored body are split in
    the JVM; the rest (escaped characters, spacing, exponents) go through an
    Arrow-batched helper that cuts the source text at element boundaries.
    """
    candidates = (
        spread_for_cpu(responses
                       .filter((F.col("endpoint") == "activities") & (F.col("status") == 200))
                       .select("response_id", "run_id", "account_id", "page", "body")
                       .dropDuplicates(["response_id"]))
        .withColumn("elements", array_elements("body"))
        .filter(F.col("elements").isNotNull())
    )
    rebuilt = F.concat(F.lit("["), F.array_join("elements", ",", "null"), F.lit("]"))
    marked = candidates.withColumn("_canonical", F.coalesce(rebuilt == F.col("body"),
                                                           F.lit(False)))
    # The helper only sees the bodies that need cutting; the others pass NULL.
    exact = exact_array_elements(F.when(~F.col("_canonical"), F.col("body")))
    jvm = F.transform("elements", lambda e: F.coalesce(e, F.lit("null")))
    split = marked.select("response_id", "run_id", "account_id", "page",
                          F.when(F.col("_canonical"), jvm).otherwise(exact).alias("elements"))
    return (
        split.filter(F.col("elements").isNotNull())
        .select("response_id", "run_id", "account_id", "page",
                F.posexplode("elements").alias("position", "record"))
        .withColumn("position", F.col("position").cast("int"))
    )


# ---------------------------------------------------------------- activities

def _typed_ok(t: Column, allowed) -> Column:
    return t.isin(*allowed)


def record_parse_sql(array_sql: str) -> str:
    """SQL text that parses and types every JSON record of an array, once each.

    Three nested ``transform`` levels: parse the required fields as variants,
    take each field's variant schema, then name its JSON type. Each level reads
    the previous level's values, so no parse or schema is evaluated twice.
    The text is built here and handed to Spark in one expression.
    """
    fields = ", ".join(f"`{k}`: VARIANT" for k in ACTIVITY_KEYS)
    opts = strict_options_sql()
    level1 = (f"transform({array_sql}, e -> named_struct("
              f"'record', e, "
              f"'_obj', (CASE WHEN startswith(trim(e), '{{') AND endswith(trim(e), '}}') "
              f"THEN json_object_keys(e) END) IS NOT NULL, "
              f"'_f', from_json(e, 'struct<{fields}>', {opts})))")
    parts = ["'record', x.record", "'_obj', x._obj", "'_f', x._f"]
    parts += [f"'_s_{k}', schema_of_variant(x._f.`{k}`)" for k in ACTIVITY_KEYS]
    parts.append("'_s_athlete_id', schema_of_variant(try_variant_get(x._f.`athlete`, '$.id'))")
    for k in LATLNG_KEYS:
        parts.append(f"'_n_{k}', size(try_variant_get(x._f.`{k}`, '$', 'array<variant>'))")
        parts.append(f"'_s0_{k}', schema_of_variant(try_variant_get(x._f.`{k}`, '$[0]'))")
        parts.append(f"'_s1_{k}', schema_of_variant(try_variant_get(x._f.`{k}`, '$[1]'))")
    level2 = f"transform({level1}, x -> named_struct({', '.join(parts)}))"
    out = ["'record', y.record", "'_obj', y._obj", "'_f', y._f"]
    out += [f"'_t_{k}', {type_name_sql(f'y._s_{k}')}" for k in ACTIVITY_KEYS]
    out.append("'_athlete_id_absent', y._s_athlete_id IS NULL")
    out.append(f"'_t_athlete_id', {type_name_sql('y._s_athlete_id')}")
    for k in LATLNG_KEYS:
        out.append(f"'_n_{k}', y._n_{k}")
        out.append(f"'_t0_{k}', {type_name_sql(f'y._s0_{k}')}")
        out.append(f"'_t1_{k}', {type_name_sql(f'y._s1_{k}')}")
    return f"transform({level2}, y -> named_struct({', '.join(out)}))"


def parse_page_records(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of every page, parsed and typed exactly once.

    Parsing happens inside the array that feeds the explode, so later
    projections read the results as plain columns and never re-parse. With
    ``keep_empty`` an empty page still yields one row, with NULL position.
    """
    keep = [c for c in pages.columns if c != "elements"]
    facts = F.expr(record_parse_sql("elements"))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select(*keep, explode(facts).alias("position", "_r"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), "_r.*")


def check_activity_records(records: DataFrame) -> DataFrame:
    """Add ``problems`` (array of codes, empty when valid) and the typed values.

    Codes: 'not_object'; 'missing:K'; 'null:K' for a null athlete, coordinate
    array or name part; 'type:K' for a value of the wrong JSON type; 'short:K'
    for a coordinate array with fewer than two elements.

    ``records`` holds a ``record`` column of JSON text (one per row), or is the
    output of ``parse_page_records``.
    """
    if "_f" not in records.columns:
        keep = [c for c in records.columns if c != "record"]
        records = records.select(*keep, F.inline(F.expr(record_parse_sql("array(record)"))))
    keep = [c for c in records.columns if c != "record" and not c.startswith("_")]
    staged = records
    f = F.col("_f")

    t = {k: F.col(f"_t_{k}") for k in ACTIVITY_KEYS}
    checks = []
    for k in ACTIVITY_KEYS:
        checks.append(F.when(t[k].isNull(), F.lit(f"missing:{k}")))
    for k in INTEGER_KEYS:
        checks.append(F.when(~_typed_ok(t[k], ["integer", "null"]), F.lit(f"type:{k}")))
    for k in NUMBER_KEYS:
        checks.append(F.when(~_typed_ok(t[k], ["integer", "number", "null"]),
                             F.lit(f"type:{k}")))
    for k in STRING_KEYS:
        checks.append(F.when(~_typed_ok(t[k], ["string", "null"]), F.lit(f"type:{k}")))
    athlete_obj = t["athlete"] == "object"
    checks.append(F.when(t["athlete"] == "null", F.lit("null:athlete")))
    checks.append(F.when(~_typed_ok(t["athlete"], ["object", "null"]), F.lit("type:athlete")))
    checks.append(F.when(athlete_obj & F.col("_athlete_id_absent"), F.lit("missing:athlete.id")))
    checks.append(F.when(athlete_obj & ~F.col("_athlete_id_absent")
                         & ~_typed_ok(F.col("_t_athlete_id"), ["integer", "null"]),
                         F.lit("type:athlete.id")))
    coords = {}
    for k in LATLNG_KEYS:
        size, first, second = F.col(f"_n_{k}"), F.col(f"_t0_{k}"), F.col(f"_t1_{k}")
        numbers = first.isin("integer", "number") & second.isin("integer", "number")
        checks.append(F.when(t[k] == "null", F.lit(f"null:{k}")))
        checks.append(F.when(~_typed_ok(t[k], ["array", "null"]), F.lit(f"type:{k}")))
        checks.append(F.when((t[k] == "array") & (size < 2), F.lit(f"short:{k}")))
        checks.append(F.when((t[k] == "array") & (size >= 2) & ~numbers, F.lit(f"type:{k}")))
        ok = (t[k] == "array") & (size >= 2) & numbers
        coords[k] = (F.when(ok, coordinate(f[k], 0)), F.when(ok, coordinate(f[k], 1)))

    problems = F.when(
        ~F.col("_obj"), F.array(F.lit("not_object"))
    ).otherwise(F.filter(F.array(*checks), lambda c: c.isNotNull()))

    def typed(k, allowed, target):
        return F.when(F.col("_obj") & _typed_ok(t[k], allowed),
                      F.try_variant_get(f[k], "$", target))

    values = [
        typed("id", ["integer"], "bigint").alias("activity_id"),
        typed("name", ["string"], "string").alias("activity_name"),
        F.when(F.col("_obj") & athlete_obj & (F.col("_t_athlete_id") == "integer"),
               nested_field(f["athlete"], "$.id", "bigint")).alias("athlete_id"),
        typed("type", ["string"], "string").alias("activity_type"),
        typed("start_date_local", ["string"], "string").alias("activity_timestamp"),
        typed("distance", ["integer", "number"], "double").alias("activity_distance"),
        typed("elapsed_time", ["integer"], "bigint").alias("activity_duration_seconds"),
        typed("elev_high", ["integer", "number"], "double").alias("activity_elevation_high"),
        typed("elev_low", ["integer", "number"], "double").alias("activity_elevation_low"),
        typed("average_speed", ["integer", "number"], "double").alias("activity_avg_speed"),
        typed("max_speed", ["integer", "number"], "double").alias("activity_max_speed"),
        F.when(F.col("_obj"), coords["start_latlng"][0]).alias("activity_begin_latitude"),
        F.when(F.col("_obj"), coords["start_latlng"][1]).alias("activity_begin_longitude"),
        F.when(F.col("_obj"), coords["end_latlng"][0]).alias("activity_end_latitude"),
        F.when(F.col("_obj"), coords["end_latlng"][1]).alias("activity_end_longitude"),
    ]
    record_id = F.when(F.col("_obj") & (t["id"] == "integer"),
                       F.try_variant_get(f["id"], "$", "bigint")).alias("record_id")
    return staged.select(*keep, *values, record_id, problems.alias("problems"))


def checked_records(responses: DataFrame) -> DataFrame:
    """Every record of every page, checked and typed; re-landed pages repeat."""
    return check_activity_records(parse_page_records(activity_pages(responses)))


def activity_rows(responses: DataFrame) -> DataFrame:
    """Every record of every distinct page, checked and typed (one row per record)."""
    return distinct_records(checked_records(responses))


def distinct_records(rows: DataFrame) -> DataFrame:
    # Copies of a re-landed page are identical, so any row per (response_id,
    # position) will do; the problems travel as one string to keep the
    # aggregation hash-based.
    packed = rows.withColumn("problems", F.array_join("problems", "|"))
    return (packed.dropDuplicates(["response_id", "position"])
            .withColumn("problems", F.when(F.col("problems") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("problems", "[|]"))))


def flatten_activities(responses: DataFrame) -> DataFrame:
    """Valid activity records as flat 15-column rows, with page provenance."""
    rows = checked_records(responses)
    return (rows.filter(F.size("problems") == 0)
            .select(*ACTIVITY_COLUMNS, "response_id",
                    F.col("position").cast("int").alias("position"), "fetched_at")
            .dropDuplicates(["response_id", "position"]))


# ---------------------------------------------------------------- athletes

def athlete_profiles(responses: DataFrame) -> DataFrame:
    """Distinct successful profile responses, typed, with ``problems`` per profile."""
    keys = sorted(set(PROFILE_KEYS + PROFILE_STRING_KEYS + ["premium", "weight"]))
    base = (
        spread_for_cpu(responses
                       .filter((F.col("endpoint") == "athlete") & (F.col("status") == 200))
                       .select("response_id", "request_id", "run_id", "account_id",
                               "fetched_at", "body"))
        .filter(F.coalesce(is_json_object("body"), F.lit(False)))
        .withColumn("_f", variant_fields("body", keys))
    )
    v = {k: F.col("_f")[k] for k in keys}
    t = {k: json_type(v[k]) for k in keys}
    checks = [F.when(v[k].isNull(), F.lit(f"missing:{k}")) for k in PROFILE_KEYS]
    checks.append(F.when(t["id"] != "integer", F.lit("type:id")))
    for k in ("firstname", "lastname"):
        checks.append(F.when(t[k] == "null", F.lit(f"null:{k}")))
        checks.append(F.when(~t[k].isin("string", "null"), F.lit(f"type:{k}")))

    def typed(k, allowed, target):
        return F.when(t[k].isin(*allowed), F.try_variant_get(v[k], "$", target))

    cols = [
        "response_id", "request_id", "run_id", "account_id", "fetched_at",
        typed("id", ["integer"], "bigint").alias("athlete_id"),
        *[typed(k, ["string"], "string").alias(k) for k in PROFILE_STRING_KEYS],
        typed("premium", ["boolean"], "boolean").alias("premium"),
        typed("weight", ["integer", "number"], "double").alias("weight"),
        F.filter(F.array(*checks), lambda c: c.isNotNull()).alias("problems"),
    ]
    return base.select(*cols).dropDuplicates(["response_id"])


def flatten_athletes(responses: DataFrame) -> DataFrame:
    """Valid profiles as athlete id and full name ('first last', unchanged)."""
    return (
        athlete_profiles(responses)
        .filter(F.size("problems") == 0)
        .select("athlete_id",
                full_name(F.col("firstname"), F.col("lastname"))
                .alias("athlete_full_name"),
                "response_id", "account_id", "fetched_at")
    )


# ---------------------------------------------------------------- validation

def record_problems(responses: DataFrame) -> DataFrame:
    """One row per invalid activity record or profile and problem: the quarantine.

    Valid records go before the shuffle that removes re-landed copies.
    """
    invalid = distinct_records(checked_records(responses).filter(F.size("problems") > 0))
    return record_quarantine(invalid).unionByName(profile_quarantine(athlete_profiles(responses)))


def record_quarantine(rows: DataFrame) -> DataFrame:
    """Problem rows of checked activity records (output of ``activity_rows``)."""
    return (rows.filter(F.size("problems") > 0)
            .select("response_id", F.lit("activities").alias("endpoint"),
                    F.col("position").cast("int").alias("position"), "record_id",
                    F.explode("problems").alias("problem"), "run_id", "account_id"))


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Problem rows of typed profiles (output of ``athlete_profiles``)."""
    return (profiles.filter(F.size("problems") > 0)
            .select("response_id", F.lit("athlete").alias("endpoint"),
                    F.lit(None).cast("int").alias("position"),
                    F.col("athlete_id").alias("record_id"),
                    F.explode("problems").alias("problem"), "run_id", "account_id"))


def flat_from_rows(rows: DataFrame, keep_invalid: bool = False) -> DataFrame:
    kept = rows if keep_invalid else rows.filter(F.size("problems") == 0)
    return kept.select(*ACTIVITY_COLUMNS, "response_id",
                       F.col("position").cast("int").alias("position"), "fetched_at",
                       "account_id")


def athletes_from_profiles(profiles: DataFrame, keep_invalid: bool = False) -> DataFrame:
    kept = profiles if keep_invalid else profiles.filter(F.size("problems") == 0)
    return kept.select("athlete_id",
                       full_name(F.col("firstname"), F.col("lastname"))
                       .alias("athlete_full_name"),
                       "response_id", "account_id", "fetched_at")


def check_policy(on_invalid: str) -> str:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    return on_invalid


def validated_activities(responses: DataFrame, on_invalid: str = "fail"):
    """Flat activities under a validation policy; returns (rows, quarantine).

    'fail' raises when any record is invalid; 'quarantine' returns the valid rows
    and the problem rows; 'keep' also returns invalid records, with the values
    that could not be read set to NULL.
    """
    check_policy(on_invalid)
    rows = activity_rows(responses)
    quarantine = record_quarantine(rows)
    if on_invalid == "fail" and not quarantine.isEmpty():
        raise InvalidRecords("activity records failed validation")
    return flat_from_rows(rows, on_invalid == "keep"), quarantine


def validated_athletes(responses: DataFrame, on_invalid: str = "fail"):
    """Flat athletes under a validation policy; returns (rows, quarantine)."""
    check_policy(on_invalid)
    profiles = athlete_profiles(responses)
    quarantine = profile_quarantine(profiles)
    if on_invalid == "fail" and not quarantine.isEmpty():
        raise InvalidRecords("athlete profiles failed validation")
    return athletes_from_profiles(profiles, on_invalid == "keep"), quarantine


__all__ = [
    "ACTIVITY_KEYS", "InvalidRecords", "activity_pages", "activity_rows", "athlete_profiles",
    "check_activity_records", "error_kind", "flatten_activities", "flatten_athletes",
    "looks_like", "page_records", "record_problems", "response_errors",
    "scan_activity_pages", "validated_activities", "validated_athletes",
]
