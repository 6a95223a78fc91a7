"""Audits of the fetch log: request outcomes, account health, runs, plans, staleness.

Inputs are the request log (``fetch_requests``), the landed responses
(``api_responses``) and the connected accounts (``accounts``). Responses are
reduced to narrow per-response summaries and de-duplicated on response_id
before any join. Audits that need only statuses and times never read the
bodies; the others parse a body once and carry on with the narrow result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.functions.json import array_elements
from pacekit.operators import extract
from pacekit.sources.tables import spread_for_cpu

DAY_SECONDS = 86400


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _floor_div(c: Column, n: int) -> Column:
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, rounded down."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return _floor_div(_micros(epoch, ts), 1_000_000)


def response_status(responses: DataFrame) -> DataFrame:
    """One narrow row per distinct response: ids, status and timing (no body)."""
    return (responses
            .select("response_id", "request_id", "run_id", "account_id", "endpoint", "page",
                    "attempt", "status", "fetched_at", "landed_at", "elapsed_ms")
            .dropDuplicates(["response_id"]))


def response_summary(responses: DataFrame) -> DataFrame:
    """One narrow row per distinct response: ids, status, timing and page facts."""
    elements = array_elements("body")
    is_page = ((F.col("endpoint") == "activities") & (F.col("status") == 200)
               & elements.isNotNull())
    return (spread_for_cpu(responses)
            .select("response_id", "request_id", "run_id", "account_id", "endpoint", "page",
                    "attempt", "status", "fetched_at", "landed_at", "elapsed_ms",
                    extract.error_kind(responses).alias("error_kind"),
                    is_page.alias("is_page"),
                    F.when(is_page, F.size(elements)).alias("records"))
            .dropDuplicates(["response_id"]))


def request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    s = response_status(responses)
    per = (s.groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.max(F.struct("attempt", "response_id", "status")).alias("last"),
                F.max(F.col("status") == 200).alias("succeeded"),
                F.min(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("first_ok")))
    joined = requests.select("request_id", "planned_at").join(per, "request_id", "left")
    return joined.select(
        "request_id",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.col("last.status").alias("final_status"),
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        _floor_div(_micros(F.col("planned_at"), F.col("first_ok")), 1000).alias("success_ms"))


def account_fetch_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    s = response_status(responses)
    st = F.col("status")
    per = (s.groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("responses"),
                F.count(F.when(st == 200, 1)).alias("ok"),
                F.count(F.when(st == 429, 1)).alias("rate_limited"),
                F.count(F.when((st >= 500) & (st <= 599), 1)).alias("server_errors"),
                F.count(F.when(st == 401, 1)).alias("auth_errors"),
                F.count(F.when(st.isNull(), 1)).alias("transport_errors"),
                F.max(F.when(st == 200, F.col("fetched_at"))).alias("last_success_at")))
    reqs = requests.groupBy("account_id").agg(F.count(F.lit(1)).alias("requests"))
    out = reqs.join(per, "account_id", "left")
    counts = ["responses", "ok", "rate_limited", "server_errors", "auth_errors",
              "transport_errors"]
    return out.select("account_id", "requests",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "last_success_at")


def rate_limit_by_hour(responses: DataFrame) -> DataFrame:
    s = response_status(responses)
    return (s.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"))
            .withColumn("share", F.col("rate_limited") / F.col("responses")))


def late_landing_report(responses: DataFrame, late_seconds: int = 3600) -> DataFrame:
    s = response_status(responses)
    delay = _micros(F.col("fetched_at"), F.col("landed_at"))
    return (s.filter(delay > F.lit(late_seconds * 1_000_000))
            .select("response_id", "account_id", "endpoint", "fetched_at", "landed_at",
                    _floor_div(delay, 1_000_000).alias("delay_seconds")))


def fetch_run_audit(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: requests, answered requests, responses, failures, pages, records,
    valid and invalid records, and valid profiles.

    Activity bodies are parsed once (empty pages kept as one marker row) and
    profile bodies once; failed answers are counted from statuses, with the
    malformed 200s being the 200s that did not parse as a page or profile.
    """
    st = response_status(responses)
    status = F.col("status")
    per_status = (st.groupBy("run_id")
                  .agg(F.count(F.lit(1)).alias("responses"),
                       F.count(F.when(status.isNull() | (status != 200), 1)).alias("bad_status"),
                       F.count(F.when((F.col("endpoint") == "activities") & (status == 200), 1))
                       .alias("activity_200"),
                       F.count(F.when((F.col("endpoint") == "athlete") & (status == 200), 1))
                       .alias("athlete_200")))
    answered = (requests.join(st.select("request_id").distinct(), "request_id", "left_semi")
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("answered")))
    rows = extract.distinct_records(extract.check_activity_records(
        extract.parse_page_records(extract.activity_pages(responses), keep_empty=True)))
    element = F.col("position").isNotNull()
    per_page = (rows.groupBy("run_id")
                .agg(F.countDistinct("response_id").alias("pages"),
                     F.count(F.when(element, 1)).alias("records"),
                     F.count(F.when(element & (F.size("problems") == 0), 1))
                     .alias("valid_records"),
                     F.count(F.when(element & (F.size("problems") > 0), 1))
                     .alias("invalid_records")))
    profiles = (extract.athlete_profiles(responses).groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("profile_bodies"),
                     F.count(F.when(F.size("problems") == 0, 1)).alias("profiles")))
    runs = requests.groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"))
    out = runs
    for part in (answered, per_status, per_page, profiles):
        out = out.join(part, "run_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ["answered", "responses", "bad_status", "activity_200", "athlete_200", "pages",
          "records", "valid_records", "invalid_records", "profile_bodies", "profiles"]}
    failed = z["bad_status"] + (z["activity_200"] - z["pages"]) + \
        (z["athlete_200"] - z["profile_bodies"])
    cols = {"requests": F.col("requests"), "answered": z["answered"],
            "responses": z["responses"], "failed": failed, "pages": z["pages"],
            "records": z["records"], "valid_records": z["valid_records"],
            "invalid_records": z["invalid_records"], "profiles": z["profiles"]}
    return out.select("run_id", *[c.cast("bigint").alias(n) for n, c in cols.items()])


def resume_stopped_fetch(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests still to fetch after a stopped run, plus missing profile requests.

    A request is settled by a 200 or 401 answer, or after 3 attempts.
    """
    s = response_status(responses)
    per = (s.groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.max(F.col("status").isin(200, 401)).alias("final"),
                F.max(F.struct("attempt", "response_id", "status")).alias("last")))
    open_requests = (requests.join(per, "request_id", "left")
                     .filter(~F.coalesce("final", F.lit(False))
                             & (F.coalesce("attempts", F.lit(0)) < 3))
                     .select("request_id", "run_id", "account_id", "endpoint", "page",
                             F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                             F.col("last.status").alias("last_status")))
    by_pair = (requests.groupBy("run_id", "account_id")
               .agg(F.max(F.col("endpoint") == "activities").alias("has_pages"),
                    F.max(F.col("endpoint") == "athlete").alias("has_profile")))
    missing = (by_pair.filter(F.col("has_pages") & ~F.col("has_profile"))
               .select(F.lit(None).cast("bigint").alias("request_id"), "run_id", "account_id",
                       F.lit("athlete").alias("endpoint"), F.lit(None).cast("int").alias("page"),
                       F.lit(0).alias("attempts"), F.lit(None).cast("int").alias("last_status")))
    return open_requests.unionByName(missing)


def eligible_accounts(accounts: DataFrame, as_of: str) -> DataFrame:
    """Accounts connected at ``as_of``, not revoked, holding an activity read scope."""
    t = F.lit(as_of).cast("timestamp_ntz")
    scopes = F.transform(F.split(F.col("scopes"), ","), lambda x: F.trim(x))
    readable = (F.array_contains(scopes, "activity:read")
                | F.array_contains(scopes, "activity:read_all"))
    return accounts.filter(
        (F.col("connected_at") <= t)
        & (F.col("deauthorized_at").isNull() | (F.col("deauthorized_at") > t))
        & F.coalesce(readable, F.lit(False)))


def last_page_success(responses: DataFrame, as_of: str) -> DataFrame:
    """Per account: the latest fetched_at before ``as_of`` of a successful page."""
    t = F.lit(as_of).cast("timestamp_ntz")
    s = response_summary(responses)
    return (s.filter(F.col("is_page") & (F.col("fetched_at") < t))
            .groupBy("account_id").agg(F.max("fetched_at").alias("last_success_at")))


def plan_fetch_requests(accounts: DataFrame, responses: DataFrame,
                        as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    t = F.lit(as_of).cast("timestamp_ntz")
    last = last_page_success(responses, as_of)
    return (eligible_accounts(accounts, as_of).join(last, "account_id", "left")
            .select("account_id", "athlete_id",
                    (F.col("token_expires_at").isNull()
                     | (F.col("token_expires_at") < epoch_seconds(t)))
                    .alias("needs_token_refresh"),
                    epoch_seconds(F.col("last_success_at")).alias("after_epoch")))


def planned_requests(plan: DataFrame, run_id: int, planned_at: str,
                     per_page: int = 200, first_request_id: int = 0) -> DataFrame:
    """The request rows a run starts with: page 1 of activities and the profile."""
    base = plan.select("account_id", "after_epoch",
                       (F.lit(first_request_id) + F.monotonically_increasing_id() * 2)
                       .alias("_id"))
    pages = base.select((F.col("_id")).alias("request_id"), "account_id",
                        F.lit("activities").alias("endpoint"), F.lit(1).alias("page"),
                        F.lit(per_page).alias("per_page"), "after_epoch")
    profiles = base.select((F.col("_id") + 1).alias("request_id"), "account_id",
                           F.lit("athlete").alias("endpoint"),
                           F.lit(None).cast("int").alias("page"),
                           F.lit(None).cast("int").alias("per_page"),
                           F.lit(None).cast("bigint").alias("after_epoch"))
    return (pages.unionByName(profiles)
            .select("request_id", F.lit(run_id).cast("bigint").alias("run_id"), "account_id",
                    "endpoint", F.col("page").cast("int"), F.col("per_page").cast("int"),
                    F.col("after_epoch").cast("bigint"),
                    F.lit(planned_at).cast("timestamp_ntz").alias("planned_at")))


def stale_accounts(accounts: DataFrame, responses: DataFrame,
                   as_of: str = "2026-01-01 00:00:00", stale_days: int = 30) -> DataFrame:
    t = F.lit(as_of).cast("timestamp_ntz")
    last = last_page_success(responses, as_of)
    age = _micros(F.col("last_success_at"), t)
    return (eligible_accounts(accounts, as_of).join(last, "account_id", "left")
            .filter(F.col("last_success_at").isNull()
                    | (age > F.lit(stale_days * DAY_SECONDS * 1_000_000)))
            .select("account_id", "athlete_id", "last_success_at",
                    _floor_div(age, DAY_SECONDS * 1_000_000).alias("days_since")))


def complete_full_history_fetches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(run_id, account_id) fetches that returned an account's whole history.

    All activities requests are full-history, every page from 1 to the last
    requested came back as a page, and the last page was not full.
    """
    acts = requests.filter(F.col("endpoint") == "activities")
    plan = (acts.groupBy("run_id", "account_id")
            .agg(F.max("page").alias("last_page"),
                 F.count(F.col("after_epoch")).alias("incremental")))
    last_size = (acts.join(plan, ["run_id", "account_id"])
                 .filter(F.col("page") == F.col("last_page"))
                 .groupBy("run_id", "account_id").agg(F.min("per_page").alias("per_page")))
    pages = (response_summary(responses).filter("is_page")
             .select("response_id", "run_id", "account_id", "page", "records", "fetched_at"))
    got = (pages.join(plan, ["run_id", "account_id"])
           .filter((F.col("page") >= 1) & (F.col("page") <= F.col("last_page")))
           .groupBy("run_id", "account_id", "last_page")
           .agg(F.countDistinct("page").alias("pages_seen"),
                F.min(F.when(F.col("page") == F.col("last_page"), F.col("records")))
                .alias("last_records"),
                F.min("fetched_at").alias("first_fetched_at")))
    return (got.join(plan.select("run_id", "account_id", "incremental"),
                     ["run_id", "account_id"])
            .join(last_size, ["run_id", "account_id"])
            .filter((F.col("incremental") == 0) & (F.col("pages_seen") == F.col("last_page"))
                    & (F.col("last_records") < F.col("per_page")))
            .select("run_id", "account_id", "first_fetched_at"))


def missing_upstream(rows: DataFrame, requests: DataFrame, responses: DataFrame,
                     accounts: DataFrame) -> DataFrame:
    """(activity_id, athlete_id, evidence_run_id): rows that a later complete fetch no longer returned.

    ``rows`` holds (activity_id, athlete_id, since). A complete full-history fetch of one of
    the athlete's accounts that started after ``since`` proves the activity gone when none of
    its pages holds it; the smallest such run is the evidence. Each account has one array of
    complete fetches, and each of its activities one array of the fetches that returned it,
    so a row is compared with arrays and never multiplied by fetches.
    """
    fetches = complete_full_history_fetches(requests, responses)
    by_account = fetches.groupBy("account_id").agg(
        F.collect_list(F.struct("run_id", "first_fetched_at")).alias("fetches"))
    returned = (extract.page_record_ids(responses).join(fetches, ["run_id", "account_id"], "left_semi")
                .groupBy("account_id", F.col("record_id").alias("activity_id"))
                .agg(F.collect_set("run_id").alias("returned")))
    owned = accounts.select("account_id", "athlete_id").join(by_account, "account_id")
    without = F.filter("fetches", lambda fetch: (fetch["first_fetched_at"] > F.col("since"))
                       & ~F.array_contains(F.coalesce("returned", F.array().cast("array<bigint>")), fetch["run_id"]))
    return (rows.join(owned, "athlete_id").join(returned, ["account_id", "activity_id"], "left")
            .withColumn("evidence", F.array_min(F.transform(without, lambda fetch: fetch["run_id"])))
            .filter(F.col("evidence").isNotNull())
            .groupBy("activity_id", "athlete_id").agg(F.min("evidence").alias("evidence_run_id")))


def deleted_activity_candidates(store: DataFrame, requests: DataFrame, responses: DataFrame,
                                accounts: DataFrame) -> DataFrame:
    rows = store.select("activity_id", "athlete_id", F.col("loaded_at").alias("since")).distinct()
    return missing_upstream(rows, requests, responses, accounts)


def landed_responses(responses: DataFrame, requests: DataFrame):
    """Distinct responses checked against their requests; returns (good, quarantine)."""
    distinct = responses.dropDuplicates(["response_id"])
    req = requests.select(F.col("request_id").alias("_rid"), F.col("run_id").alias("_run"),
                          F.col("account_id").alias("_acc"), F.col("endpoint").alias("_ep"),
                          F.col("page").alias("_page"))
    joined = distinct.join(req, distinct["request_id"] == req["_rid"], "left")
    ok = (F.col("_rid").isNotNull() & (F.col("run_id") == F.col("_run"))
          & (F.col("account_id") == F.col("_acc")) & (F.col("endpoint") == F.col("_ep"))
          & F.col("page").eqNullSafe(F.col("_page")))
    reason = (F.when(F.col("_rid").isNull(), F.lit("unknown_request"))
              .otherwise(F.lit("request_mismatch")))
    marked = joined.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = marked.filter("_ok").select(*responses.columns)
    bad = marked.filter(~F.col("_ok")).select(*responses.columns, reason.alias("reason"))
    return good, bad
