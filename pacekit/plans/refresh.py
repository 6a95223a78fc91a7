"""Refresh jobs: landed responses -> validated tables -> atomic replacement.

``full_refresh`` replaces the whole activities and athletes tables;
``refresh_single_account`` replaces one account's rows in both. Each table is
replaced all-or-nothing and on its own, activities first: if the athletes load
fails after the activities load succeeded, the new activities stay and the old
athletes stay, and the error propagates.

Two side tables stand beside them: ``response_errors`` holds the responses that
could not be parsed, ``quarantine`` the problems of invalid records. They can be
written alone, too. Every side table is counted while it is written, and by default
anything in it stops the run before a table is replaced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacekit.operators import extract, repair
from pacekit.schemas import ACTIVITY_COLUMNS, ATHLETE_COLUMNS
from pacekit.session import new_work_dir
from pacekit.sinks import tables, versioned
from pacekit.sinks.tables import Target
from pacekit.sinks.versioned import LoadError

log = logging.getLogger("pacekit.refresh")

# Column that records which account a published row came from.
SLICE_COLUMN = "source_account_id"


class PartialFetch(LoadError):
    """Some responses failed and the caller did not allow a partial refresh."""


def _counted(df: DataFrame, path: str, condition: Column | None = None) -> tuple[DataFrame, int]:
    """Write rows to the shared work folder; return them and how many meet the condition."""
    seen = Observation()
    df.observe(seen, F.count_if(F.lit(True) if condition is None else condition).alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]


@dataclass(frozen=True)
class Parsed:
    """Responses parsed once: checked records, typed profiles and unusable responses."""

    records: DataFrame
    profiles: DataFrame
    errors: DataFrame
    invalid_records: int
    invalid_profiles: int
    failed: int

    def quarantine(self) -> DataFrame:
        """One row per invalid record or profile and problem."""
        return (extract.record_quarantine(self.records)
                .unionByName(extract.profile_quarantine(self.profiles)))


def parse_responses(responses: DataFrame) -> Parsed:
    """Parse bodies into tables in the shared work folder, counting what is invalid on the way."""
    folder = new_work_dir(responses.sparkSession, "parsed")
    invalid = F.size("problems") > 0
    records, bad_records = _counted(extract.activity_rows(responses), f"{folder}/records", invalid)
    profiles, bad_profiles = _counted(extract.athlete_profiles(responses), f"{folder}/profiles", invalid)
    errors, failed = _counted(extract.response_errors(responses), f"{folder}/errors")
    return Parsed(records, profiles, errors, bad_records, bad_profiles, failed)


# ---------------------------------------------------------------- side tables

def write_response_errors(responses: DataFrame, folder: str, allow_partial: bool = False) -> DataFrame:
    """Replace the errors table with the responses that can't be parsed; return it.

    Raises ``PartialFetch`` and keeps the old table if there are any, unless
    ``allow_partial`` is set.
    """
    errors, failed = _counted(extract.response_errors(responses),
                              f"{new_work_dir(responses.sparkSession, 'errors')}/errors")
    if failed and not allow_partial:
        raise PartialFetch(f"{failed} responses failed; nothing published")
    return _replace_side_table(errors, folder, "response_errors")


def write_quarantine(responses: DataFrame, folder: str, on_invalid: str = "fail") -> DataFrame:
    """Replace the quarantine with every problem of every invalid record and profile; return it.

    'fail' raises ``InvalidRecords`` and keeps the old table if there are any;
    'quarantine' and 'keep' write them.
    """
    extract.check_policy(on_invalid)
    problems, found = _counted(extract.record_problems(responses),
                               f"{new_work_dir(responses.sparkSession, 'quarantine')}/problems")
    if found and on_invalid == "fail":
        raise extract.InvalidRecords(f"{found} problems in the responses; nothing published")
    return _replace_side_table(problems, folder, "quarantine")


def _replace_side_table(df: DataFrame, folder: str, name: str, account_id: int | None = None) -> DataFrame:
    """Side tables keep their Spark types; only the published tables are typed by inference.

    They are small, so they are cut into buckets only once an account is refreshed alone.
    """
    target = Target.under(folder, name, SLICE_COLUMN)
    rows = df.withColumn(SLICE_COLUMN, F.col("account_id"))
    if account_id is None:
        versioned.replace_version(rows, target.root, allow_empty=True)
    else:
        versioned.replace_slice(rows, target.root, SLICE_COLUMN, account_id)
    return tables.read_table(df.sparkSession, target)


# ---------------------------------------------------------------- refresh

def refresh(responses: DataFrame, folder: str, on_invalid: str = "fail",
            allow_partial: bool = False, account_id: int | None = None) -> DataFrame:
    """Parse, validate and publish the activities and athletes tables under ``folder``.

    The side tables are replaced as well. With ``account_id`` only that account's
    rows of each table are replaced. Returns (table_name, row_count) of the rows
    published (the account's rows for a single account). With the default policies
    an invalid record or a failed response raises, and no table is touched.
    """
    spark = responses.sparkSession
    extract.check_policy(on_invalid)
    if account_id is not None:
        responses = responses.filter(F.col("account_id") == F.lit(account_id))
    parsed = parse_responses(responses)
    if on_invalid == "fail" and parsed.invalid_records:
        raise extract.InvalidRecords("activity records failed validation; nothing published")
    if on_invalid == "fail" and parsed.invalid_profiles:
        raise extract.InvalidRecords("athlete profiles failed validation; nothing published")
    if parsed.failed and not allow_partial:
        raise PartialFetch(f"{parsed.failed} responses failed; nothing published")
    _replace_side_table(parsed.errors, folder, "response_errors", account_id)
    _replace_side_table(parsed.quarantine(), folder, "quarantine", account_id)

    results = [(name, _load(rows, folder, name, account_id)) for name, rows in
               published_rows(parsed, keep_invalid=on_invalid == "keep").items()]
    for name, rows in results:
        log.info("%s: %d rows published", name, rows)
    return spark.createDataFrame(results, "table_name string, row_count bigint")


def published_rows(parsed: Parsed, keep_invalid: bool = False) -> dict[str, DataFrame]:
    """Rows of the two tables with the account, response and page element that they came from."""
    origin = [F.col("account_id").alias(SLICE_COLUMN), F.col("response_id").alias("source_response_id")]
    activities = extract.flat_from_rows(parsed.records, keep_invalid)
    athletes = extract.athletes_from_profiles(parsed.profiles, keep_invalid)
    return {"activities": activities.select(*ACTIVITY_COLUMNS, *origin, F.col("position").alias("source_position")),
            "athletes": athletes.select(*ATHLETE_COLUMNS, *origin)}


def _load(rows: DataFrame, folder: str, name: str, account_id: int | None) -> int:
    return tables.load_typed(rows, Target.under(folder, name, SLICE_COLUMN),
                             allow_empty=account_id is not None, slice_key=account_id)[1]


def recover_quarantined(responses: DataFrame, folder: str) -> DataFrame:
    """Repair what can be repaired in the quarantine and add it to the activities table, each record once.

    The table knows which page element each of its rows came from, so records that an
    earlier run added aren't added again. The quarantine keeps all other invalid records.
    Returns every recovered record with its origin and repaired keys.
    """
    spark = responses.sparkSession
    recovered, _ = _counted(repair.recover_records(responses), f"{new_work_dir(spark, 'recovered')}/records")
    target = Target.under(folder, "activities", SLICE_COLUMN)
    published = tables.read_table(spark, target, with_slice=True)
    origin = [F.col("account_id").alias(SLICE_COLUMN), F.col("response_id").alias("source_response_id"),
              F.col("position").alias("source_position")]
    new = (recovered.select(*ACTIVITY_COLUMNS, *origin)
           .join(published.select("source_response_id", "source_position"), ["source_response_id", "source_position"],
                 "left_anti").select(*published.columns))
    if not new.isEmpty():
        tables.append_table(new, target)
    remaining = extract.record_problems(responses).join(recovered, ["response_id", "position"], "left_anti")
    _replace_side_table(remaining, folder, "quarantine")
    return recovered


def published_table(spark: SparkSession, folder: str, name: str, with_origin: bool = False) -> DataFrame:
    """A refreshed table as readers see it, or with the columns on its rows' origin."""
    return tables.read_table(spark, Target.under(folder, name, SLICE_COLUMN), with_slice=with_origin)


def full_refresh(responses: DataFrame, folder: str, on_invalid: str = "fail",
                 allow_partial: bool = False) -> DataFrame:
    return refresh(responses, folder, on_invalid=on_invalid, allow_partial=allow_partial)


def refresh_single_account(responses: DataFrame, folder: str, account_id: int,
                           on_invalid: str = "fail", allow_partial: bool = False) -> DataFrame:
    return refresh(responses, folder, on_invalid=on_invalid, allow_partial=allow_partial,
                   account_id=account_id)
