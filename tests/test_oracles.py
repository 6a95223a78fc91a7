"""Every query with DuckDB SQL gives the same rows as that SQL, on two table folders."""

import pytest

from compare import assert_same
from pacekit.oracles import oracle_queries
from pacekit.plans import api_reports, loads, maintenance, parsing, store_reports
from pacekit.session import new_work_dir
from pacekit.sinks import tables, versioned
from pacekit.sources.tables import read_table

MODULES = [parsing, store_reports, maintenance, api_reports, loads]
ORACLES = oracle_queries()


def published(spark, folder):
    target = tables.Target.under(new_work_dir(spark, "test"), "activities")
    versioned.replace_version(read_table(spark, folder, "activity_store"), target.root)
    return target


def dedupe(spark, folder):
    return maintenance.dedupe_published_table(spark, published(spark, folder))


def purge(spark, folder):
    target = published(spark, folder)
    maintenance.purge_published_tables(spark, read_table(spark, folder, "accounts"), [target])
    return tables.read_table(spark, target)


ON_TARGETS = {"dedupe_activity_store": dedupe, "purge_deauthorized_athletes": purge}


def job(name):
    if name in ON_TARGETS:
        return ON_TARGETS[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(job(name)(spark, sf001), ORACLES[name], sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_odd(spark, odd, name):
    assert_same(job(name)(spark, odd), ORACLES[name], odd)
