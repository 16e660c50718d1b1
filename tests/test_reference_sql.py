"""Each report and building block against its DuckDB statement on the same
raw feeds, on the regular tables and on the copy with NULLs, repeats and
odd spellings."""

import os

import pytest

from support import compare
from transitlens import jobs
from transitlens.plans import blocks
from transitlens.plans.sql import statements

SQL = statements()


def resolve(name):
    return getattr(jobs, name, None) or getattr(blocks, name, None)


NAMES = sorted(n for n in SQL if resolve(n) is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    problems = compare(resolve(name)(spark, source), source, SQL[name])
    assert not problems, "\n".join(problems)


def test_every_statement_has_a_job():
    assert set(SQL) == set(NAMES)
