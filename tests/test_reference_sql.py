"""Every job with reference SQL returns the same rows as the SQL.

Runs at sf0.01 and over the small copy of the tables with nulls, repeated
rows and repeated keys (``odd``), when it is present.
"""

import os

import pytest

from nxguard.plans import generate, labelled, logs, models, names, streams
from tests.conftest import data_root
from tests.oracle import assert_same, run_sql, sql_names

MODULES = (logs, names, labelled, streams, models, generate)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(job(name)(spark, data_dir), run_sql(name, data_dir))
