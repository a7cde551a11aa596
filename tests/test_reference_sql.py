"""Every job with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

import pytest

from loanmart.plans import jobs
from loanmart.plans.reference_sql import ORACLE_SQL

from compare import assert_same_rows, data_dir

ORDERED = {"vintage_analysis"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, ORACLE_SQL[name], ordered=name in ORDERED)
