"""Each table job equals its reference SQL on the bundled data sets."""

import pytest

from niaga.operators import history_sql, reference_sql
from niaga.plans import jobs
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

ORACLES = reference_sql.ORACLES | history_sql.ORACLES
NAMES = sorted(ORACLES)
# Job functions whose name differs from the query they compute.
JOB_NAMES = {"scan_sales": "scan_sales_table"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, folder)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(folder), ORACLES[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
