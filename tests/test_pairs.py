import pytest
from pyspark.sql import functions as F

from tourlens import jobs
from tourlens.operators.joins import join_compare
from tourlens.plans import pairs_sql as ref

from .conftest import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.co_viewed_products, ref.CO_VIEWED_PRODUCTS_SQL),
                                     (jobs.interest_pairs, ref.INTEREST_PAIRS_SQL)], ids=["products", "interests"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("limit", [3, 100])
def test_comparison_join_with_small_and_large_lookups(spark, limit):
    left, right = spark.range(12).toDF("a"), spark.range(9).toDF("b")
    got = join_compare(left, right, F.col("a") != F.col("b"), broadcast_rows=limit).collect()
    assert len(got) == len(set(got)) == 12 * 9 - 9
