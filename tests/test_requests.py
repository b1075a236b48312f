from drylands.plans import requests as rq
from tests.conftest import assert_same


def test_validate_matches_sql(spark, odd_dir):
    assert_same(rq.validate_requests(spark, odd_dir), odd_dir, rq.VALIDATE_REQUESTS_SQL)
