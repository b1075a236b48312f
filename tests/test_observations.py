import pytest
from pyspark.sql import functions as F

from drylands.plans import observations as obs
from tests.conftest import assert_same

SIMPLE = [
    (obs.aridity_index, obs.ARIDITY_INDEX_SQL),
    (obs.aridity_zone, obs.ARIDITY_ZONE_SQL),
    (obs.crop_viability, obs.CROP_VIABILITY_SQL),
    (obs.month_encoding, obs.MONTH_ENCODING_SQL),
    (obs.latest_status, obs.LATEST_STATUS_SQL),
    (obs.station_record_span, obs.STATION_RECORD_SPAN_SQL),
    (obs.station_one_hot, obs.STATION_ONE_HOT_SQL),
    (obs.label_encoding, obs.LABEL_ENCODING_SQL),
    (obs.annual_means_job, obs.ANNUAL_MEANS_SQL),
    (obs.zone_distribution_job, obs.ZONE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", SIMPLE, ids=[j.__name__ for j, _ in SIMPLE])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_scan_canonical_matches_and_orders(spark, odd_dir):
    df = obs.scan_canonical_job(spark, odd_dir)
    assert_same(df, odd_dir, obs.SCAN_CANONICAL_SQL)
    keys = [(r.station, r.date) for r in df.select("station", "date").collect()]
    assert keys == sorted(keys)


def test_quarantine_matches_sql(spark, odd_dir):
    assert_same(obs.quarantine_observations(spark, odd_dir), odd_dir, obs.QUARANTINE_SQL)


def test_upsert_matches_sql(spark, odd_dir):
    assert_same(obs.upsert_observations(spark, odd_dir), odd_dir, obs.UPSERT_SQL)
