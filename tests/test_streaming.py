"""Streaming jobs stopped and resumed between arrivals equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from drylands.operators.indices import latest_status
from drylands.operators.panel import merge_versions
from drylands.sources.tables import read_table
from drylands.streaming import jobs


def _split_files(src, dst, key, parts):
    """Write a table as several files ordered by ``key``, the way rows arrive."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(dst, f"part-{i:03d}.parquet"))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals(odd_dir):
    staged = tempfile.mkdtemp(prefix="drylands-arrivals-")
    _split_files(os.path.join(odd_dir, "monthly_obs.parquet"), staged, "ingested_at", 6)
    return staged


def _feed(staged, files):
    inbox = tempfile.mkdtemp(prefix="drylands-inbox-")
    for name in files:
        os.link(os.path.join(staged, name), os.path.join(inbox, name))
    return inbox


def test_upsert_stream_survives_restart(spark, odd_dir, arrivals):
    names = sorted(os.listdir(arrivals))
    inbox = _feed(arrivals, names[:2])
    root = tempfile.mkdtemp(prefix="drylands-upsert-")
    jobs.upsert_stream(spark, inbox, root, max_files=1)
    for name in names[2:]:
        os.link(os.path.join(arrivals, name), os.path.join(inbox, name))
    got = jobs.upsert_stream(spark, inbox, root, max_files=1)
    again = jobs.upsert_stream(spark, inbox, root, max_files=1)
    want = merge_versions(None, read_table(spark, odd_dir, "monthly_obs"))
    _same(got, want)
    _same(again, want)


def test_status_stream_survives_restart(spark, odd_dir, arrivals):
    names = sorted(os.listdir(arrivals))
    inbox = _feed(arrivals, names[:3])
    root = tempfile.mkdtemp(prefix="drylands-status-")
    jobs.status_stream(spark, inbox, root, max_files=2)
    for name in names[3:]:
        os.link(os.path.join(arrivals, name), os.path.join(inbox, name))
    got = jobs.status_stream(spark, inbox, root, max_files=2)
    want = latest_status(merge_versions(None, read_table(spark, odd_dir, "monthly_obs")))
    _same(got.select(*jobs.STATUS_COLUMNS), want.select(*jobs.STATUS_COLUMNS))
