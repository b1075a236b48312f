"""Tables that jobs leave behind: where they lie, what merges rewrite, and what happens without training months."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from drylands.operators.panel import accepted, merge_versions, quarantine
from drylands.plans import observations
from drylands.session import table_dir
from drylands.sources.canonical import load_canonical_csv, merge_into_store, read_current
from drylands.sources.tables import CANONICAL_COLUMNS, read_table
from tests.conftest import rows_of


def test_merges_rewrite_only_what_changes(spark, odd_dir, tmp_path):
    store, obs = str(tmp_path / "store"), read_table(spark, odd_dir, "monthly_obs")
    written = merge_into_store(spark, store, obs)
    assert len(written) > 5 and merge_into_store(spark, store, obs.filter("year < 1990")) == []
    want = rows_of(merge_versions(None, obs).collect())
    assert rows_of(read_current(spark, store).collect()) == want
    # A correction of one month, and what a merge lost in the middle of its write leaves behind.
    one = read_current(spark, store).orderBy("station", "year", "month").limit(1)
    later = one.withColumns({"ingested_at": F.lit("2030-01-01").cast("timestamp"), "precip_sum": F.lit(77.0)})
    os.rename(str(tmp_path / "store" / "merges"), str(tmp_path / "store" / "hidden"))
    merge_into_store(spark, store, obs)
    for part in glob.glob(str(tmp_path / "store" / "merges" / "*.parquet")):
        os.rename(part, str(tmp_path / "broken_off"))
    for part in glob.glob(str(tmp_path / "store" / "hidden" / "*.parquet")):
        os.rename(part, str(tmp_path / "store" / "merges" / "first.parquet"))
    assert rows_of(read_current(spark, store).collect()) == want
    assert len(merge_into_store(spark, store, later)) == 1
    now = rows_of(read_current(spark, store).collect())
    assert len(now) == len(want) and len(set(now) - set(want)) == 1


def test_accepted_rows_pass_unchanged(spark, odd_dir):
    obs, stations = read_table(spark, odd_dir, "monthly_obs"), read_table(spark, odd_dir, "stations")
    kept, dropped = accepted(obs, stations), quarantine(obs, stations)
    assert kept.columns == obs.columns and kept.count() + dropped.count() == obs.count()
    assert kept.exceptAll(obs).isEmpty() and kept.filter(F.isnan("temp_avg")).count() > 0
    observations.quarantine_observations(spark, odd_dir)
    assert spark.read.parquet(table_dir(spark, odd_dir, "accepted")).count() == kept.count()


def test_csv_files_are_checked_one_by_one(spark, tmp_path):
    header = ",".join(reversed(CANONICAL_COLUMNS))
    (tmp_path / "a.csv").write_text(f'"odd\nname",{header}\nx,1.5,2,3,4,5,2001,A1\n')  # canonical columns, last one first
    (tmp_path / "b.csv").write_text(f"{','.join(CANONICAL_COLUMNS)}\nB1,2001,5,4,3,2,1.5\n")
    rows = load_canonical_csv(spark, str(tmp_path)).collect()
    assert {(r.station, r.year, r.month, r.precip_sum) for r in rows} == {("A1", 2001, 5, 1.5), ("B1", 2001, 5, 1.5)}
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="empty.csv lacks"):
        load_canonical_csv(spark, str(tmp_path))


def test_station_positions_are_ints(spark, odd_dir):
    assert dict(observations.station_one_hot(spark, odd_dir).dtypes)["position"] == "int"
