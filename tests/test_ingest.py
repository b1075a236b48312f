from drylands.plans import ingest
from tests.conftest import assert_same, duck


def test_harmonize_matches_sql(spark, odd_dir):
    assert_same(ingest.harmonize_columns(spark, odd_dir), odd_dir, ingest.HARMONIZE_COLUMNS_SQL)


def test_reject_matches_sql(spark, odd_dir):
    assert_same(ingest.reject_station_files(spark, odd_dir), odd_dir, ingest.REJECT_STATION_FILES_SQL)


def test_ingest_matches_sql(spark, odd_dir):
    assert_same(ingest.ingest_station_files(spark, odd_dir), odd_dir, ingest.INGEST_STATION_FILES_SQL)


def test_ingest_and_clean_keeps_rows_and_flags(spark, odd_dir):
    out = ingest.ingest_and_clean(spark, odd_dir).toPandas()
    raw = duck(odd_dir, ingest.INGEST_STATION_FILES_SQL)
    assert len(out) == len(raw)
    assert out.precip_sum.dropna().between(0, 500).all()
    assert out.temp_avg.dropna().between(-15, 40).all()
    n_null = sum(1 for r in raw if r[3] is None)
    assert int(out.imputed_temp_avg.sum()) == n_null
    assert out.columns.tolist()[:3] == ["station", "year", "month"]


def test_header_normalisation(spark):
    # Made-up file headers covering padding, case and alias priority.
    files = spark.createDataFrame(
        [(1, "WS1.csv", [" YEAR ", "Mon ", "Temperature Avg", "TMAX", "t_min", "Rain", "precip"]),
         (2, "WS2.xlsx", ["yr", "month", "tavg", "max_temp", "min_temp", "Rainfall (mm)"])],
        "file_id long, file_name string, header array<string>")
    from drylands.sources.station_files import harmonize_columns
    m = {(r.file_id, r.canonical): (r.source_header, r.position)
         for r in harmonize_columns(files).collect()}
    assert m[(1, "year")] == (" YEAR ", 1)
    assert m[(1, "month")] == ("Mon ", 2)
    assert m[(1, "temp_avg")] == ("Temperature Avg", 3)
    assert m[(1, "precip_sum")] == ("precip", 7)
    assert m[(2, "precip_sum")] == (None, None)
