"""Streams over tables that are stored as a folder of files.  The rows are made up for the test."""

from __future__ import annotations

import datetime
import glob

from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, schema_of
from aerowx.streaming import jobs

CITIES = {"origin_city": "Kestrel Bay, SE", "dest_city": "Sunmesa, AZ"}


def write(spark, path, ddl, rows):
    schema = schema_of(ddl)
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).repartition(4).write.parquet(path)


def test_streams_read_tables_stored_as_folders(spark, scratch):
    days = [datetime.date(2021, 1, 1) + datetime.timedelta(d) for d in range(40)]
    write(spark, f"{scratch}/in/flights_raw.parquet", FLIGHTS_DDL, [
        {"fl_date": d, "crs_dep_time": 905, "cancelled": 0.0, "dep_delay": 3.0, **CITIES} for d in days])
    write(spark, f"{scratch}/in/weather_hourly.parquet", WEATHER_HOURLY_DDL, [
        {"location_id": 1, "time": datetime.datetime(d.year, d.month, d.day, 9), "temperature_2m": 4.0} for d in days])
    weather = jobs.weather_stream_upsert(spark, f"{scratch}/in", f"{scratch}/weather").collect()
    assert sorted(r.time.date() for r in weather) == days
    delays = jobs.streaming_daily_city_delays(spark, f"{scratch}/in", f"{scratch}/delays").collect()
    assert sorted((r.fl_date, r.flights, r.avg_dep_delay) for r in delays) == [(d, 1, 3.0) for d in days]
    matched = jobs.live_flight_weather_match(spark, f"{scratch}/in", f"{scratch}/live").collect()
    assert sorted((r.fl_date, r.temperature_2m) for r in matched) == [(d, 4.0) for d in days]
    # Files follow the months, not the days or tasks.
    assert len(glob.glob(f"{scratch}/live/matched/**/*.parquet", recursive=True)) == 2
