"""Flights and weather matched in any order of arrival.  The rows are made up for the test."""

from __future__ import annotations

import datetime
import itertools

from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, schema_of
from aerowx.streaming.jobs import file_stream
from aerowx.streaming.live_match import read_live_match, run_live_match

DAY = datetime.date(2021, 3, 1)
CITIES = {"origin_city": "Kestrel Bay, SE", "dest_city": "Sunmesa, AZ"}


def arrive(spark, folder, table, ddl, rows):
    schema = schema_of(ddl)
    rows = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_order_and_restarts_do_not_matter(spark, scratch):
    flights = [[{"fl_date": DAY, "crs_dep_time": 959, "fl_number": 1, **CITIES}] * 2,
               [{"fl_date": DAY, "crs_dep_time": 2400, "fl_number": 2, **CITIES}, {"fl_date": None, "crs_dep_time": 900, "fl_number": 3, **CITIES},
                {"fl_date": DAY, "crs_dep_time": 900, "fl_number": 4, "origin_city": "Elsewhere", "dest_city": "Sunmesa, AZ"},
                {"fl_date": DAY + datetime.timedelta(1), "crs_dep_time": 5, "fl_number": 5, **CITIES}]]
    hour = datetime.datetime(2021, 3, 1, 9)
    weather = [[{"location_id": 1, "time": hour, "temperature_2m": 4.0}, {"location_id": 0, "time": hour, "temperature_2m": 8.0}],
               [{"location_id": 1, "time": hour, "temperature_2m": 5.0}, {"location_id": 1, "time": datetime.datetime(2021, 3, 2), "temperature_2m": 6.0}]]
    want = sorted([(1, 4.0), (1, 5.0)] * 2 + [(2, None), (3, None), (5, 6.0)], key=str)
    files = [("flights_raw", FLIGHTS_DDL, f) for f in flights] + [("weather_hourly", WEATHER_HOURLY_DDL, w) for w in weather]
    for number, order in enumerate(itertools.islice(itertools.permutations(files), 0, 24, 9)):
        source, path = f"{scratch}/in{number}", f"{scratch}/out{number}"
        for table, ddl, _ in files:
            arrive(spark, source, table, ddl, [])
        for table, ddl, rows in order:  # every run is a restart
            arrive(spark, source, table, ddl, rows)
            run_live_match(*[file_stream(spark, f"{source}/{t}", "", d) for t, d in (("flights_raw", FLIGHTS_DDL), ("weather_hourly", WEATHER_HOURLY_DDL))], path)
        found = read_live_match(spark, path).collect()
        assert sorted([(r.fl_number, r.temperature_2m) for r in found], key=str) == want
        assert all((r.weather_time is None) == (r.temperature_2m is None) for r in found)
