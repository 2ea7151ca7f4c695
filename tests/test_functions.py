"""Hand-computed cases for the column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.functions.names import normalize_name
from aerowx.functions.scalar import date_key, hhmm, hhmm_floor_hour, numeric_like, round_ratio
from aerowx.plans.reports import cloud_label, rain_label, temperature_label, weather_code_label


def test_round_ratio_decides_on_exact_value(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_round_ratio_four_places(spark):
    df = spark.createDataFrame([(1, 3), (100005, 1000000000)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d", 4)).collect()] == [0.3333, 0.0001]


def test_hour_bucket_of_clock_values(spark):
    df = spark.createDataFrame([(5,), (59,), (100,), (1151,), (2400,), (None,)], "t long")
    assert [r[0] for r in df.select(hhmm_floor_hour("t")).collect()] == [0, 0, 100, 1100, 2400, None]


def test_date_and_clock_keys(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2019-01-09 01:00:00' AS t, DATE'2023-01-01' AS d")
    row = df.select(date_key("t"), hhmm("t"), date_key("d")).first()
    assert tuple(row) == (20190109, 100, 20230101)


def test_numeric_like_whole_text_only(spark):
    values = ["12", "-3.5", "1e3", "abc", None, " 12", "12\n", "7."]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(numeric_like("s")).collect()]
    assert got == [True, True, False, False, None, False, False, False]


def test_header_names_become_warehouse_names():
    assert normalize_name("temperature_2m (°C)") == "temperature_2m_c"
    assert normalize_name("cloud_cover (%)") == "cloud_cover_percent"
    assert normalize_name("wind_speed_10m (km/h)") == "wind_speed_10m_kmh"
    assert normalize_name("wind_direction_10m (°)") == "wind_direction_10m_deg"
    assert normalize_name("weather_code (wmo code)") == "weather_code_wmo_code"
    assert normalize_name("surface_pressure (hPa)") == "surface_pressure_hpa"
    assert normalize_name(" precipitation (mm) ") == "precipitation_mm"


def test_report_bands(spark):
    df = spark.createDataFrame([(0.0, 25, 0.0, 48), (0.05, 75, 30.0, 50), (0.1, 76, -0.1, 80),
                                (5.0, None, None, 95), (5.1, 24, 31.0, None)],
                               "p double, c long, t double, w long")
    rows = df.select(rain_label(F.col("p")), cloud_label(F.col("c")), temperature_label(F.col("t")),
                     weather_code_label(F.col("w"))).collect()
    assert [r[0] for r in rows] == ["1. Cerah/Berawan (0 mm)", None, "2. Hujan Ringan (0.1 - 5 mm)",
                                    "2. Hujan Ringan (0.1 - 5 mm)", "3. Hujan Lebat (> 5 mm)"]
    assert [r[1] for r in rows] == ["Berawan Sebagian (25-75%)", "Berawan Sebagian (25-75%)",
                                    "Mendung Total (>75%)", None, "Langit Bersih (0-25%)"]
    assert [r[2] for r in rows] == ["Normal (0-30°C)", "Normal (0-30°C)", "Beku (< 0°C)", None,
                                    "Panas (> 30°C)"]
    assert [r[3] for r in rows] == ["Kabut (Fog)", "Lainnya", "Lainnya", "Badai Petir (Thunderstorm)",
                                    "Lainnya"]
