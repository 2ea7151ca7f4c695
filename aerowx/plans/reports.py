"""Delay and cancellation reports over the city star.

Every report aggregates the fact by its surrogate keys first (partial
aggregation, so a hot airline or city is combined map-side) and only then
joins the tiny aggregated result to a dimension for labels.  Means of integer
minutes are kept as exact sums and counts until the last step, and rounded
values are decided on the exact ratio (``round_ratio``).  Output names and
label texts are the warehouse's own (Indonesian) report vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.scalar import label_ranges, round_ratio
from aerowx.operators.metrics import counted, grouped_metrics, metrics_by
from aerowx.session import reliable_checkpoint


def storm(fact_prefix: str = "origin_") -> Column:
    """Storm hour at departure: precipitation > 3 mm or 10 m wind > 35 km/h; NULL is not a storm."""
    p = F.col(f"{fact_prefix}precipitation_mm") > 3
    w = F.col(f"{fact_prefix}wind_speed_10m_kmh") > 35
    return F.coalesce(p | w, F.lit(False))


def _count_if(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def _sum_if(pred: Column, value: Column) -> Column:
    return F.sum(F.when(pred, value))


def _mean(sum_col: str, cnt_col: str) -> Column:
    return F.when(F.col(cnt_col) > 0, F.col(sum_col) / F.col(cnt_col))


def _names(agg: DataFrame, dim: DataFrame, key: str, name_cols: list[str]) -> DataFrame:
    """Joins an aggregated result (one row per key) to its dimension's label columns.

    Both sides hold at most one row per dimension key and both come out of
    a shuffle, so adaptive execution sees their exact sizes at run time and
    broadcasts the smaller one when it is under the broadcast threshold; no
    hint is needed and none is given.
    """
    return agg.join(dim.select(key, *name_cols), on=key, how="inner")


def _clear() -> Column:
    """Clear, calm and dry at departure."""
    return ((F.col("origin_precipitation_mm") == 0) & (F.col("origin_wind_speed_10m_kmh") < 10)
            & (F.col("origin_cloud_cover_percent") < 20) & (F.col("origin_snowfall_cm") == 0))


def _measures() -> dict[str, Column]:
    """What the weather reports count and add up, as one value per flight.

    A mean is kept as its exact sum and, under the same name with ``_n``, its
    count.  The prefixes ``wet``, ``clear`` and ``snow`` concern departures in
    such weather only.
    """
    minutes = {"delay": "dep_delay", "arrival": "arr_delay", "taxi": "taxi_out", "weather_delay": "delay_due_weather"}
    weather = {"": F.lit(True), "wet_": F.col("origin_precipitation_mm") > 0, "clear_": _clear(),
               "snow_": F.col("origin_snowfall_cm") > 0}
    found = {"storm_flights": counted(storm()), "storm_on_time": counted(storm() & (F.col("dep_delay") <= 0))}
    for prefix, holds in weather.items():
        found[f"{prefix}flights"] = counted(holds)
        for name, column in [*minutes.items(), ("cancelled", "cancelled")]:
            found[f"{prefix}{name}"] = F.when(holds, F.col(column))
            found[f"{prefix}{name}_n"] = counted(holds & F.col(column).isNotNull())
    return found


def _measured(rows: DataFrame, key: str, *names: str) -> DataFrame:
    measures = _measures()
    return metrics_by(rows, [key], {name: measures[name] for name in names})


def _by_name(per_key: DataFrame, dim: DataFrame, key: str, label: str, names: list[str]) -> DataFrame:
    """Sums per label of a dimension, since several keys may share one."""
    return _names(per_key, dim, key, [label]).groupBy(label).agg(*[F.sum(c).alias(c) for c in names])


STORM = ["storm_flights", "storm_on_time"]


def storm_survival_rate(fact: DataFrame, dim_airline: DataFrame, flown_only: bool = False,
                        min_flights: int = 50) -> DataFrame:
    """Per airline: storm departures, how many left on time, and the rounded on-time percent.

    Cancelled flights carry a zero-filled delay and so count as on time,
    unless ``flown_only`` removes rows whose ``cancelled`` is 1 or NULL.
    """
    rows = fact.where(storm())
    if flown_only:
        rows = rows.where(F.col("cancelled") == 0)
    return _storm_survival(_measured(rows, "airline_key", *STORM), dim_airline, min_flights)


def _storm_survival(per_airline: DataFrame, dim_airline: DataFrame, min_flights: int = 50) -> DataFrame:
    per_name = _by_name(per_airline, dim_airline, "airline_key", "airline", STORM).where(F.col("storm_flights") > min_flights)
    return (per_name.select(
        "airline",
        F.col("storm_flights").alias("total_flights_saat_badai"),
        F.col("storm_on_time").alias("on_time_flights"),
        round_ratio(F.col("storm_on_time") * 100, F.col("storm_flights")).alias("survival_rate_persen"))
        .orderBy(F.desc("survival_rate_persen"), F.asc("airline")))


CITY = ["flights", "delay", "delay_n", "wet_delay", "wet_delay_n"]


HUB = "Major Hub (Top 10%)"
NOT_HUB = "Small/Medium Airport"


def _classified(per_city: DataFrame, dim_origin_city: DataFrame, p: float = 0.9) -> DataFrame:
    cities = _by_name(per_city, dim_origin_city, "origin_city_key", "origin_city", CITY)
    # one row per city: the window spans the city table only, never the fact
    everyone = Window.partitionBy()
    threshold = F.percentile(F.col("flights"), F.lit(p)).over(everyone)
    out = cities.withColumn("threshold", threshold.cast("double"))
    return out.withColumn("tipe_bandara", F.when(F.col("flights") > F.col("threshold"), F.lit(HUB))
                          .otherwise(F.lit(NOT_HUB)))


def hub_city_classification(fact: DataFrame, dim_origin_city: DataFrame) -> DataFrame:
    """Each origin city, its flight count, the exact 90th percentile of counts and its class."""
    c = _classified(_measured(fact, "origin_city_key", *CITY), dim_origin_city)
    return c.select("origin_city", "flights", "threshold", "tipe_bandara")


def hub_resilience(fact: DataFrame, dim_origin_city: DataFrame) -> DataFrame:
    """Mean departure delay overall and in wet hours, hub cities versus the rest."""
    return _hub_resilience(_measured(fact, "origin_city_key", *CITY), dim_origin_city)


def _hub_resilience(per_city: DataFrame, dim_origin_city: DataFrame) -> DataFrame:
    g = _classified(per_city, dim_origin_city).groupBy("tipe_bandara").agg(*[F.sum(x).alias(x) for x in CITY])
    return g.select(
        "tipe_bandara",
        _mean("delay", "delay_n").alias("avg_delay_all"),
        _mean("wet_delay", "wet_delay_n").alias("avg_delay_hujan"),
        (_mean("wet_delay", "wet_delay_n") - _mean("delay", "delay_n")).alias("gap_dampak_cuaca"))


CLEAR = ["clear_flights", "clear_delay", "clear_delay_n", "clear_taxi", "clear_taxi_n"]


def clear_sky_baseline(fact: DataFrame, dim_airline: DataFrame, min_flights: int = 100) -> DataFrame:
    """Per airline: mean departure delay and taxi-out in clear, calm, dry hours."""
    return _clear_sky(_measured(fact.where(_clear()), "airline_key", *CLEAR), dim_airline, min_flights)


def _clear_sky(per_airline: DataFrame, dim_airline: DataFrame, min_flights: int = 100) -> DataFrame:
    per_name = _by_name(per_airline, dim_airline, "airline_key", "airline", CLEAR).where(F.col("clear_flights") > min_flights)
    return (per_name.select(
        "airline",
        _mean("clear_delay", "clear_delay_n").alias("baseline_delay_cerah"),
        _mean("clear_taxi", "clear_taxi_n").alias("baseline_taxi_cerah"),
        F.col("clear_flights").alias("total_flight_sample"))
        .orderBy(F.asc("baseline_delay_cerah"), F.asc("airline")))


def weather_code_label(c: Column) -> Column:
    """WMO code to description; NULL and unlisted codes (showers 80-86 too) are 'Lainnya'."""
    return label_ranges([
        ("Cerah", c == 0),
        ("Berawan", c.between(1, 3)),
        ("Kabut (Fog)", c.between(45, 48)),
        ("Gerimis/Hujan Ringan", c.between(51, 67)),
        ("Salju", c.between(71, 77)),
        ("Badai Petir (Thunderstorm)", c >= 95),
    ], default="Lainnya")


CODE = "origin_weather_code_wmo_code"


def delay_by_weather_code(fact: DataFrame) -> DataFrame:
    """Mean departure delay and cancellations per origin weather code."""
    return _weather_codes(_measured(fact, CODE, "delay", "delay_n", "cancelled"))


def _weather_codes(per_code: DataFrame) -> DataFrame:
    return (per_code.select(CODE, weather_code_label(F.col(CODE)).alias("deskripsi_cuaca"),
                            _mean("delay", "delay_n").alias("avg_delay"), F.col("cancelled").cast("long").alias("total_batal"))
            .orderBy(F.desc_nulls_first("avg_delay"), F.asc_nulls_last(CODE)))


def cloud_label(c: Column) -> Column:
    return label_ranges([
        ("Langit Bersih (0-25%)", c < 25),
        ("Berawan Sebagian (25-75%)", c.between(25, 75)),
        ("Mendung Total (>75%)", c > 75),
    ])


def _banded(fact: DataFrame) -> DataFrame:
    """The fact with its cloud, temperature and rain bands."""
    return fact.withColumns({
        "kondisi_langit_tujuan": cloud_label(F.col("dest_cloud_cover_percent")),
        "kategori_suhu": temperature_label(F.col("origin_temperature_2m_c")),
        "kondisi_hujan": rain_label(F.col("origin_precipitation_mm"))})


def arrival_delay_by_cloud(fact: DataFrame) -> DataFrame:
    """Mean arrival delay by destination cloud-cover band (NULL cover is its own group)."""
    return _clouds(_measured(_banded(fact), "kondisi_langit_tujuan", "arrival", "arrival_n"))


def _clouds(per_band: DataFrame) -> DataFrame:
    return per_band.select("kondisi_langit_tujuan", _mean("arrival", "arrival_n").alias("rata_rata_delay_kedatangan")).orderBy(
        F.desc_nulls_first("rata_rata_delay_kedatangan"), F.asc_nulls_last("kondisi_langit_tujuan"))


def temperature_label(c: Column) -> Column:
    return label_ranges([
        ("Beku (< 0°C)", c < 0),
        ("Normal (0-30°C)", c.between(0, 30)),
        ("Panas (> 30°C)", c > 30),
    ])


def delay_by_temperature(fact: DataFrame) -> DataFrame:
    """Mean departure and arrival delay by origin temperature band."""
    return _temperatures(_measured(_banded(fact), "kategori_suhu", "delay", "delay_n", "arrival", "arrival_n"))


def _temperatures(per_band: DataFrame) -> DataFrame:
    return per_band.select(
        "kategori_suhu", _mean("delay", "delay_n").alias("avg_departure_delay"),
        _mean("arrival", "arrival_n").alias("avg_arrival_delay")).orderBy(
        F.desc_nulls_first("avg_departure_delay"), F.asc_nulls_last("kategori_suhu"))


SNOW = ["snow_flights", "snow_delay", "snow_delay_n", "snow_taxi", "snow_taxi_n", "snow_cancelled"]


def snow_impact_by_airline(fact: DataFrame, dim_airline: DataFrame, min_flights: int = 50) -> DataFrame:
    """Per airline, departures in snowfall: delays, taxi-out and cancellations, rounded."""
    return _snow_impact(_measured(fact.where(F.col("origin_snowfall_cm") > 0), "airline_key", *SNOW), dim_airline, min_flights)


def _snow_impact(per_airline: DataFrame, dim_airline: DataFrame, min_flights: int = 50) -> DataFrame:
    per_name = _by_name(per_airline, dim_airline, "airline_key", "airline", SNOW).where(F.col("snow_flights") > min_flights)
    return (per_name.select(
        "airline",
        F.col("snow_flights").alias("jumlah_penerbangan_salju"),
        round_ratio("snow_delay", "snow_delay_n").alias("rata_rata_delay_menit"),
        round_ratio("snow_taxi", "snow_taxi_n").alias("rata_rata_waktu_taxi_menit"),
        F.col("snow_cancelled").cast("long").alias("jumlah_batal"),
        round_ratio(F.col("snow_cancelled") * 100, F.col("snow_flights")).alias("persentase_pembatalan"))
        .orderBy(F.desc_nulls_first("rata_rata_delay_menit"), F.asc("airline")))


def rain_label(c: Column) -> Column:
    """Precipitation band; NULL, negative and 0 < p < 0.1 fall in no band."""
    return label_ranges([
        ("1. Cerah/Berawan (0 mm)", c == 0),
        ("2. Hujan Ringan (0.1 - 5 mm)", c.between(0.1, 5)),
        ("3. Hujan Lebat (> 5 mm)", c > 5),
    ])


RAIN = ["flights", "delay", "delay_n", "weather_delay", "weather_delay_n", "taxi", "taxi_n", "cancelled", "cancelled_n"]


def delay_by_rain(fact: DataFrame) -> DataFrame:
    """Flights, rounded mean delays, taxi-out and cancellation percent by rain band."""
    return _rain(_measured(_banded(fact), "kondisi_hujan", *RAIN))


def _rain(per_band: DataFrame) -> DataFrame:
    return (per_band.select(
        "kondisi_hujan",
        F.col("flights").alias("total_penerbangan"),
        round_ratio("delay", "delay_n").alias("rata_rata_total_delay"),
        round_ratio("weather_delay", "weather_delay_n").alias("rata_rata_delay_karena_cuaca"),
        round_ratio("taxi", "taxi_n").alias("rata_rata_waktu_taxi"),
        round_ratio(F.col("cancelled") * 100, F.col("cancelled_n")).alias("persentase_pembatalan"))
        .orderBy(F.asc_nulls_last("kondisi_hujan")))


def weather_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight weather reports over the tables of a city star, each with its own columns and order.

    The fact is read once: one aggregation gives the sums of all six groupings,
    and the reports only put them into shape.  Those sums are a few thousand
    rows however large the fact is; they are kept in the checkpoint folder.
    """
    groupings = {"airline": ["airline_key"], "city": ["origin_city_key"], "code": [CODE], "cloud": ["kondisi_langit_tujuan"],
                 "temperature": ["kategori_suhu"], "rain": ["kondisi_hujan"]}
    sums = reliable_checkpoint(grouped_metrics(_banded(star["fact_flights"]), groupings, _measures()))
    by = {name: sums.where(F.col("grouped_by") == name) for name in groupings}
    airlines = star["dim_airline"]
    return {
        "storm_survival_rate": _storm_survival(by["airline"], airlines),
        "hub_resilience": _hub_resilience(by["city"], star["dim_origin_city"]),
        "clear_sky_baseline": _clear_sky(by["airline"], airlines),
        "delay_by_weather_code": _weather_codes(by["code"]),
        "arrival_delay_by_cloud": _clouds(by["cloud"]),
        "delay_by_temperature": _temperatures(by["temperature"]),
        "snow_impact_by_airline": _snow_impact(by["airline"], airlines),
        "delay_by_rain": _rain(by["rain"]),
    }


def delay_dashboard_cube(star: dict[str, DataFrame]) -> DataFrame:
    """Punctuality and cancellations for all combinations of airline, origin city, month and rain, with all subtotals.

    ``grouped_by`` names the columns that a row is grouped by; the others are NULL.
    """
    keys = ["airline", "origin_city", "month", "kondisi_hujan"]
    fact = _banded(star["fact_flights"]).withColumn("month", F.call_function("div", F.col("date_key"), F.lit(100)))
    operated = F.col("cancelled") == 0
    measures = {"flights": F.lit(1), "cancelled": counted(F.col("cancelled") == 1), "operated": counted(operated),
                "on_time": counted(operated & (F.col("dep_delay") <= 0))}
    for name in ("dep_delay", "arr_delay"):
        measures |= {name: F.when(operated, F.col(name)), f"{name}_n": counted(operated & F.col(name).isNotNull())}
    # Names join the sums per key, not the flights; several keys of one name are added up by the cube.
    by_key = metrics_by(fact, ["airline_key", "origin_city_key", *keys[2:]], measures)
    named = by_key.join(star["dim_airline"].select("airline_key", "airline"), "airline_key", "left").join(
        star["dim_origin_city"].select("origin_city_key", "origin_city"), "origin_city_key", "left")
    subsets = [[k for i, k in enumerate(keys) if chosen >> i & 1] for chosen in range(1 << len(keys))]
    cube = grouped_metrics(named, {",".join(s): s for s in subsets}, {name: F.col(name) for name in measures})
    return cube.select(
        "grouped_by", *keys, "flights", "cancelled", "operated",
        round_ratio(F.col("cancelled") * 100, F.col("flights")).alias("cancelled_pct"),
        round_ratio(F.col("on_time") * 100, F.col("operated")).alias("on_time_pct"),
        _mean("dep_delay", "dep_delay_n").alias("avg_dep_delay"), _mean("arr_delay", "arr_delay_n").alias("avg_arr_delay"))


def route_storm_delay_summary(fact: DataFrame, dim_origin_city: DataFrame,
                              dim_dest_city: DataFrame) -> DataFrame:
    """Per city pair: flights, storm departures, storm versus calm mean delay, storm cancel rate."""
    s = storm()
    per_key = fact.groupBy("origin_city_key", "dest_city_key").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(s).alias("storm_flights"),
        _sum_if(s, F.col("dep_delay")).alias("ssd"),
        _count_if(s & F.col("dep_delay").isNotNull()).alias("scd"),
        _sum_if(~s, F.col("dep_delay")).alias("csd"),
        _count_if(~s & F.col("dep_delay").isNotNull()).alias("ccd"),
        _sum_if(s, F.col("cancelled")).alias("ssc"))
    named = _names(_names(per_key, dim_origin_city, "origin_city_key", ["origin_city"]),
                   dim_dest_city, "dest_city_key", ["dest_city"])
    g = named.groupBy("origin_city", "dest_city").agg(
        *[F.sum(x).alias(x) for x in ("flights", "storm_flights", "ssd", "scd", "csd", "ccd", "ssc")])
    return g.select(
        "origin_city", "dest_city",
        F.col("flights").cast("long").alias("flights"),
        F.col("storm_flights").cast("long").alias("storm_flights"),
        _mean("ssd", "scd").alias("storm_avg_dep_delay"),
        _mean("csd", "ccd").alias("calm_avg_dep_delay"),
        F.when(F.col("storm_flights") > 0,
               F.coalesce(F.col("ssc"), F.lit(0)) / F.col("storm_flights")).alias("storm_cancel_rate"))


def airline_monthly_punctuality(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Per airline and month: flights, cancellations, operated flights, on-time share, arrival delay."""
    operated = F.col("cancelled") == 0
    dk = F.col("date_key")
    per_key = (fact.select("airline_key", "cancelled", "dep_delay", "arr_delay",
                           F.call_function("div", dk, F.lit(10000)).cast("int").alias("year"),
                           F.pmod(F.call_function("div", dk, F.lit(100)), F.lit(100)).cast("int").alias("month"))
               .groupBy("airline_key", "year", "month").agg(
                   F.count(F.lit(1)).alias("flights"),
                   F.sum("cancelled").alias("cancelled"),
                   _count_if(operated).alias("operated"),
                   _count_if(operated & (F.col("dep_delay") <= 0)).alias("on_time"),
                   _sum_if(operated, F.col("arr_delay")).alias("sa"),
                   _count_if(operated & F.col("arr_delay").isNotNull()).alias("ca")))
    g = (_names(per_key, dim_airline, "airline_key", ["airline"])
         .groupBy("airline", "year", "month")
         .agg(*[F.sum(x).alias(x) for x in ("flights", "cancelled", "operated", "on_time", "sa", "ca")]))
    return g.select(
        "airline", "year", "month",
        F.col("flights").cast("long").alias("flights"),
        F.col("cancelled").cast("long").alias("cancelled"),
        F.col("operated").cast("long").alias("operated"),
        round_ratio(F.col("on_time") * 100, F.col("operated")).alias("on_time_pct"),
        _mean("sa", "ca").alias("avg_arr_delay"))


def daily_city_disruption(fact: DataFrame, dim_origin_city: DataFrame) -> DataFrame:
    """Per origin city and day: departures, cancellations, storm departures, mean delay, peak wind."""
    per_key = fact.groupBy("origin_city_key", "date_key").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        _count_if(storm()).alias("storm_flights"),
        F.sum("dep_delay").alias("sd"), F.count("dep_delay").alias("cd"),
        F.max("origin_wind_speed_10m_kmh").alias("max_wind_kmh"))
    g = (_names(per_key, dim_origin_city, "origin_city_key", ["origin_city"])
         .groupBy("origin_city", "date_key")
         .agg(F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"),
              F.sum("storm_flights").alias("storm_flights"), F.sum("sd").alias("sd"),
              F.sum("cd").alias("cd"), F.max("max_wind_kmh").alias("max_wind_kmh")))
    return g.select(
        "origin_city", "date_key",
        F.col("flights").cast("long").alias("flights"),
        F.col("cancelled").cast("long").alias("cancelled"),
        F.col("storm_flights").cast("long").alias("storm_flights"),
        _mean("sd", "cd").alias("avg_dep_delay"),
        "max_wind_kmh")


# Caution band [a, b] of each absolute weather difference; above b is danger.
RISK_BANDS = [
    ("temp_2m_c_diff", 15, 25),
    ("surface_pressure_hpa_diff", 10, 20),
    ("wind_speed_10m_kmh_diff", 30, 50),
    ("wind_speed_100m_kmh_diff", 35, 55),
    ("dest_cloud_cover_diff", 50, 80),
]


def weather_delta_risk_bands(wide: DataFrame) -> DataFrame:
    """Grades each flight's five weather differences as safe, caution or danger by magnitude."""
    bands = []
    for name, lo, hi in RISK_BANDS:
        d = F.abs(F.col(name))
        bands.append(label_ranges([("safe", d < lo), ("caution", d.between(lo, hi)),
                                   ("danger", d > hi)]).alias(f"{name}_band"))
    return wide.select("fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time", *bands)


def weather_delay_share_by_airline(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Per airline: delay minutes by cause and the rounded percent that weather caused.

    Cause minutes are set only on flights that arrived 15 or more minutes
    late (zero-filled otherwise), so the share compares weather with the
    carrier, airspace, security and late-aircraft causes on the same flights.
    """
    causes = ["delay_due_carrier", "delay_due_weather", "delay_due_nas", "delay_due_security",
              "delay_due_late_aircraft"]
    per_key = fact.groupBy("airline_key").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("delay_due_weather") > 0).alias("weather_delayed_flights"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in causes])
    g = (_names(per_key, dim_airline, "airline_key", ["airline"])
         .groupBy("airline").agg(*[F.sum(c).alias(c) for c in ["flights", "weather_delayed_flights", *causes]]))
    total = sum((F.col(c) for c in causes[1:]), F.col(causes[0]))
    return g.select(
        "airline",
        F.col("flights").cast("long").alias("flights"),
        F.col("weather_delayed_flights").cast("long").alias("weather_delayed_flights"),
        total.cast("long").alias("cause_delay_minutes"),
        F.col("delay_due_weather").cast("long").alias("weather_delay_minutes"),
        round_ratio(F.col("delay_due_weather") * 100, total).alias("weather_share_pct"))


def _epoch_hour(day: Column, hour: Column) -> Column:
    """Hours since 1970 of an hour on a ``yyyymmdd`` day; hour 24 is the next day's first."""
    date = F.try_to_timestamp(day.cast("string"), F.lit("yyyyMMdd")).cast("date")
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.call_function("div", hour, F.lit(100))


def storm_recovery_curve(fact: DataFrame, dim_origin_city: DataFrame, weather: DataFrame) -> DataFrame:
    """Departures by hours since the last storm hour at their city: delays, taxi-out and cancellations.

    0 is during a storm; NULL stands for no storm before, or no known hour.
    Flights are added up per city and hour first, so what is matched with the
    storms grows with cities and hours, not with flights.
    """
    operated = F.col("cancelled") == 0
    hourly = metrics_by(fact.withColumn("hour", _epoch_hour(F.col("date_key"), F.col("crs_dep_time"))), ["origin_city_key", "hour"], {
        "flights": F.lit(1), "cancelled": counted(F.col("cancelled") == 1),
        "delay": F.when(operated, F.col("dep_delay")), "delay_n": counted(operated & F.col("dep_delay").isNotNull()),
        "taxi": F.when(operated, F.col("taxi_out")), "taxi_n": counted(operated & F.col("taxi_out").isNotNull())})
    stormy = (F.col("precipitation_mm") > 3) | (F.col("wind_speed_10m_kmh") > 35)
    storms = weather.where(stormy).select(F.col("location_id").alias("origin_city_key"), _epoch_hour(F.col("date"), F.col("time_hour_minute")).alias("hour"))
    storms = storms.where(F.col("hour").isNotNull()).distinct().withColumn("storm", F.col("hour"))
    # A storm in the same hour comes before the flights of that hour.
    until = Window.partitionBy("origin_city_key").orderBy("hour", F.col("storm").isNull())
    matched = hourly.unionByName(storms, allowMissingColumns=True).withColumn(
        "last_storm", F.last("storm", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, 0)))
    since = F.when(F.col("hour").isNotNull(), F.col("hour") - F.col("last_storm"))
    sums = ["flights", "cancelled", "delay", "delay_n", "taxi", "taxi_n"]
    named = matched.where(F.col("flights").isNotNull()).withColumn("hours_since_storm", since).join(
        dim_origin_city.select("origin_city_key", "origin_city"), "origin_city_key", "left")
    return metrics_by(named, ["origin_city", "hours_since_storm"], {s: F.col(s) for s in sums}).select(
        "origin_city", "hours_since_storm", "flights", "cancelled",
        _mean("delay", "delay_n").alias("avg_dep_delay"), _mean("taxi", "taxi_n").alias("avg_taxi_out"))


def airline_weather_adjusted_delay(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Per airline and kind of weather, the mean departure delay beside what all airlines had in the same circumstances.

    Circumstances are the origin city, the scheduled hour and the weather.  An
    airline did better than they would have it where its own mean is the lower.
    """
    flown = fact.where((F.col("cancelled") == 0) & F.col("dep_delay").isNotNull()).withColumns({
        "hour": F.call_function("div", F.col("crs_dep_time"), F.lit(100)), "deskripsi_cuaca": weather_code_label(F.col(CODE))})
    circumstances = ["origin_city_key", "hour", "deskripsi_cuaca"]
    own = metrics_by(flown, ["airline_key", *circumstances], {"flights": F.lit(1), "delay": F.col("dep_delay")})
    # One row per airline and circumstance; a window counts NULLs as equal.
    alike = Window.partitionBy(*circumstances)
    expected = F.col("flights") * F.sum("delay").over(alike) / F.sum("flights").over(alike)
    named = own.withColumn("expected", expected).join(dim_airline.select("airline_key", "airline"), "airline_key", "left")
    return metrics_by(named, ["airline", "deskripsi_cuaca"], {c: F.col(c) for c in ("flights", "delay", "expected")}).select(
        "airline", "deskripsi_cuaca", "flights", (F.col("delay") / F.col("flights")).alias("avg_dep_delay"),
        (F.col("expected") / F.col("flights")).alias("expected_dep_delay"))
