"""Daily series split by a dimension: zone, borough, base, hub, airport, station.

Every breakdown aggregates before it joins: trips are first counted per (day,
zone id), and only those partial counts meet the 265-row zone lookup.  Grouping uses map-side partial aggregation, so a zone or base that
holds a large share of all rows adds one partial row per task, not a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.functions.dates import Period, parse_mdy_date, parse_pickup_time, text_date_prefilter
from citypulse.operators.counters import DEVICE_KEY, counter_deltas, plausible
from citypulse.operators.events import NYC_HUBS, clean_code, touches
from citypulse.plans.series import (
    LONG_BASELINE,
    LONG_CURRENT,
    PLAUSIBLE_HIGH,
    PLAUSIBLE_LOW,
    TRIPS_BASELINE,
    TRIPS_CURRENT,
    flight_days,
    hire_pickups,
    reading_deltas,
    ridership_daily,
    timed_readings,
)
from citypulse.sources.tables import read_table


def zones(spark: SparkSession, tables: str) -> DataFrame:
    """The zone lookup (one row per zone id).

    Joins to it carry no broadcast hint: Spark broadcasts it when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
    shuffle join otherwise, so a grown lookup cannot exhaust executor memory.
    """
    return read_table(spark, tables, "taxi_zones").select("location_id", "borough", "zone")


def taxi_daily_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Taxi trips and mean passengers per pickup date and pickup zone, over the whole table."""
    y = read_table(spark, tables, "yellow_trips").select("tpep_pickup_datetime", "passenger_count", "pu_location_id")
    t = y.withColumn("pickup_date", F.to_date(parse_pickup_time("tpep_pickup_datetime"))).where(
        F.col("pickup_date").isNotNull()
    )
    return t.groupBy("pickup_date", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("passengers_mean")
    )


def taxi_daily_by_borough(spark: SparkSession, tables: str) -> DataFrame:
    """Taxi trips per pickup date and pickup borough, March to June 2020."""
    y = read_table(spark, tables, "yellow_trips").select("tpep_pickup_datetime", "passenger_count", "pu_location_id")
    per_zone = _pickups_with_zone(y, TRIPS_CURRENT)
    counted = per_zone.groupBy("pickup_date", "pu_location_id").agg(F.count(F.lit(1)).alias("n"))
    z = zones(spark, tables)
    joined = counted.join(z, counted["pu_location_id"] == z["location_id"], "left")
    return joined.groupBy("pickup_date", "borough").agg(F.sum("n").cast("bigint").alias("trips"))


def _pickups_with_zone(yellow: DataFrame, period: Period) -> DataFrame:
    text = F.col("tpep_pickup_datetime")
    df = yellow.where(text_date_prefilter(text, period)).withColumn("pickup_date", F.to_date(parse_pickup_time(text)))
    return df.where(period.contains("pickup_date"))


def fhv_daily_by_base(spark: SparkSession, tables: str) -> DataFrame:
    """For-hire trips per pickup date and dispatching base (trimmed, upper case), March to June 2020."""
    f = read_table(spark, tables, "fhv_trips").select("pickup_datetime", "dispatching_base_num")
    t = hire_pickups(f, [TRIPS_CURRENT])
    return t.groupBy("pickup_date", clean_code("dispatching_base_num").alias("base")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def fhv_zone_missing_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of for-hire trips per pickup date with no pickup zone, March to June 2020."""
    f = read_table(spark, tables, "fhv_trips").select("pickup_datetime", "pu_location_id")
    t = hire_pickups(f, [TRIPS_CURRENT])
    g = t.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("pu_location_id").isNull()).alias("missing")
    )
    return g.withColumn("share", F.col("missing") / F.col("trips"))


def _movements(flights: DataFrame, period: Period, clean: bool) -> DataFrame:
    """One row per (flight, end): (flight_date, code, is_departure)."""
    f = flight_days(flights.select("day", "origin", "destination"), [period])
    o = clean_code("origin") if clean else F.col("origin")
    d = clean_code("destination") if clean else F.col("destination")
    ends = f.select(
        "flight_date",
        F.explode(F.array(F.struct(o.alias("code"), F.lit(True).alias("dep")), F.struct(d.alias("code"), F.lit(False).alias("dep")))).alias("e"),
    )
    return ends.select("flight_date", F.col("e.code").alias("code"), F.col("e.dep").alias("dep")).where(
        F.col("code").isNotNull()
    )


def _per_code(m: DataFrame, out: str) -> DataFrame:
    return m.groupBy(F.col("flight_date").alias("date"), F.col("code").alias(out)).agg(
        F.count_if("dep").alias("departures"), F.count_if(~F.col("dep")).alias("arrivals")
    )


def flights_daily_by_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Departures from and arrivals at each of KJFK, KLGA and KEWR per date, March to October 2020."""
    m = _movements(read_table(spark, tables, "flight_list"), LONG_CURRENT, clean=False)
    return _per_code(m.where(F.col("code").isin(list(NYC_HUBS))), "hub")


def flights_daily_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    """Departures and arrivals per date and airport code (trimmed, upper case), March to October 2020."""
    m = _movements(read_table(spark, tables, "flight_list"), LONG_CURRENT, clean=True)
    return _per_code(m, "airport")


def top_hub_routes_monthly(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """Per month of March to October 2019 and 2020, the ``top`` busiest routes out of the three hubs.

    Ranking runs per (year, month) over that month's route counts, which are
    bounded by the number of distinct destinations.
    """
    f = flight_days(read_table(spark, tables, "flight_list").select("day", "origin", "destination"), [LONG_BASELINE, LONG_CURRENT])
    routes = f.where(F.col("origin").isin(list(NYC_HUBS)) & F.col("destination").isNotNull())
    counted = routes.groupBy(
        F.year("flight_date").alias("year"), F.month("flight_date").alias("month"), "origin", "destination"
    ).agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("flights"), "origin", "destination")
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("year", "month", "rank", "origin", "destination", "flights")


def taxi_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean taxi trips per pickup hour per day, for each month March to June of 2019 and 2020."""
    y = read_table(spark, tables, "yellow_trips").select("tpep_pickup_datetime")
    text = F.col("tpep_pickup_datetime")
    periods = [TRIPS_BASELINE, TRIPS_CURRENT]
    pre = y.where(text_date_prefilter(text, periods[0]) | text_date_prefilter(text, periods[1]))
    # The hour is read from the text itself, so no session time zone can move it.
    ts = pre.select(
        F.to_date(parse_pickup_time(text)).alias("d"), F.substring(text, 12, 2).cast("int").alias("hour")
    )
    kept = ts.where(periods[0].contains("d") | periods[1].contains("d"))
    per_day_hour = kept.groupBy("d", "hour").agg(F.count(F.lit(1)).alias("n"))
    ym = per_day_hour.select(F.year("d").alias("year"), F.month("d").alias("month"), "d", "hour", "n")
    first = F.row_number().over(Window.partitionBy("d").orderBy("hour")) == 1  # one row for each day
    trips = ym.withColumn("_day", first.cast("int")).groupBy("year", "month", "hour").agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("_day").alias("_days")
    )
    out = trips.withColumn("days", F.sum("_days").over(Window.partitionBy("year", "month")))
    return out.select(
        "year", "month", "hour", "trips", "days", (F.col("trips") / F.col("days")).alias("mean_per_day")
    )


def taxi_zone_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup zone, taxi trips in March to June 2020 as a share of March to June 2019."""
    y = read_table(spark, tables, "yellow_trips").select("tpep_pickup_datetime", "pu_location_id")
    text = F.col("tpep_pickup_datetime")
    pre = y.where(text_date_prefilter(text, TRIPS_BASELINE) | text_date_prefilter(text, TRIPS_CURRENT))
    t = pre.withColumn("d", F.to_date(parse_pickup_time(text)))
    t = t.where(TRIPS_BASELINE.contains("d") | TRIPS_CURRENT.contains("d"))
    counted = t.groupBy("pu_location_id").agg(
        F.count_if(TRIPS_BASELINE.contains("d")).alias("trips2019"),
        F.count_if(TRIPS_CURRENT.contains("d")).alias("trips2020"),
    )
    z = zones(spark, tables)
    j = counted.join(z, counted["pu_location_id"] == z["location_id"], "left")
    return j.select(
        "pu_location_id", "borough", "zone", "trips2019", "trips2020",
        F.try_divide(F.col("trips2020").cast("double"), F.col("trips2019")).alias("share"),
    )


def ridership_daily_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Turnstile entries per date, station and line, March to October 2020."""
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"), "entries", ["station", "linename"], [LONG_CURRENT])
    kept = plausible(d.where(LONG_CURRENT.contains("reading_date")), "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    return kept.groupBy(F.col("reading_date").alias("date"), "station", "linename").agg(
        F.sum("delta").alias("entries")
    )


def ridership_exits_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Turnstile exits per date, March to October of 2019 and 2020, by the entries method."""
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"), "exits", periods=[LONG_BASELINE, LONG_CURRENT])
    in_periods = LONG_BASELINE.contains("reading_date") | LONG_CURRENT.contains("reading_date")
    kept = plausible(d.where(in_periods), "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    return kept.groupBy(F.col("reading_date").alias("date")).agg(F.sum("delta").alias("exits"))


def ridership_vs_reported(spark: SparkSession, tables: str) -> DataFrame:
    """Computed daily 2020 turnstile entries next to the published subway ridership, with their ratio."""
    computed = ridership_daily(read_table(spark, tables, "turnstile_readings"), LONG_CURRENT).select(
        "date", F.col("count").alias("computed")
    )
    rep = read_table(spark, tables, "ridership_reported").select(
        parse_mdy_date("date").alias("date"), F.col("subway_ridership").alias("reported")
    )
    rep = rep.where(LONG_CURRENT.contains("date"))
    j = computed.join(rep, "date", "full")
    return j.select(
        "date", "computed", "reported",
        F.when(F.col("reported") != 0, F.try_divide(F.col("computed").cast("double"), F.col("reported"))).alias("ratio"),
    )


def hub_share_of_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of March to October 2019 and 2020: all tracked flights, those touching a hub, and the share.

    Separates a collapse at the three hubs from a general loss of air traffic:
    a falling share means the hubs lost more than the tracked traffic as a
    whole.  One scan and one partially aggregated group per day.
    """
    f = flight_days(read_table(spark, tables, "flight_list").select("day", "origin", "destination"), [LONG_BASELINE, LONG_CURRENT])
    g = f.groupBy(F.col("flight_date").alias("date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(touches(["origin", "destination"], NYC_HUBS)).alias("hub_flights"),
    )
    return g.withColumn("share", F.col("hub_flights") / F.col("flights"))


def station_recovery_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, March to October 2020 entries as a share of March to October 2019, ranked.

    Rank 1 is the station that kept the largest share of its 2019 entries;
    stations without 2019 entries have no share and rank last.  Deltas are
    summed per station before ranking, so the ranking step sees one row per
    station, a set bounded by the size of the subway system, not by the
    number of readings.
    """
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"), "entries", ["station"], [LONG_BASELINE, LONG_CURRENT])
    in_periods = LONG_BASELINE.contains("reading_date") | LONG_CURRENT.contains("reading_date")
    kept = plausible(d.where(in_periods), "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    per_station = kept.groupBy("station").agg(
        F.sum(F.when(LONG_BASELINE.contains("reading_date"), F.col("delta")).otherwise(0)).alias("entries2019"),
        F.sum(F.when(LONG_CURRENT.contains("reading_date"), F.col("delta")).otherwise(0)).alias("entries2020"),
    )
    shared = per_station.withColumn(
        "share", F.when(F.col("entries2019") > 0, F.col("entries2020") / F.col("entries2019"))
    )
    w = Window.orderBy(F.desc_nulls_last("share"), "station")
    return shared.select(
        F.row_number().over(w).alias("rank"), "station", "entries2019", "entries2020", "share"
    )


def fhv_base_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per dispatching base (trimmed, upper case), for-hire trips in March to June 2020 as a share of March to June 2019.

    Shows which for-hire operators kept running.  Bases absent in 2019 have no
    share.  One scan of both periods and one partially aggregated group per base.
    """
    f = read_table(spark, tables, "fhv_trips").select("pickup_datetime", "dispatching_base_num")
    t = hire_pickups(f, [TRIPS_BASELINE, TRIPS_CURRENT])
    counted = t.groupBy(clean_code("dispatching_base_num").alias("base")).agg(
        F.count_if(TRIPS_BASELINE.contains("pickup_date")).alias("trips2019"),
        F.count_if(TRIPS_CURRENT.contains("pickup_date")).alias("trips2020"),
    )
    return counted.withColumn(
        "share", F.when(F.col("trips2019") > 0, F.col("trips2020") / F.col("trips2019"))
    )


def station_recovery_month(spark: SparkSession, tables: str, threshold: float = 0.5, from_month: int = 5) -> DataFrame:
    """Per station, the first 2020 month from ``from_month`` on whose entries reach ``threshold`` of the same 2019 month.

    Dates recovery rather than ranking it: ``recovery_month`` is NULL for a
    station that never got back to the threshold by October, and ``share`` is
    its entries in that month as a share of 2019.  ``months_compared`` counts
    the months from ``from_month`` with 2019 entries to compare against.
    Increments are summed per (station, month) before the per-station step.
    """
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"), "entries", ["station"], [LONG_BASELINE, LONG_CURRENT])
    in_periods = LONG_BASELINE.contains("reading_date") | LONG_CURRENT.contains("reading_date")
    kept = plausible(d.where(in_periods), "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    monthly = kept.groupBy("station", F.month("reading_date").alias("month")).agg(
        F.sum(F.when(LONG_BASELINE.contains("reading_date"), F.col("delta")).otherwise(0)).alias("e2019"),
        F.sum(F.when(LONG_CURRENT.contains("reading_date"), F.col("delta")).otherwise(0)).alias("e2020"),
    )
    compared = (F.col("month") >= from_month) & (F.col("e2019") > 0)
    share = F.col("e2020") / F.col("e2019")
    reached = F.when(compared & (share >= threshold), F.struct(F.col("month"), share.alias("share")))
    per_station = monthly.groupBy("station").agg(
        F.count_if(compared).alias("months_compared"), F.min(reached).alias("_first")
    )
    return per_station.select(
        "station",
        "months_compared",
        F.col("_first.month").alias("recovery_month"),
        F.col("_first.share").alias("share"),
    )


def _whole_weeks(*periods: Period) -> list[int]:
    """Numbers of the ISO weeks of which every period holds all seven days."""
    whole = []
    for p in periods:
        days = Counter((p.start + timedelta(n)).isocalendar().week for n in range((p.end - p.start).days + 1))
        whole.append({week for week, n in days.items() if n == 7})
    return sorted(set.intersection(*whole))


def borough_weekly_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup borough and ISO week, March to June 2020 taxi trips as a share of the same-numbered 2019 week.

    Trips are counted per (date, zone id) first, so only those partial counts
    meet the zone lookup; weeks are then summed per borough.  Only weeks that lie
    wholly within the period in both years are reported.
    """
    y = read_table(spark, tables, "yellow_trips").select("tpep_pickup_datetime", "pu_location_id")
    text = F.col("tpep_pickup_datetime")
    pre = y.where(text_date_prefilter(text, TRIPS_BASELINE) | text_date_prefilter(text, TRIPS_CURRENT))
    t = pre.withColumn("d", F.to_date(parse_pickup_time(text)))
    t = t.where(TRIPS_BASELINE.contains("d") | TRIPS_CURRENT.contains("d"))
    counted = t.groupBy("d", "pu_location_id").agg(F.count(F.lit(1)).alias("n"))
    z = zones(spark, tables)
    joined = counted.join(z, counted["pu_location_id"] == z["location_id"], "left")
    weekly = joined.groupBy("borough", F.weekofyear("d").alias("week")).agg(
        F.sum(F.when(F.year("d") == TRIPS_CURRENT.year, F.col("n")).otherwise(0)).cast("bigint").alias("current"),
        F.sum(F.when(F.year("d") == TRIPS_BASELINE.year, F.col("n")).otherwise(0)).cast("bigint").alias("baseline"),
    )
    return weekly.where(F.col("week").isin(_whole_weeks(TRIPS_BASELINE, TRIPS_CURRENT))).select(
        "borough", "week", "current", "baseline",
        F.when(F.col("baseline") != 0, F.col("current") / F.col("baseline")).alias("ratio"),
    )


def hub_route_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per route out of KJFK, KLGA and KEWR, March to October 2020 flights as a share of March to October 2019.

    Shows which connections were cut and which held; codes are compared without
    case and surrounding blanks.  Routes flown only in
    2020 have no share.  One scan of both periods, one partial aggregate per route.
    """
    f = flight_days(read_table(spark, tables, "flight_list").select("day", "origin", "destination"), [LONG_BASELINE, LONG_CURRENT])
    f = f.withColumns({"origin": clean_code("origin"), "destination": clean_code("destination")})
    routes = f.where(F.col("origin").isin(list(NYC_HUBS)) & F.col("destination").isNotNull())
    counted = routes.groupBy("origin", "destination").agg(
        F.count_if(LONG_BASELINE.contains("flight_date")).alias("flights2019"),
        F.count_if(LONG_CURRENT.contains("flight_date")).alias("flights2020"),
    )
    return counted.withColumn(
        "share", F.when(F.col("flights2019") > 0, F.col("flights2020") / F.col("flights2019"))
    )


def _wall_clock_seconds(time: Column) -> Column:
    return F.unix_date(F.to_date(time)).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def ridership_hourly_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Turnstile entries per clock hour, March to October of both years.

    Each plausible increment is spread evenly over the time since the device's
    previous reading, so an hour gets its part even when the device reports later.
    """
    readings = timed_readings(read_table(spark, tables, "turnstile_readings"))
    deltas = counter_deltas(readings, DEVICE_KEY, "reading_time", "entries", since="since")
    kept = plausible(deltas, "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    kept = kept.where(_in_either(lambda p: (F.to_date("since") <= p.end) & (F.to_date("reading_time") >= p.start)))
    kept = kept.select("delta", _wall_clock_seconds(F.col("since")).alias("start"), _wall_clock_seconds(F.col("reading_time")).alias("end"))
    first = F.floor(F.col("start") / 3600)
    hours = F.sequence(first, F.greatest(first, F.floor((F.col("end") - 1) / 3600)))
    spread = kept.withColumn("clock", F.explode(hours))
    covered = F.least("end", (F.col("clock") + 1) * 3600) - F.greatest("start", F.col("clock") * 3600)
    part = F.when(F.col("end") > F.col("start"), F.col("delta") * covered / (F.col("end") - F.col("start"))).otherwise(F.col("delta"))
    per_hour = spread.groupBy("clock").agg(F.sum(part).alias("entries"))
    dated = per_hour.select(
        F.date_from_unix_date(F.floor(F.col("clock") / 24).cast("int")).alias("date"), F.pmod("clock", F.lit(24)).cast("int").alias("hour"), "entries"
    )
    return dated.where(_in_either(lambda p: p.contains("date")))


def _in_either(test: Callable[[Period], Column]) -> Column:
    return test(LONG_BASELINE) | test(LONG_CURRENT)
