"""Gold metrics worked out by hand from a few made-up trips."""

import datetime as dt

from conftest import data_dir, trips_frame, ts
from oracle_compare import multiset

from triplake import jobs
from triplake.operators import gold, silver

DAY = dt.datetime(2025, 8, 10)
TEN = dt.datetime(2025, 8, 10, 10)


def zones(spark):
    rows = [("10", " Queens", "Alpha "), ("11", "Queens", "Alpha"), ("12", None, "Beta"), ("13", "Bronx", "Old"),
            ("13", "Bronx", "New")]
    return silver.normalize_zones(spark.createDataFrame(
        [(i, b, z, "x") for i, b, z in rows], "LocationID string, Borough string, Zone string, service_zone string"))


def trips(spark):
    def trip(zone, fare=10.0, distance=2.0, **over):
        return {"PULocationID": zone, "fare_amount": fare, "trip_distance": distance, "tip_amount": 1.0,
                "tolls_amount": 0.0, "congestion_surcharge": 2.5, "cbd_congestion_fee": None, **over}
    return silver.clean_trips(trips_frame(spark, [
        trip(10), trip(11, 20.0, 4.0, RatecodeID=2, cbd_congestion_fee=0.5),  # two ids of one name
        trip(12, 5.0, congestion_surcharge=None), trip(12, 6.0, congestion_surcharge=None),  # no revenue at all
        trip(13, 8.0, passenger_count=3, tpep_pickup_datetime=ts(11, 59), tpep_dropoff_datetime=ts(12, 9)),
        trip(99, 50.0, payment_type=9),  # a zone that isn't listed
        trip(10, 30.0, 1.0, payment_type=0), trip(10, -1.0),  # a refund, which isn't clean
        trip(10, 12.0, 3.0, payment_type=None, congestion_surcharge=None)]))


def test_zone_hours(spark):
    # hour, borough, zone, trips, passengers, miles, mean miles, revenue, zone fees, tips, flat-rate trips
    want = [(TEN, "Queens", "Alpha", 4, 4, 10.0, 2.5, 13.5 + 24.0 + 33.5, 0.5, 4.0, 1),
            (TEN, None, "Beta", 2, 2, 4.0, 2.0, None, 0.0, 2.0, 0),
            (dt.datetime(2025, 8, 10, 11), "Bronx", "Old", 1, 3, 2.0, 2.0, 11.5, 0.0, 1.0, 0),
            (dt.datetime(2025, 8, 10, 11), "Bronx", "New", 1, 3, 2.0, 2.0, 11.5, 0.0, 1.0, 0)]
    assert multiset(gold.zone_hourly_metrics(trips(spark), zones(spark)).collect()) == multiset(want)


def test_payment_days(spark):
    # Codes 0 and 9 and a missing code share the unnamed group; fare per mile is a mean of ratios.
    credit = [13.5, 24.0, 11.5]
    want = [(DAY, "Credit Card", 5, sum(credit), (10 / 2 + 20 / 4 + 5 / 2 + 6 / 2 + 8 / 2) / 5),
            (DAY, None, 3, 53.5 + 33.5, (50 / 2 + 30 / 1 + 12 / 3) / 3)]
    assert multiset(gold.payment_type_metrics(trips(spark)).collect()) == multiset(want)


def test_zones_without_a_name_and_pairs(spark):
    assert [tuple(r) for r in gold.trips_without_zone(trips(spark), zones(spark)).collect()] == [(99, 1, 53.5)]
    some = trips(spark).filter("PULocationID IN (12, 13)").replace(20, 10, ["DOLocationID"])
    want = [(None, "Beta", "Queens", "Alpha", 2, 4.0, None), ("Bronx", "Old", "Queens", "Alpha", 1, 2.0, 11.5),
            ("Bronx", "New", "Queens", "Alpha", 1, 2.0, 11.5)]
    assert multiset(gold.pickup_dropoff_zone_pairs(some, zones(spark)).collect()) == multiset(want)


def test_the_trailing_window_is_anchored_on_the_latest_hour(spark):
    hours = [dt.datetime(2025, 8, 1, 9), dt.datetime(2025, 8, 1, 10), dt.datetime(2025, 8, 8, 10)]
    frame = spark.createDataFrame([(h,) for h in hours], "pickup_hour timestamp_ntz")
    assert [r[0] for r in gold.latest_hourly(frame).orderBy("pickup_hour").collect()] == hours[1:]


def test_multiset_comparison_counts_missing_and_extra_rows(spark):
    def rows(*fares):
        return trips_frame(spark, [{"fare_amount": f} for f in fares]).withColumnRenamed("source_month", "month")
    got = jobs.compare_multisets(rows(1.0, 1.0, 2.0, 3.0), rows(1.0, 2.0, 2.0, 2.0, 4.0)).first()
    assert tuple(got) == ("2025-08", 4, 5, 2, 3)


def close(rows):
    """Rows in order, sums of doubles rounded."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)


def named(spark, data):
    """Every clean trip, and the lookup rows of each zone id."""
    by_id = {}
    for z in jobs.normalize_zones(spark, data).collect():
        by_id.setdefault(z.location_id, []).append(z)
    return jobs.clean_trips(spark, data).collect(), by_id


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_dropoff_zone_hours_against_a_loop(spark):
    data, groups = data_dir("sf0.001"), {}
    rows, by_id = named(spark, data)
    for t in rows:
        for z in by_id.get(t.DOLocationID, []):
            groups.setdefault((t.dropoff_ts.replace(minute=0, second=0, microsecond=0), z.borough, z.zone), []).append(t)
    want = [(*k, len(g), total(t.passenger_count for t in g), total(t.trip_distance for t in g),
             total(t.trip_distance for t in g) / len(g), total(t.gross_revenue for t in g), total(t.tip_amount for t in g))
            for k, g in groups.items()]
    assert close(jobs.dropoff_zone_hourly_metrics(spark, data).collect()) == close(want)


def test_airport_trips_against_a_loop(spark):
    data, days = data_dir("sf0.01"), {}
    rows, by_id = named(spark, data)
    airports = {i for i, zs in by_id.items() if any(z.service_zone == "Airports" for z in zs)}
    for t in rows:
        if {t.PULocationID, t.DOLocationID} & airports:
            days.setdefault(t.pickup_ts.replace(hour=0, minute=0, second=0, microsecond=0), []).append(t)
    want = [(d, len(g), sum(t.PULocationID in airports for t in g), sum(t.DOLocationID in airports for t in g),
             sum(t.RatecodeID == 2 for t in g), total(t.gross_revenue for t in g)) for d, g in days.items()]
    assert airports and close(jobs.airport_trip_profile(spark, data).collect()) == close(want)


def test_top_zones_are_the_first_ten_of_each_day(spark):
    data, days = data_dir("sf0.01"), {}
    rows, by_id = named(spark, data)
    for t in rows:
        day = days.setdefault(t.pickup_ts.replace(hour=0, minute=0, second=0, microsecond=0), {})
        for z in by_id.get(t.PULocationID, []):
            day.setdefault((z.borough, z.zone), []).append(t)
    want = []
    for day, names in days.items():
        sums = [(total(t.gross_revenue for t in g), len(g), b, z) for (b, z), g in names.items()]
        sums.sort(key=lambda s: (s[0] is None, -round(s[0] or 0, 6), -s[1], s[2] or "", s[3] or ""))
        want += [(day, i + 1, b, z, n, r) for i, (r, n, b, z) in enumerate(sums[:10])]
    assert close(jobs.top_revenue_zones_daily(spark, data).collect()) == close(want)
