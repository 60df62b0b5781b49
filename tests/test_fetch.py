import json

from pyspark.sql import functions as F

from stratocast.operators import payloads as pay
from stratocast.sources.fetch import fetch_payloads, request_for


def _fake_transport(request):
    # Made-up provider behaviour for the test: one good place, one rate-limited, one broken transport.
    if request["location"].startswith("Good"):
        body = {
            "current": {
                "temperature_2m": request["latitude"],
                "apparent_temperature": 1,
                "relative_humidity_2m": 50,
                "wind_speed_10m": 3.5,
                "precipitation": 0,
                "weather_code": 61,
            },
            "daily": {"temperature_2m_min": [0.5], "temperature_2m_max": [9], "weather_code": [61]},
        }
        assert request["timeout"] == 15.0 and request["params"]["timezone"] == "auto"
        return 200, json.dumps(body), None
    if request["location"].startswith("Busy"):
        return 429, None, "HTTP 429: Too Many Requests"
    raise TimeoutError("read timed out")


def test_request_carries_the_variables():
    req = request_for({"location": "A, b", "latitude": 1.5, "longitude": -2.0})
    assert req["params"]["latitude"] == 1.5 and "weather_code" in req["params"]["current"]
    assert "temperature_2m_min" in req["params"]["daily"]


def test_every_location_lands_one_row_and_flows_into_ingest(spark):
    locations = spark.createDataFrame(
        [("Good, One", 12.5, 1.0), ("Busy, Two", 3.0, 4.0), ("Down, Three", 5.0, 6.0)], "location string, latitude double, longitude double"
    )
    landed = fetch_payloads(locations, transport=_fake_transport, partitions=2).cache()
    rows = {r.location: r for r in landed.collect()}
    assert set(rows) == {"Good, One", "Busy, Two", "Down, Three"}
    assert rows["Busy, Two"].http_status == 429
    assert rows["Down, Three"].http_status is None and "timed out" in rows["Down, Three"].error
    assert all(r.landed_at >= r.fetched_at for r in rows.values())
    assert landed.select(F.countDistinct("payload_id")).first()[0] == 3
    flat = pay.flatten_payloads(landed).collect()
    assert [(r.location, r.temperature_c, r.conditions) for r in flat] == [("Good, One", 12.5, "Slight rain")]
    reasons = {r.location: r.reason for r in pay.reject_bad_payloads(landed).collect()}
    assert reasons == {"Busy, Two": "request_failed", "Down, Three": "request_failed"}
