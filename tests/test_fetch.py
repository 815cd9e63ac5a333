"""Fetching in tasks through a transport that replays saved answers (no network)."""

from smogline.session import scratch_path
from smogline.sources.fetch import SavedTransport, fetch, save_answers

URL = "https://air-api.invalid/v3/locations/{}/latest"


def test_fetch_keeps_status_and_body_per_station(spark):
    folder = scratch_path(spark, "saved")
    # Made-up answers: a success, a server error with a body and a timeout.
    answers = [(URL.format(1), 200, '{"results": []}'), (URL.format(2), 503, "busy"), (URL.format(3), None, None)]
    save_answers(spark.createDataFrame(answers, "url string, status int, body string"), folder)
    requests = spark.createDataFrame([(i, URL.format(i)) for i in range(1, 5)], "location_id long, url string")
    out = {r["location_id"]: (r["status"], r["body"]) for r in fetch(requests, SavedTransport(folder), 2).collect()}
    assert out == {1: (200, '{"results": []}'), 2: (503, "busy"), 3: (None, None), 4: (404, "")}
