"""Fetching each station's latest readings from the measurement API in Spark tasks.

Requests are spread over a fixed number of partitions, which bounds how
many run at once; each task asks a *transport* for one URL at a time and
keeps the status and body, so a failed or throttled station is a row, not
an aborted run. The transport is any picklable object with
``get(url) -> (status | None, body | None)``: :class:`HttpTransport` talks
to the API, and :class:`SavedTransport` replays saved answers.

Task retries and repeated actions repeat requests, so save the fetched
responses (for instance as Parquet) before validating them.
"""

from __future__ import annotations

import http.client
import os
import sys
import time
import urllib.error
import urllib.request
import zlib

import pyarrow.fs
from pyarrow.dataset import dataset, field
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "location_id long, url string, status int, body string, fetched_at timestamp"
#: Folders over which saved answers are spread by a checksum of their URL.
_URL_BUCKETS = 64


class HttpTransport:
    """GET over HTTP(S) with a timeout, retries with back-off on 429/5xx, and optional headers.

    Secrets such as API keys are read from the environment variable named
    by ``key_env`` on the executor, never carried in columns.
    """

    def __init__(self, key_header: str | None = None, key_env: str | None = None, timeout_s: float = 30.0, retries: int = 2):
        self.key_header, self.key_env, self.timeout_s, self.retries = key_header, key_env, timeout_s, retries

    def get(self, url: str):
        headers = {"Accept": "application/json"}
        if self.key_header and self.key_env and os.environ.get(self.key_env):
            headers[self.key_header] = os.environ[self.key_env]
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=self.timeout_s) as r:
                    return r.status, r.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500 or attempt == self.retries:
                    return status, body
            except (OSError, http.client.HTTPException):  # also connections that the server drops
                if attempt == self.retries:
                    return None, None
            time.sleep(2**attempt)
        return None, None


def save_answers(answers: DataFrame, folder: str) -> None:
    """Write answers (url, status, body) so that :class:`SavedTransport` can replay them."""
    bucket = F.crc32(F.col("url").cast("binary")) % _URL_BUCKETS
    (
        answers.select("url", "status", "body", bucket.cast("int").alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "url")
        .write.partitionBy("bucket")
        .parquet(folder)
    )


class SavedTransport:
    """Replays answers written by :func:`save_answers` to a folder that all executors reach.

    A request without a saved answer gets ``missing``, a (status, body).
    """

    def __init__(self, folder: str, missing: tuple[int | None, str | None] = (404, "")):
        self.folder, self.missing = folder, missing

    def get(self, url: str):
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        path = f"{root}/bucket={zlib.crc32(url.encode()) % _URL_BUCKETS}"
        if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return self.missing
        saved = dataset(path, filesystem=files, format="parquet").to_table(["status", "body"], filter=field("url") == url)
        return tuple(saved.slice(0, 1).to_pylist()[0].values()) if saved.num_rows else self.missing


def _ship_with_tasks(transport) -> None:
    """Send the transport's class with each task, so executors need not have it installed."""
    from pyspark import cloudpickle

    module = sys.modules.get(type(transport).__module__)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)


def fetch(requests: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """One row per request (location_id, url) with the status, body and fetch time."""

    def run(batches):
        import datetime as dt

        import pandas as pd

        for pdf in batches:
            out = []
            for location_id, url in zip(pdf["location_id"], pdf["url"]):
                status, body = transport.get(url)
                out.append((location_id, url, status, body, dt.datetime.now(dt.timezone.utc)))
            frame = pd.DataFrame(out, columns=["location_id", "url", "status", "body", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    _ship_with_tasks(transport)
    spread = requests.select("location_id", "url").repartition(parallelism)
    return spread.mapInPandas(run, FETCH_SCHEMA).withColumn("status", F.col("status").cast("int"))


def save_responses(fetched: DataFrame, endpoint: str, path: str) -> DataFrame:
    """Write fetched answers, failures included, in the layout of saved API responses; read them back.

    ``response_id`` is unique within ``path``.
    """
    fetched.select(
        F.monotonically_increasing_id().alias("response_id"),
        "location_id",
        F.lit(endpoint).alias("endpoint"),
        F.col("fetched_at").alias("requested_at"),
        "status",
        "body",
    ).write.parquet(path)
    return fetched.sparkSession.read.parquet(path)
