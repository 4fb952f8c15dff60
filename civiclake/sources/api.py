"""Paged REST source for the permit API, as a Spark Python data source.

    spark.dataSource.register(PermitApiSource)
    pages = (spark.read.format("permit_api")
             .option("url", "https://host/api/records?where=issuedate%3Ddate'{day}'&limit={limit}&offset={offset}")
             .option("first_day", "2024-11-01").option("last_day", "2024-11-30")
             .load())

Each day is scanned like the daily fetch: pages of `page_size` records at
increasing offsets, `throttle_seconds` apart, until a page is empty or fails.
Unlike a bare loop it times out, retries throttled or failing requests with
back-off, and records the final status instead of stopping silently.  Days
are spread over at most `max_concurrent_days` input partitions, so a
backfill runs on executors while the number of concurrent clients hitting
the API stays bounded.

The result has the landed-page schema (one row per page request), so it can
be written to the landing folder or fed straight to the loaders.  The
`fetcher` option names another page fetcher ("module:function" taking
(url, timeout) and returning (status, parsed JSON or None)), for mirrors of
the API or tests.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civiclake.schemas import PAGE_SCHEMA, RECORD_FIELDS

RETRY_STATUSES = {429, 500, 502, 503, 504}
PAGES_PER_RUN = 1_000_000  # page ids of different runs lie this far apart


def http_fetch(url: str, timeout: float):
    """GET a page; returns (status, parsed JSON body or None)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, json.loads(resp.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        return err.code, None
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            return 404, None
        raise


def _load_fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _checked(v, kind):
    """v, which must be of the given type; its parts are looked at next."""
    if not isinstance(v, kind):
        raise TypeError(f"expected {kind.__name__}")
    return v


def _optional(convert):
    """The conversion for a field that may be missing."""
    return lambda v: None if v is None else convert(v)


def _plain(v, *kinds):
    """v, which must be of one of the given types; true and false are no numbers."""
    if isinstance(v, bool) or not isinstance(v, kinds):
        raise TypeError(f"unexpected {type(v).__name__}")
    return v


def _whole(v):
    if int(v) != float(v):
        raise ValueError("expected a whole number")
    return int(v)


_text = _optional(lambda v: str(_plain(v, str, int, float)))
_float = _optional(lambda v: float(_plain(v, str, int, float)))
_int = _optional(lambda v: _whole(_plain(v, int, float)))
_texts = _optional(lambda v: [_text(x) for x in _checked(v, list)])
_geometry = _optional(
    lambda v: (_optional(lambda c: [_float(x) for x in _checked(c, list)])(_checked(v, dict).get("coordinates")), _text(v.get("type")))
)
_geom = _optional(lambda v: (_text(_checked(v, dict).get("type")), _geometry(v.get("geometry"))))
_point = _optional(lambda v: (_float(_checked(v, dict).get("lon")), _float(v.get("lat"))))

_CONVERT = {
    "permitelapseddays": _int,
    "projectvalue": _float,
    "propertyuse": _texts,
    "specificusecategory": _texts,
    "geom": _geom,
    "geo_point_2d": _point,
}


def to_record(obj: dict) -> tuple:
    """An API record as a tuple in the record schema's field order.  Missing
    fields are NULL; one of an unexpected type is an error, so that a change of
    the API is noticed instead of stored as missing values."""
    out = []
    for name, _ in RECORD_FIELDS:
        try:
            out.append(_CONVERT.get(name, _text)(_checked(obj, dict).get(name)))
        except (TypeError, ValueError) as err:
            raise ValueError(f"unexpected value for {name} in API record {str(obj)[:200]}") from err
    return tuple(out)


class DayGroup(InputPartition):
    def __init__(self, days: list[str]):
        self.days = days


class PermitApiReader(DataSourceReader):
    def __init__(self, schema, options):
        self.url = options["url"]
        self.first_day = options["first_day"]
        self.last_day = options.get("last_day", self.first_day)
        self.page_size = int(options.get("page_size", 100))
        self.throttle = float(options.get("throttle_seconds", 0.2))
        self.timeout = float(options.get("timeout_seconds", 30))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff_seconds", 1.0))
        self.max_parts = int(options.get("max_concurrent_days", 4))
        self.feed = int(options.get("feed", 0))
        self.attempt = int(options.get("attempt", 1))
        self.fetcher = options.get("fetcher")

    def partitions(self):
        start = dt.date.fromisoformat(self.first_day)
        end = dt.date.fromisoformat(self.last_day)
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
        n = max(1, min(self.max_parts, len(days)))
        return [DayGroup(days[i::n]) for i in range(n)]

    def _get(self, fetch, url):
        status, body = None, None
        for attempt in range(self.retries + 1):
            try:
                status, body = fetch(url, self.timeout)
            except OSError:
                status, body = 599, None
            if status not in RETRY_STATUSES:
                break
            time.sleep(self.backoff * (2**attempt))
        return status, body

    def read(self, partition):
        fetch = _load_fetcher(self.fetcher)
        for day in partition.days:
            batch_id = int(day.replace("-", "")) * 1000 + self.feed
            run_id = batch_id * 100 + self.attempt
            offset, page_no = 0, 0
            while True:
                url = self.url.format(day=day, limit=self.page_size, offset=offset)
                status, body = self._get(fetch, url)
                page_no += 1
                records = None
                if status == 200:
                    raw = (body or {}).get("results") or []
                    records = [to_record(r) for r in raw]
                yield (run_id * PAGES_PER_RUN + page_no, run_id, day, offset, self.page_size, status,
                       dt.datetime.now(dt.timezone.utc), records)
                if status != 200 or not records:
                    break
                offset += self.page_size
                time.sleep(self.throttle)


class PermitApiSource(DataSource):
    """`spark.read.format("permit_api")`: landed pages fetched from the API."""

    @classmethod
    def name(cls):
        return "permit_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PermitApiReader(schema, self.options)
