"""Paged REST resources as a Spark data source.

``spark.read.format("rest_pages")`` fetches every page of a JSON resource in
parallel: one input partition per ``offset``, each task making one GET
request with ``limit`` and ``offset`` query parameters. Failures (HTTP
errors, timeouts, non-JSON bodies) become rows with their status, never
exceptions, so one bad page cannot fail a load.

Options:

* ``url`` (required), ``resource_id``, ``limit`` (default 100)
* ``total``: number of records, instead of the first page's ``result.total``;
  that page is fetched once on the driver in any case, as its length is the
  step between pages
* ``timeout`` seconds (default 30)
* ``recorded``: a JSON-lines file of recorded fetches to answer from instead
  of the network (same fields as the rows below), for offline runs

Rows: ``url, resource_id, offset, status, fetched_at, body`` (body as text).
``ledgerkit.plans.landing.records_from_pages`` turns them into records.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerkit.session import ship_by_value

SCHEMA = "url string, resource_id string, offset int, status int, fetched_at string, body string"


class PagePartition(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


def _recorded_page(path: str, resource_id: str | None, offset: int) -> tuple[int, str]:
    """Latest recorded fetch of one page from a JSON-lines file."""
    best = None
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            if not line.strip():
                continue
            doc = json.loads(line)
            params = doc.get("params") or {}
            if params.get("offset") == offset and (resource_id is None or params.get("resource_id") == resource_id):
                if best is None or str(doc.get("fetched_at")) >= str(best.get("fetched_at")):
                    best = doc
    if best is None:
        return 404, json.dumps({"success": False, "error": {"message": "not recorded"}})
    body = best.get("body")
    return int(best.get("status") or 0), body if isinstance(body, str) else json.dumps(body)


def fetch_page(options: dict, offset: int) -> tuple[int, str]:
    """One GET of ``url`` with the resource, limit and offset parameters."""
    if options.get("recorded"):
        return _recorded_page(options["recorded"], options.get("resource_id"), offset)
    params = {"limit": int(options.get("limit", 100)), "offset": offset}
    if options.get("resource_id"):
        params["resource_id"] = options["resource_id"]
    url = options["url"] + ("&" if "?" in options["url"] else "?") + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(url, timeout=float(options.get("timeout", 30))) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return 0, json.dumps({"success": False, "error": {"message": str(exc)}})


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def _first_page(self) -> tuple[int, int]:
        """The number of records in all, and how many the server puts on a page."""
        limit = int(self.options.get("limit", 100))
        for _ in range(int(self.options.get("attempts", 3))):
            status, body = fetch_page(self.options, 0)
            try:
                result = json.loads(body)["result"]
                if status == 200:
                    return int(self.options.get("total") or result["total"]), min(limit, len(result.get("records") or []) or limit)
            except (ValueError, KeyError, TypeError):
                continue
        raise RuntimeError(f"the number of records and the page size are unknown: the first page failed (last status {status})")

    def partitions(self):
        total, size = self._first_page()
        return [PagePartition(offset) for offset in range(0, max(total, 1), size)]

    def read(self, partition: PagePartition):
        status, body = fetch_page(self.options, partition.offset)
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
        yield (self.options["url"], self.options.get("resource_id"), partition.offset, status, fetched, body)


class RestPagesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RestPagesReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("rest_pages")`` available in this session."""
    spark.dataSource.register(RestPagesDataSource)


# Tasks carry this module's code, so executors need not import the package.
ship_by_value(__name__)
