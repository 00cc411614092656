"""The tracker's REST API as a distributed Spark source.

`spark.read.format("tracker_api")` logs in with a JSON email and password,
sends the returned `access` token as a bearer header, and reads every page
of one resource along the `next` links.  Only these links say which pages
there are: a page's `count` may be wrong and page numbers may skip.  A
resource is served in lists (one for each shard), and each list is an input
partition that an executor reads from its first page to its last.  Any HTTP
error, page without `results` or link back to a page already read fails the
task (and, after Spark's retries, the job).

Rows are raw pages (`list`, `page_no`: the page's place in its list, `url`,
`http_status`, `body`); typing the records is left to
`taskweave.sources.pages`, the same code that types the recorded page log.  Land the pages once, since a retried task refetches
from a source that may have changed.

Options:
    base_url            e.g. https://tracker.example.com
    resource            tasks or projects
    email, password     login credentials (kept out of the rows)
    params              extra query string for every page, e.g. shard=0
    lists               extra query strings, one a line, each of which starts
                        a list of its own, e.g. "shard=0\\nshard=1"
    transport           "http" (default) or "recorded:<folder>" to replay
                        pages written by `record_pages`

This module imports only the standard library, PySpark and pyarrow so that it
can be shipped to executors by value.
"""

from __future__ import annotations

import hashlib
import json
import urllib.error
import urllib.parse
import urllib.request

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TIMEOUT_SECONDS = 10
PAGE_SCHEMA = "list string, page_no int, url string, http_status int, body string"


class ApiError(RuntimeError):
    pass


def list_url(base_url: str, resource: str, *params: str) -> str:
    """The URL of a list's first page."""
    query = urllib.parse.urlencode([pair for p in params for pair in urllib.parse.parse_qsl(p)])
    return f"{base_url.rstrip('/')}/api/{resource}/" + (f"?{query}" if query else "")


def url_key(url: str) -> str:
    """Stable key of a URL: path plus query parameters in sorted order."""
    parts = urllib.parse.urlsplit(url)
    query = urllib.parse.urlencode(sorted(urllib.parse.parse_qsl(parts.query)))
    return hashlib.sha1(f"{parts.path}?{query}".encode()).hexdigest()


class HttpTransport:
    def login(self, base_url: str, email: str, password: str) -> str:
        req = urllib.request.Request(
            f"{base_url.rstrip('/')}/api/auth/login/",
            data=json.dumps({"email": email, "password": password}).encode(),
            headers={"Content-Type": "application/json"},
            method="POST",
        )
        with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS) as resp:
            return json.loads(resp.read())["access"]

    def get(self, url: str, token: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class RecordedTransport:
    """Serves pages recorded by `record_pages`, one small file per URL."""

    def __init__(self, folder: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)

    def login(self, base_url: str, email: str, password: str) -> str:
        return "recorded"

    def get(self, url: str, token: str) -> tuple[int, str]:
        pages = fs.FileSelector(f"{self.folder}/page_key={url_key(url)}", allow_not_found=True)
        for file in sorted(self.store.get_file_info(pages), key=lambda f: f.path):
            if file.path.endswith(".json") and file.size:
                with self.store.open_input_stream(file.path) as stream:
                    rec = json.loads(stream.read().splitlines()[0])
                return int(rec["http_status"]), rec["body"]
        return 404, '{"detail": "Not found."}'


def make_transport(spec: str | None):
    if not spec or spec == "http":
        return HttpTransport()
    if spec.startswith("recorded:"):
        return RecordedTransport(spec.split(":", 1)[1])
    raise ValueError(f"unknown transport {spec!r}")


class PageList(InputPartition):
    """A list of pages, given by the query string that starts it."""


def _checked(status: int, body: str, url: str) -> dict:
    if status != 200:
        raise ApiError(f"HTTP {status} for {url}")
    payload = json.loads(body)
    if not isinstance(payload, dict) or not isinstance(payload.get("results"), list):
        raise ApiError(f"page without results at {url}")
    return payload


class TrackerApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"]
        self.resource = options.get("resource", "tasks")
        self.email = options.get("email", "")
        self.password = options.get("password", "")
        self.params = options.get("params", "")
        self.lists = options.get("lists", "").split("\n")
        self.transport = options.get("transport", "http")

    def partitions(self):
        return [PageList(params) for params in self.lists]

    def read(self, partition: PageList):
        t = make_transport(self.transport)
        token = t.login(self.base_url, self.email, self.password)
        url, read = list_url(self.base_url, self.resource, self.params, partition.value), set()
        while url:
            if url in read:
                raise ApiError(f"a next link leads back to {url}")
            read.add(url)
            status, body = t.get(url, token)
            following = _checked(status, body, url).get("next")
            yield (partition.value, len(read), url, status, body)
            url = following


class TrackerApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tracker_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return TrackerApiReader(self.options)
