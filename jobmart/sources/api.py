"""Data source for the paginated job API.

Each search is fetched in two phases: the first page, which reports the total result count, and
then the remaining pages. Requests and responses are DataFrames, and a transport maps requests to
responses, so any number of searches can be planned and fetched together.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import payloads
from jobmart.operators.pages import PAGE_SIZE, plan_remaining_pages, parse_pages
from jobmart.runtime import materialize, register_pickle_by_value
from jobmart.schemas import INT, STRING, TIMESTAMP, concat_schemas, make_struct

register_pickle_by_value(__name__)

# Default query parameters: page size, optional fields, the IT industry and the IT job category.
SEARCH_PARAMETERS = {
    "count": str(PAGE_SIZE),
    "fields": "posting-date,expiration-date,keyword-code,count",
    "ind_cd": "3",
    "job_mid_cd": "2",
}
PAGE_PARAMETER = "start"
KEY_PARAMETER = "access-key"

_RESPONSE_SCHEMA = make_struct(status=INT, body=STRING, fetched_at=TIMESTAMP)

# Takes requests (run_id, page, parameters, ...) and adds status, body and fetched_at to each.
Transport = Callable[[DataFrame], DataFrame]
# Takes one request's parameters and returns the status and body of its response.
Sender = Callable[[Mapping[str, str]], tuple[int | None, str | None]]


@dataclass(frozen=True)
class RecordedTransport:
    """Replays responses from a collector's log. Requests missing from the log get a null status."""

    log: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        responses = self.log.select("run_id", "page", *_RESPONSE_SCHEMA.names)
        return requests.join(
            responses.dropDuplicates(["run_id", "page"]), ["run_id", "page"], "left"
        )


@dataclass(frozen=True)
class LiveTransport:
    """Sends rate-limited requests from the executors.

    Each of the ``connections`` sleeps for ``delay_seconds`` after a request, limiting the rate to
    ``connections / delay_seconds`` requests per second. A request that fails with a network error
    gets a null status and does not affect the others.
    """

    send: Sender
    delay_seconds: float = 1.0
    connections: int = 1

    def __call__(self, requests: DataFrame) -> DataFrame:
        partitioned_requests = requests.repartition(self.connections, "run_id", "page")
        return partitioned_requests.mapInArrow(
            self._answer, concat_schemas(requests.schema, _RESPONSE_SCHEMA)
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, parameters in enumerate(batch["parameters"].to_pylist()):
                try:
                    status, body = self.send(dict(parameters))
                except OSError:
                    status, body = None, None
                fetched_at = pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC"))
                yield (
                    batch.slice(index, 1)
                    .append_column("status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                    .append_column("fetched_at", fetched_at)
                )
                time.sleep(self.delay_seconds)


@dataclass(frozen=True)
class HttpSender:
    """Sends a request as an HTTP GET. The access key is added here so it is never stored in a table."""

    url: str
    access_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, parameters: Mapping[str, str]) -> tuple[int, str]:
        query = urllib.parse.urlencode({KEY_PARAMETER: self.access_key, **parameters})
        try:
            response = urllib.request.urlopen(
                f"{self.url}?{query}", timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


def _with_parameters(requests: DataFrame) -> DataFrame:
    """Add a ``parameters`` column that merges the defaults, the search's ``filters`` and the page number."""
    base_params = F.create_map(
        *(F.lit(text) for item in SEARCH_PARAMETERS.items() for text in item)
    )
    if "filters" in requests.columns:
        filters = F.coalesce("filters", F.create_map().cast("map<string,string>"))
        defaults = F.map_filter(
            base_params, lambda name, _: ~F.array_contains(F.map_keys(filters), name)
        )
        base_params = F.map_concat(defaults, filters)
    paged_params = F.map_concat(
        base_params, F.create_map(F.lit(PAGE_PARAMETER), F.col("page").cast("string"))
    )
    return requests.withColumn(
        "parameters", F.when(F.col("page") > 0, paged_params).otherwise(base_params)
    )


def read_pages(requests: DataFrame, transport: Transport) -> DataFrame:
    """Fetch the ``page`` of each row, and add ``status``, ``body`` and ``fetched_at``.

    The responses are materialized, so reusing the result does not resend any requests.
    """
    return materialize(
        transport(_with_parameters(requests)).select(
            *requests.columns, *_RESPONSE_SCHEMA.names
        )
    )


def read_searches(searches: DataFrame, transport: Transport) -> DataFrame:
    """Fetch every page of every search, and return one row per request.

    ``searches`` has one row per ``run_id`` and an optional ``filters`` map of extra request
    parameters. Its columns are preserved, and ``page``, ``total``, ``status``, ``body`` and
    ``fetched_at`` are added. ``total`` is 0 if the first page reports no valid total. As with
    ``read_pages``, reusing the result does not resend any requests.
    """
    first_requests = _with_parameters(searches.withColumn("page", F.lit(0)))
    total = F.greatest(payloads.extract_reported_total("jobs"), F.lit(0))
    first_pages = materialize(
        parse_pages(transport(first_requests))
        .withColumn("total", total)
        .select(*searches.columns, "page", "total", *_RESPONSE_SCHEMA.names)
    )
    return first_pages.unionByName(
        read_pages(
            plan_remaining_pages(first_pages.select(*searches.columns, "total")),
            transport,
        )
    )
