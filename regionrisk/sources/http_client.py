"""HTTP requests with retries, made from inside tasks."""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OK = int(HTTPStatus.OK)
RATE_LIMITED = int(HTTPStatus.TOO_MANY_REQUESTS)

_OUTPUT_BATCH_SIZE = 32


class HttpResponse(NamedTuple):
    """What one attempt gave. Both fields are None after a timeout or a broken connection."""

    http_status: int | None
    body: str | None

    def json(self) -> object:
        """The parsed body. It is a ``ValueError`` if the status is not 200 or the body is not valid JSON."""
        if self.http_status != OK:
            raise ValueError(f"Status {self.http_status}")
        try:
            # Python would accept NaN and Infinity, which are not JSON; handing them to int() refuses them.
            return json.loads(self.body or "", parse_constant=int)
        except RecursionError as too_deep:
            raise ValueError("Nested too deeply") from too_deep


def flat_map_rows(
    rows: DataFrame, handle: Callable[[dict], list[dict]], schema: StructType | str
) -> DataFrame:
    """The rows that ``handle`` gives for each row. It is meant for input and output, and sees one row after another."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def handle_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _OUTPUT_BATCH_SIZE):
                part = batch[first : first + _OUTPUT_BATCH_SIZE]
                results = [result for row in part.to_pylist() for result in handle(row)]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(handle_all, schema)


def http_get(url: str, params: Mapping[str, object], timeout: float) -> HttpResponse:
    """One GET request. A failure is an answer too, so that it cannot fail the task and the other requests."""
    address = f"{url}{'&' if '?' in url else '?'}{parse.urlencode(params, doseq=True)}"
    headers = {"Accept": "application/json", "User-Agent": "regionrisk"}
    try:
        with request.urlopen(
            request.Request(address, headers=headers), timeout=timeout
        ) as response:
            return HttpResponse(
                response.status, response.read().decode("utf-8-sig", errors="replace")
            )
    except error.HTTPError as refusal:
        return HttpResponse(refusal.code, None)
    except (OSError, HTTPException, ValueError):
        return HttpResponse(None, None)


@dataclass(frozen=True)
class HttpClient:
    """How to reach an API. ``connections`` bounds the tasks that call it at once, and so the request rate."""

    connections: int = 4
    get: Callable[[str, Mapping[str, object], float], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(
        self,
        url: str,
        params: Mapping[str, object],
        timeout: float,
        waits: Sequence[float],
        should_retry: Callable[[HttpResponse], bool],
    ) -> list[HttpResponse]:
        """The answers to one request, which is repeated after each of ``waits`` while ``should_retry`` holds."""
        answers = [self.get(url, params, timeout)]
        for seconds in waits:
            if not should_retry(answers[-1]):
                break
            self.sleep(seconds)
            answers.append(self.get(url, params, timeout))
        return answers

    def for_each(
        self,
        requests: DataFrame,
        send: Callable[[dict], list[dict]],
        adds: str,
        pause: float,
    ) -> DataFrame:
        """Call ``send`` for each row, with a pause after it; each result extends the row by the columns ``adds``.

        The plan makes its requests again whenever it is evaluated, so evaluate it once.
        """

        def send_and_pause(row: dict) -> list[dict]:
            results = [row | result for result in send(row)]
            self.sleep(pause)
            return results

        schema = StructType([*requests.schema, *StructType.fromDDL(adds)])
        return flat_map_rows(
            requests.repartition(self.connections), send_and_pause, schema
        )
