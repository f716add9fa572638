"""Fetch historical weather for many locations from a live API or from recorded responses."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when
from pyspark.sql.types import StructType

from regionrisk.operators.joins import salted_lookup
from regionrisk.operators.ranking import top_n_per_key
from regionrisk.sources.http_client import (
    RATE_LIMITED,
    HttpResponse,
    HttpClient,
    flat_map_rows,
)
from regionrisk.sources.schemas import DAILY_MEASURES, SOIL_MOISTURE

LOCATION_KEY = ["latitude", "longitude"]
HOURLY_MEASURES = (SOIL_MOISTURE,)
MAX_ATTEMPTS = 5


class ResponseHandler(NamedTuple):
    """A callback that a task runs on a location's final response before its next request, and its output columns as DDL."""

    receive: Callable[[dict, HttpResponse], dict]
    columns: str


class WeatherApi(Protocol):
    """Makes one request per row. Only rate-limited requests are retried, up to ``MAX_ATTEMPTS`` attempts in total."""

    def answer(
        self,
        locations_df: DataFrame,
        start: date,
        end: date,
        delay: float,
        handler: ResponseHandler,
    ) -> DataFrame:
        """Add an ``attempts`` column and the columns that ``handler`` derives from the final response."""


@dataclass(frozen=True)
class LiveWeatherApi:
    """Calls the API at ``url``, backing off n * ``rate_limit_wait`` seconds after a request's n-th rate-limited attempt."""

    url: str
    client: HttpClient = HttpClient()
    time_zone: str = "Asia/Jakarta"
    rate_limit_wait: float = 60.0
    timeout: float = 120.0

    def answer(
        self,
        locations_df: DataFrame,
        start: date,
        end: date,
        delay: float,
        handler: ResponseHandler,
    ) -> DataFrame:
        """Fetch each location on the executors, waiting ``delay`` seconds between locations on the same connection."""
        retry_delays = [
            self.rate_limit_wait * attempt for attempt in range(1, MAX_ATTEMPTS)
        ]
        common_params = {
            "start_date": start.isoformat(),
            "end_date": end.isoformat(),
            "daily": DAILY_MEASURES,
            "hourly": HOURLY_MEASURES,
            "timezone": self.time_zone,
        }

        def fetch_location(location: dict) -> list[dict]:
            params = {key: location[key] for key in LOCATION_KEY} | common_params
            responses = self.client.attempts(
                self.url,
                params,
                self.timeout,
                retry_delays,
                lambda response: response.http_status == RATE_LIMITED,
            )
            return [
                {"attempts": len(responses), **handler.receive(location, responses[-1])}
            ]

        return self.client.for_each(
            locations_df, fetch_location, f"attempts int, {handler.columns}", delay
        )


@dataclass(frozen=True)
class RecordedWeatherApi:
    """Replays ``responses``, using a location's rows in ``response_id`` order as the responses to successive attempts.

    Every request starts at its location's first row. An attempt with no row left is counted but gets no response.
    """

    responses: DataFrame

    def answer(
        self,
        locations_df: DataFrame,
        start: date,
        end: date,
        delay: float,
        handler: ResponseHandler,
    ) -> DataFrame:
        """Join each location to the response that would have ended its retries. No delays are applied."""
        attempts_df = top_n_per_key(
            self.responses,
            LOCATION_KEY,
            ["response_id"],
            MAX_ATTEMPTS,
            numbered="attempts",
        )
        is_final = expr(
            f"NOT http_status <=> {RATE_LIMITED} OR attempts = {MAX_ATTEMPTS}"
        )
        # Prefer the earliest final response and fall back to the last rate-limited one.
        order_by = [when(is_final, col("attempts")).asc_nulls_last(), desc("attempts")]
        outcomes_df = top_n_per_key(attempts_df, LOCATION_KEY, order_by).select(
            *LOCATION_KEY,
            when(is_final, col("attempts"))
            .otherwise(col("attempts") + 1)
            .alias("attempts"),
            *[
                when(is_final, col(name)).alias(name)
                for name in ("http_status", "body")
            ],
        )
        joined_df = salted_lookup(locations_df, outcomes_df, LOCATION_KEY).fillna(
            {"attempts": 1}
        )

        def handle_response(row: dict) -> list[dict]:
            return [
                row
                | handler.receive(row, HttpResponse(row["http_status"], row["body"]))
            ]

        schema = StructType(
            [
                *joined_df.drop(*HttpResponse._fields).schema,
                *StructType.fromDDL(handler.columns),
            ]
        )
        return flat_map_rows(joined_df, handle_response, schema)
