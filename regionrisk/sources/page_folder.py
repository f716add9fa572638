"""Landing directory for a paginated API: one UTF-8 JSON file per source and offset, with the raw response body."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regionrisk.functions.sql_text import to_ddl
from regionrisk.runtime import create_small_dataframe
from regionrisk.sources.documents import LandingFolder
from regionrisk.sources.filesystem import HadoopPath
from regionrisk.sources.http_client import flat_map_rows
from regionrisk.sources.schemas import RAW_TABLES

ATTEMPT_SCHEMA = RAW_TABLES["flood_pages"]


@dataclass(frozen=True)
class PageStore:
    """API pages stored at ``path``. Each write is atomic and overwrites any previous version of the page."""

    spark: SparkSession
    path: str

    def lander(self) -> Callable[[dict], None]:
        """Return a function that tasks can call to write one attempt log row as a page file."""
        landing_folder = LandingFolder(self.spark, self.path)

        def write_page(page: dict) -> None:
            url_hash = hashlib.sha256(page["source_url"].encode()).hexdigest()[:32]
            content = {name: page[name] for name in ATTEMPT_SCHEMA} | {
                "fetched_at": page["fetched_at"].isoformat()
            }
            landing_folder.put(
                f"{url_hash}_page_skip_{page['page_skip']}.json",
                json.dumps(content, ensure_ascii=False),
            )

        return write_page

    def land(self, pages: DataFrame) -> None:
        """Write attempt log rows to the landing directory."""
        write_page = self.lander()
        flat_map_rows(
            pages.select(*ATTEMPT_SCHEMA),
            lambda page: write_page(page) or [],
            "landed boolean",
        ).count()

    def read(self) -> DataFrame:
        """Read the stored pages as an attempt log with ``is_kept`` set to true. Malformed files are skipped."""
        if HadoopPath(self.spark, self.path).exists():
            pages = self.spark.read.json(
                self.path, to_ddl(ATTEMPT_SCHEMA), pathGlobFilter="*.json"
            )
        else:
            pages = create_small_dataframe(self.spark, [], to_ddl(ATTEMPT_SCHEMA))
        return pages.dropna().selectExpr("*", "true AS is_kept")
