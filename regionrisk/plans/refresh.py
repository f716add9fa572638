"""Run the full pipeline from the raw tables to the vulnerability tiers, resuming from the last completed stage."""

import logging
from dataclasses import asdict, dataclass
from itertools import takewhile

from regionrisk.plans.bundle import publish_stored_bundle
from regionrisk.plans.clean_layer import SOURCES, publish_clean_layer
from regionrisk.plans.features import publish_feature_panel
from regionrisk.plans.tables import FEATURE_PANEL, MASTER_PANEL
from regionrisk.plans.tier_reports import publish_tiers
from regionrisk.plans.validation import EXPECTED_REGION_COUNT, validate_release
from regionrisk.sources.filesystem import CommitLog
from regionrisk.sources.raw import RawTables

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "_refresh"


@dataclass(frozen=True)
class CompletedStage:
    """A completed pipeline stage and the run that completed it."""

    stage_no: int
    stage_name: str
    row_count: int
    failed_checks: int | None
    finished_in_run: int


def refresh(
    raw: RawTables,
    output_dir: str,
    *,
    expected_regions: int = EXPECTED_REGION_COUNT,
    strict: bool = False,
    start_over: bool = False,
    stop_after: str | None = None,
) -> list[CompletedStage]:
    """Run the stages still pending under ``output_dir`` and return all completed stages.

    Each stage reads the stored output of earlier stages and is checkpointed only once its own output is complete, so
    a partially written stage is rerun. ``start_over``, or any change to the input files, invalidates the checkpoint.
    With ``strict``, a failed check aborts the run before the tiers are published, even if an earlier run allowed it.
    """
    spark = raw.spark

    def run_clean_layer() -> tuple[int, None]:
        return (
            sum(table.row_count for table in publish_clean_layer(raw, output_dir)),
            None,
        )

    def run_features() -> tuple[int, None]:
        return (
            publish_feature_panel(
                spark, f"{output_dir}/{MASTER_PANEL.folder}", output_dir
            ).row_count,
            None,
        )

    def run_bundle() -> tuple[int, None]:
        return (
            sum(
                shape.row_count
                for shape in publish_stored_bundle(raw, output_dir).values()
            ),
            None,
        )

    def run_validation() -> tuple[int, int]:
        result = validate_release(raw, output_dir, expected_regions, strict=strict)
        return len(result.verdicts), result.failed_count

    def run_tiers() -> tuple[int, None]:
        return (
            publish_tiers(
                spark, f"{output_dir}/{FEATURE_PANEL.folder}", output_dir
            ).yearly_rows,
            None,
        )

    stages = {
        "clean_layer": run_clean_layer,
        "feature_panel": run_features,
        "bundle_publish": run_bundle,
        "validation_report": run_validation,
        "vulnerability_report": run_tiers,
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"No stage {stop_after}; the stages are {', '.join(stages)}")

    commit_log = CommitLog(spark, f"{output_dir}/{PROGRESS_FOLDER}")
    fingerprint = raw.fingerprint(SOURCES)
    previous_state = commit_log.state or {
        "run": 0,
        "input": fingerprint,
        "finished": [],
    }
    run_number = previous_state["run"] + 1
    checkpointed_stages = (
        []
        if start_over or previous_state["input"] != fingerprint
        else previous_state["finished"]
    )
    reusable_stages = takewhile(
        lambda stage: not (strict and stage["failed_checks"]), checkpointed_stages
    )
    completed_stages = [CompletedStage(**stage) for stage in reusable_stages]

    def save_checkpoint() -> None:
        commit_log.append(
            {
                "run": run_number,
                "input": fingerprint,
                "finished": [*map(asdict, completed_stages)],
            }
        )

    save_checkpoint()
    end_index = list(stages).index(stop_after) + 1 if stop_after else len(stages)
    for name in list(stages)[len(completed_stages) : end_index]:
        log.info("Run %d starts stage %s", run_number, name)
        completed_stages.append(
            CompletedStage(len(completed_stages) + 1, name, *stages[name](), run_number)
        )
        save_checkpoint()
    return completed_stages
