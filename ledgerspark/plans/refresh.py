"""Resumable end-to-end refresh: ingest, process, validate and transform.

Checkpoints are stored in the warehouse, so resuming needs no other state from earlier attempts::

    runs/00000003/attempt-1.json   the settings of the run's first attempt
    runs/00000003/ingest.json      written once the stage has finished

The ``validate`` checkpoint name includes a fingerprint of the rules and Silver versions that
passed, so the quality gate reruns if either has changed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from ledgerspark.errors import DataError
from ledgerspark.plans.bronze import ingest
from ledgerspark.plans.gate import DEFAULT_SUITES, gate_fingerprint, validate
from ledgerspark.plans.gold import transform
from ledgerspark.plans.model_tests import run_model_tests
from ledgerspark.plans.silver import process
from ledgerspark.quality.checks import Suites
from ledgerspark.sources.files import Folder
from ledgerspark.sources.pages import PageSource
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import STATEMENT_NAMES

log = logging.getLogger(__name__)

STAGES = ("ingest", "process", "validate", "transform")


class StageFailedError(DataError):
    """Raised when a stage fails with a data error. Downstream stages do not run."""

    def __init__(self, stage: str, cause: DataError) -> None:
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class Run:
    """A single attempt of a refresh run."""

    number: int
    attempt: int
    folder: Folder

    @classmethod
    def begin(cls, warehouse: Warehouse, settings: dict[str, Any], resume: bool) -> Run:
        """Start a new run, or ``resume`` the last one if it is unfinished and its settings match."""

        def get_folder(run_number: int) -> Folder:
            return Folder(warehouse.spark, warehouse.path("runs", f"{run_number:08d}"))

        run_number = Folder(warehouse.spark, warehouse.path("runs")).count(
            "*/attempt-1.json"
        )
        last_folder = get_folder(run_number)
        unfinished = run_number > 0 and not last_folder.exists(f"{STAGES[-1]}.json")
        if not (
            resume
            and unfinished
            and last_folder.read_json("attempt-1.json") == settings
        ):
            run_number += 1
        run = cls(
            run_number,
            get_folder(run_number).count("attempt-*.json") + 1,
            get_folder(run_number),
        )
        run.folder.write_json(f"attempt-{run.attempt}.json", settings)
        return run

    @property
    def labels(self) -> dict[str, int]:
        """The labels attached to each table version this attempt commits."""
        return {"run": self.number, "attempt": self.attempt}

    def wrote(self, table: Table) -> bool:
        """Return whether any attempt of this run committed the table's latest version."""
        latest = table.latest()
        return latest is not None and latest.labels.get("run") == self.number

    def has_finished(self, stage: str) -> bool:
        """Return whether any attempt of this run finished the stage."""
        return self.folder.exists(f"{stage}.json")

    def finish(self, stage: str) -> None:
        """Write a checkpoint marking the stage as complete so it is skipped on resume."""
        self.folder.write_json(f"{stage}.json", self.labels)


def refresh(
    warehouse: Warehouse,
    source: PageSource | None,
    years: Sequence[int] = (),
    *,
    suites: Suites = DEFAULT_SUITES,
    tests: Suites | None = None,
    stated_grain: bool = False,
    resume: bool = False,
) -> Run:
    """Run all stages in order, stopping at the first failure. Existing Gold data stays readable.

    Args:
        source: The source of API pages. If None, the existing Bronze tables are used.
        years: The request years to ingest.
        suites: The check suites for the quality gate.
        tests: Model tests, such as ``DECLARED_TESTS``, that must pass before Gold is published.
        stated_grain: Keep every period in Silver, and build the star schema at that grain.
        resume: Resume the last run if it did not finish. Completed stages and ingested endpoints
            are skipped; any other interrupted stage is rerun in full.

    Raises:
        StageFailedError: A stage failed with a data error.
    """
    run = Run.begin(
        warehouse, {"years": sorted(years), "stated_grain": stated_grain}, resume
    )

    def ingest_pending_endpoints() -> None:
        endpoints = [
            name for name in STATEMENT_NAMES if not run.wrote(warehouse.bronze(name))
        ]
        if source and endpoints:
            ingest(warehouse, source, endpoints, years, run.labels)

    validate_marts = partial(run_model_tests, warehouse, tests) if tests else None
    jobs = {
        "ingest": ingest_pending_endpoints,
        "process": lambda: process(warehouse, stated_grain, run.labels),
        "validate": lambda: validate(warehouse, suites),
        "transform": lambda: transform(
            warehouse, stated_grain, run.labels, validate_marts
        ),
    }
    for stage in STAGES:
        checkpoint = (
            f"{stage}-{gate_fingerprint(warehouse, suites)}"
            if stage == "validate"
            else stage
        )
        if run.has_finished(checkpoint):
            continue
        log.info("Run %d, attempt %d: %s", run.number, run.attempt, stage)
        try:
            jobs[stage]()
        except DataError as error:
            raise StageFailedError(stage, error) from error
        run.finish(checkpoint)
    return run
