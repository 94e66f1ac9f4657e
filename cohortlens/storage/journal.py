"""Track completed stages so that a long run can be resumed."""

import logging
from collections.abc import Callable, Sequence

from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import Versions

logger = logging.getLogger(__name__)


class RunJournal:
    """Resumes the last run if it is incomplete and has the same inputs and settings; otherwise starts a new run."""

    def __init__(
        self, location: Location, inputs: Sequence[Location], settings: object = None
    ):
        runs = Versions(location)
        fingerprint = "\n".join(
            [*(source.stamp() for source in inputs), repr(settings)]
        )
        run_folder = next(iter(runs.live()), None)
        if (
            run_folder is None
            or (run_folder / "finished").exists()
            or (run_folder / "inputs").read_text() != fingerprint
        ):
            with runs.publish() as run_folder:
                (run_folder / "inputs").write_text(fingerprint)
        self._folder = run_folder

    def run(self, *stages: Callable[[], object]) -> None:
        """Run the stages in order, skipping those already completed in this run. Stages are keyed by ``__name__``."""
        for stage in stages:
            self.run_as(stage.__name__, stage)

    def run_as(self, name: str, stage: Callable[[], object]) -> None:
        """Run ``stage`` unless a stage called ``name`` has already completed in this run."""
        marker = self._folder / f"{name}.done"
        if marker.exists():
            logger.info("Stage %s has already finished.", name)
            return
        stage()
        marker.write_text("")
        logger.info("Stage %s finished.", name)

    def finish(self) -> None:
        """Mark the run as complete so that the next one starts from scratch."""
        (self._folder / "finished").write_text("")
