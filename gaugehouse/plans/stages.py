"""Sequential execution of a job's named stages."""

import logging
from collections.abc import Callable, Mapping

from gaugehouse.errors import StageFailedError

log = logging.getLogger(__name__)

StageListener = Callable[[str], None]


def run_stages(
    stages: Mapping[str, Callable[[], object]],
    before_stage: StageListener | None = None,
) -> None:
    """Run the stages in order, raising ``StageFailedError`` with the name of the first to fail.

    ``before_stage`` is a monitoring callback invoked with each stage name before that stage runs.
    It can abort the job by raising an exception.
    """
    for name, stage in stages.items():
        log.info("starting stage %s", name)
        try:
            if before_stage:
                before_stage(name)
            stage()
        except Exception as error:
            raise StageFailedError(name, error) from error
