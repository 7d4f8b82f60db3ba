"""Exceptions for invalid job input and pipeline failures."""


class GaugehouseError(Exception):
    """Base class for all errors raised by this library."""


class SchemaMismatchError(GaugehouseError):
    """The input columns do not match the target schema."""


class EmptySnapshotError(GaugehouseError):
    """A scraped snapshot is empty; applying it would expire every current dimension record."""


class NoReadingsError(GaugehouseError):
    """A nightly run's pages contained no readings even though there are active stations."""


class OutOfOrderRunError(GaugehouseError):
    """A run is dated before one that has already been applied."""


class ConcurrentWriteError(GaugehouseError):
    """Another writer committed to a table first."""


class DataQualityError(GaugehouseError):
    """Stored data violates a quality rule that downstream consumers rely on."""


class StageFailedError(GaugehouseError):
    """A stage of a multi-stage job failed; downstream stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
