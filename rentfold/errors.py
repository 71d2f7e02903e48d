"""Application errors raised explicitly by jobs, as opposed to cluster failures."""


class RentfoldError(Exception):
    """Base class of all errors raised by this package."""


class SettingsError(RentfoldError):
    """A path or setting is missing or unsafe to use."""


class ExtractError(RentfoldError):
    """A source extract is missing, unreadable or empty, or lacks required columns."""


class DataCheckError(RentfoldError):
    """Data failed a pre-write validation check."""


class ConcurrentRunError(RentfoldError):
    """Another run is working on the same output."""


class StageError(RentfoldError):
    """A stage of the monthly close failed on every attempt."""

    def __init__(self, run_id: str, stage: str, cause: BaseException):
        super().__init__(f"Run {run_id} stopped in stage {stage}: {cause}")
        self.run_id = run_id
        self.stage = stage
