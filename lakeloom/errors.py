"""Exception types that callers may want to handle separately."""

from pyspark.sql import DataFrame


class SettingsError(ValueError):
    """The settings are incomplete, inconsistent or incompatible with the data."""


class NoDataError(RuntimeError):
    """An entity that does not allow soft failure has no data to load."""


class IncompleteListingError(RuntimeError):
    """A paginated API listing is missing a page."""


class DamagedFileError(ValueError):
    """A file is corrupt or invalid for its format."""


class InvalidRowsError(RuntimeError):
    """No rows were sent because ``invalid`` of the ``unloaded`` rows do not match the destination schema."""

    def __init__(self, message: str, unloaded: int, invalid: int) -> None:
        super().__init__(message)
        self.unloaded, self.invalid = unloaded, invalid


class StepsFailedError(RuntimeError):
    """One or more steps in a stage exhausted their retries."""


class DeliveryError(RuntimeError):
    """The data in a downstream system does not match what was sent."""


class PushPausedError(DeliveryError):
    """A push reached the per-run batch limit with batches still pending."""


class RejectedRowsError(DeliveryError):
    """A bulk API rejected some rows. ``outcomes`` contains the result for every row."""

    def __init__(self, message: str, outcomes: DataFrame) -> None:
        super().__init__(message)
        self.outcomes = outcomes
