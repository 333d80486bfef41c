"""Exception and warning types that callers can handle separately."""


class SchemaError(ValueError):
    """An input is missing a required column or has an unrecognized column name."""


class DataQualityError(RuntimeError):
    """Input rows failed an enforced data quality check."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first."""


class CheckpointError(RuntimeError):
    """A stream was started on results that another checkpoint wrote. Going on would skip or double rows."""

    def __init__(self, output_path: str):
        super().__init__(
            f"{output_path} was written under another checkpoint: restore that, or use a new folder"
        )


class NoDataWarning(UserWarning):
    """A request was valid but returned no rows."""
