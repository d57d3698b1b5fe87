"""Exception types that let a scheduler distinguish between failure modes."""


class SchemaError(ValueError):
    """A source column is missing or has an unexpected data type."""


class DataCheckError(RuntimeError):
    """A result failed a data quality check that downstream stages rely on."""


class SourceChangedError(RuntimeError):
    """A source was replaced after a stream started reading it."""


class WriteConflictError(RuntimeError):
    """A transaction conflicted with a concurrent writer. Nothing was committed; retry the job."""
