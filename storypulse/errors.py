"""Exceptions raised when a job's inputs cannot produce a meaningful result."""


class MissingInputError(FileNotFoundError):
    """A table or saved model is missing or only partially written."""


class SchemaError(ValueError):
    """An input is missing a declared column or has a column of the wrong type."""


class TierEdgesError(ValueError):
    """Ties in the engagement counts would produce duplicate tier edges."""


class NoTrainingDataError(ValueError):
    """There are too few usable rows to fit a model."""
