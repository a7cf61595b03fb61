"""Exceptions raised by jobs when an enforced check fails."""


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails and enforcement is enabled."""


class ClassificationError(RuntimeError):
    """Raised when the classification service rejects requests and enforcement is enabled."""
