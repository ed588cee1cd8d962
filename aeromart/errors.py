"""Custom exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


class ConfigurationError(ValueError):
    """Raised when the session or job configuration prevents the job from running safely."""
