"""Exceptions that callers can handle."""


class LotlineError(Exception):
    """Base class for errors that abort a job."""


class FeedError(LotlineError):
    """A feed is missing or cannot be parsed."""


class ConstraintError(LotlineError):
    """Newly written tables violate a key constraint or fail reconciliation."""


class PublishConflictError(LotlineError):
    """A concurrent job published first; retry against its release."""
