"""Exceptions that abort a job before it publishes. Invalid arguments raise a plain ``ValueError``."""


class Refused(Exception):
    """The job aborted intentionally without publishing any output."""


class InsufficientClientsError(Refused):
    """The window contains too few clients for a reliable fit."""


class MissingParametersError(Refused):
    """No parameter row applies to the run date."""


class ConvergenceError(Refused):
    """The parameter optimization did not converge."""


class InvalidExtractError(Refused):
    """The staged extract is missing, has expired, or does not match the requested rows or columns."""


class OtherSettings(Refused, ValueError):
    """The stored state was built with different settings and is incompatible with the current ones."""
