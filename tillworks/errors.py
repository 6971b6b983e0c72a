"""User-facing exceptions raised by the library."""


class TillworksError(Exception):
    """Base class for all tillworks exceptions."""


class InputError(TillworksError):
    """An input is missing, empty or lacks a required column."""


class OutputError(TillworksError):
    """An output location cannot be used."""


class ModelNotFoundError(TillworksError):
    """No saved model has the requested name."""


class SummaryTooLargeError(TillworksError):
    """A result is too large to collect to the driver."""


class ConvergenceError(TillworksError):
    """An iterative fit did not converge within its tolerance."""
