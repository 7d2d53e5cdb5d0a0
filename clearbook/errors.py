"""Exception raised when a job's reconciliation checks fail."""


class ReconciliationError(RuntimeError):
    """Rows were lost or multiplied, or two figures that must agree do not."""
