"""Exceptions that jobs raise explicitly, always before modifying their target."""


class StockError(RuntimeError):
    """Base class for this package's exceptions."""


class StoreNotFoundError(StockError):
    """No lake or table exists at the path. It is not treated as empty because the path may be mistyped."""


class TotalsMismatchError(StockError):
    """The control totals of the written data do not match those of the source."""


class ConcurrentModificationError(StockError):
    """Another job modified the target concurrently. It is safe to retry."""


class IncompleteLoadError(StockError):
    """A load's commit to the lake is still in progress or was interrupted."""


def summarize_error(error: BaseException) -> str:
    """Return a one-line error summary for reports, without the Java stack trace."""
    java_error = getattr(error, "java_exception", None)
    message = (
        java_error.toString()
        if java_error is not None
        else f"{type(error).__name__}: {error}"
    )
    return message.splitlines()[0]
