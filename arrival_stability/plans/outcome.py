"""Result and error types for jobs that can fail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


class JobFailedError(RuntimeError):
    """Raised when a job fails. The message gives the reason."""


@dataclass(frozen=True)
class JobResult:
    """A job's full report, available on both success and failure, and the names of any failed items."""

    report: DataFrame
    failures: tuple[str, ...]

    def raise_on_failure(self) -> DataFrame:
        """Raise `JobFailedError` if there are failures; otherwise return the report."""
        if self.failures:
            raise JobFailedError(f"Failed: {', '.join(self.failures)}")
        return self.report
