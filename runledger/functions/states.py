"""Stage states implied by the three nullable columns of a stage row.

A stage row has no status column: its state follows from ``stage_start``,
``stage_end`` and ``stage_error``.  Setting an error does not set the end.
Where several stages stand in one row, ``name`` says whose columns to read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _cols(name: str = "stage"):
    return F.col(f"{name}_start"), F.col(f"{name}_end"), F.col(f"{name}_error")


def pending(name: str = "stage") -> Column:
    """Start, end and error all NULL."""
    s, e, x = _cols(name)
    return s.isNull() & e.isNull() & x.isNull()


def touched(name: str = "stage") -> Column:
    """Start or end set."""
    s, e, _ = _cols(name)
    return s.isNotNull() | e.isNotNull()


def finished(name: str = "stage") -> Column:
    """Start and end set, whatever the error."""
    s, e, _ = _cols(name)
    return s.isNotNull() & e.isNotNull()


def succeeded(name: str = "stage") -> Column:
    """Finished without error."""
    return finished(name) & F.col(f"{name}_error").isNull()


def failed() -> Column:
    """Error set."""
    return F.col("stage_error").isNotNull()


def incomplete() -> Column:
    """Start or end NULL."""
    s, e, _ = _cols()
    return s.isNull() | e.isNull()


def state_name() -> Column:
    """One of failed, succeeded, pending, running (in that order of precedence)."""
    s, e, _ = _cols()
    return (
        F.when(failed(), "failed")
        .when(finished(), "succeeded")
        .when(s.isNull() & e.isNull(), "pending")
        .otherwise("running")
    )
