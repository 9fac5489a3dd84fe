"""veritable: data validation, reconciliation and layered loads on Spark.

Every operator takes DataFrames (or a session plus paths) and returns lazy
DataFrames.  Nothing is collected except the small control sheet of a suite.
"""

from veritable.context import RunContext, shared_dir

__all__ = ["RunContext", "shared_dir"]
