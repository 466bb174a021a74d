"""Track the completed steps of a long-running job so it can resume after an interruption."""

from pyspark.sql import SparkSession

from playtally.sources import files
from playtally.sources.files import join_path

_FINISHED = "_FINISHED"


class ProgressTracker:
    """Track the completed steps of the current job run as marker files in a directory.

    A new tracker resumes the latest run if it is unfinished. Otherwise it starts a new run, so
    rerunning a finished job recomputes its output instead of reusing earlier results.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        run_id = max(map(int, files.list_directory(spark, checkpoint_dir)), default=1)
        if files.exists(spark, join_path(checkpoint_dir, str(run_id), _FINISHED)):
            run_id += 1
        self._spark = spark
        self._folder = join_path(checkpoint_dir, str(run_id))

    def done(self) -> set[str]:
        """Return the steps completed in this run."""
        return set(files.list_directory(self._spark, self._folder))

    def record(self, step: str) -> None:
        """Mark a step's output as complete."""
        files.create_marker(self._spark, join_path(self._folder, step))

    def finish(self) -> None:
        """Mark the run as finished."""
        self.record(_FINISHED)
