"""Running streaming queries: output modes, triggers, checkpoints, names and shared work folders."""

from riverbank.streaming.control import batch_starts, configure, drain, follow, run_available, start_named, state_partitions, stop_gracefully, trigger
from riverbank.streaming.workdir import work_dir

__all__ = ["batch_starts", "configure", "drain", "follow", "run_available", "start_named", "state_partitions", "stop_gracefully", "trigger", "work_dir"]
