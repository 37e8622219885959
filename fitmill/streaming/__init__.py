"""Incremental streaming jobs. Each processes the files that have arrived since its last run, then stops.

A job keeps its checkpoint and all other state in `output_dir`. Rerunning it with the same directory, on a schedule or
after a failure, gives exactly-once semantics. Each module lists its jobs in `__all__`.
"""
