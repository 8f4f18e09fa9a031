"""Runtime utilities for all jobs: shared storage, Arrow tasks and skew-tolerant joins."""
