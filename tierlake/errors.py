"""Custom exceptions raised by tierlake jobs."""


class LakeError(Exception):
    """Base class for all tierlake exceptions."""


class TableNotFoundError(LakeError):
    """No fully written table exists at the given path."""


class ConcurrentWriteError(LakeError):
    """Another job committed to the table after this job opened it."""


class CheckpointMismatchError(LakeError):
    """A streaming table and its checkpoint are out of sync."""


class UnmanagedDataError(LakeError):
    """The target path contains unmanaged Parquet data that other readers would still see."""


class MergeConflictError(LakeError):
    """Multiple source rows match the same target row, so the merge result is undefined."""


class CheckFailedError(LakeError):
    """A validation check failed in strict mode."""
