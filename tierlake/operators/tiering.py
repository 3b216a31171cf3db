"""Size-tiered compaction policy that limits both small writes and write amplification."""

from collections.abc import Sequence

_FAN_IN = 4
# Just over 1 / (_FAN_IN - 1), so that similarly sized writes are compacted once enough accumulate.
_NEWER_SIZE_RATIO = 0.4


def count_writes_to_compact(sizes: Sequence[float]) -> int:
    """Return how many of the newest writes to compact, given all sizes from oldest to newest.

    A write is compacted only once the newer writes total several times its size. This keeps both
    the rewrites per row and the number of remaining writes logarithmic.
    """
    for start in range(len(sizes) - _FAN_IN + 1):
        if sizes[start] <= _NEWER_SIZE_RATIO * sum(sizes[start + 1 :]):
            return len(sizes) - start
    return 0
