"""Storage paths for the lake's layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """The path of each layer, which can be any URI that Spark can read and write."""

    landing: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with each layer in a subdirectory of `root` named after it."""
        root = str(root).rstrip("/")
        return cls(
            f"{root}/landing", f"{root}/bronze", f"{root}/silver", f"{root}/gold"
        )
