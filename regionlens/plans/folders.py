"""Storage locations for job outputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Folders:
    """Paths or URIs of the four storage locations, which every executor must be able to access."""

    raw: str
    processed: str
    exports: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> Folders:
        """Return the default layout, with one subfolder of ``root`` per location."""
        root = root.rstrip("/")
        return cls(
            f"{root}/raw", f"{root}/processed", f"{root}/exports", f"{root}/warehouse"
        )
