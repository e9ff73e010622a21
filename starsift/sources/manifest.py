"""The manifest of Parquet folders in a review store. Every write ends by committing a new manifest version."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from starsift.sources.folders import Folder

# Generated ids start far above other systems' sequential ids to avoid collisions with ids in files loaded later.
# They stay below 2**53, so readers that parse JSON numbers as doubles lose no precision.
GENERATED_ID_RANGE = (5 * 10**15, 2**53 - 1)


class Part(NamedTuple):
    """A folder of data files. ``level`` is its compaction level, or None if excluded from incremental compaction."""

    name: str
    holds_changes: bool
    by_month: bool
    level: int | None


@dataclass(frozen=True)
class Manifest:
    """Store metadata: active ``parts``, each writer's last label and part, the free id range and the load count."""

    parts: list[Part] = field(default_factory=list)
    last_writes: dict[str, tuple[str, Part]] = field(default_factory=dict)
    free_ids: tuple[int, int] = GENERATED_ID_RANGE
    stored_ids_checked: bool = False
    loads: int = 0

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        data = json.loads(text)
        last_writes = {
            writer: (label, Part(*part))
            for writer, (label, part) in data["last_writes"].items()
        }
        parts = [Part(*part) for part in data["parts"]]
        return cls(
            parts,
            last_writes,
            tuple(data["free_ids"]),
            data["stored_ids_checked"],
            data.get("loads", 0),
        )

    def with_part(self, new_part: Part, replaced_parts: list[Part]) -> Manifest:
        return replace(
            self,
            parts=[
                *(part for part in self.parts if part not in replaced_parts),
                new_part,
            ],
        )


class ManifestLog:
    """A versioned manifest log with optimistic concurrency. The highest version is current; conflicts are retried."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.version = 0
        self._manifest = Manifest()

    def latest(self) -> Manifest:
        """Return the current manifest, using exponential search because the log may be too long to list."""
        version, stride = self.version, 1
        while stride:
            if (self._folder / f"version={version + stride}").exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self.version:
            self.version, self._manifest = version, Manifest.from_json(
                self._text(version)
            )
        return self._manifest

    def commit(self, update_fn: Callable[[Manifest], Manifest]) -> Manifest:
        """Apply ``update_fn`` to the current manifest, then commit and return the result."""
        while True:
            updated = update_fn(self.latest())
            text = json.dumps({**asdict(updated), "commit": uuid.uuid4().hex})
            try:
                self._folder.publish(
                    f"version={self.version + 1}", lambda path: self._write(path, text)
                )
            except FileExistsError:
                continue
            if self._text(self.version + 1) == text:
                self.version, self._manifest = self.version + 1, updated
                return updated

    def _write(self, path: str, text: str) -> None:
        Folder(self._folder.spark, f"{path}/manifest.json").write_text(text)

    def _text(self, version: int) -> str:
        return (self._folder / f"version={version}/manifest.json").read_text()
