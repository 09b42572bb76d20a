"""Update an index incrementally without rereading previously applied shards."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from edgeloom.catalog import Relations
from edgeloom.operators.index_lines import IndexKind
from edgeloom.plans.index import publish_relation, stage_index
from edgeloom.runtime.files import Location, PathLike
from edgeloom.sinks.quarantine import get_malformed_policy
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources.indexes import read_index_lines
from edgeloom.sources.text import as_lines

_MANIFEST = "_manifest.json"


class IncrementalIndex:
    """A versioned text index under ``root``.

    Each version's manifest lists the shards applied so far and the version that stores each
    relation, so relations with no new shards are not rewritten. Shards are tracked by file name
    and must not change once applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        kind: IndexKind | str,
        relations: Relations | None = None,
    ) -> None:
        self._spark = spark
        self._versions = VersionedTable(spark, root)
        self._kind = IndexKind(kind)
        self._relations = self._kind.relations(relations)

    def folders(self) -> dict[str, Location]:
        """Return the current index folder for each relation with at least one applied shard."""
        relation_versions = self._manifest()["held_in"]
        return {
            name: self._versions.root / version / name
            for name, version in relation_versions.items()
        }

    def update(self, source: PathLike, strict: bool = False) -> list[str]:
        """Merge new shards from ``source`` into the index and return their names."""
        source, manifest = Location(self._spark, source), self._manifest()
        applied_shards = set(manifest["applied"])
        new_shards = {
            name: size
            for name, size in source.file_sizes().items()
            if name not in applied_shards
            and any(r.shards.matches(name) for r in self._relations)
        }
        if not new_shards:
            return []
        changed_relations = [
            r for r in self._relations if any(map(r.shards.matches, new_shards))
        ]
        current_folders = self.folders()
        folders_to_merge = [
            current_folders[r.name]
            for r in changed_relations
            if r.name in current_folders
        ]
        existing_bytes = sum(
            sum(folder.file_sizes().values()) for folder in folders_to_merge
        )

        with self._versions.writing() as version, version.staging() as staging:
            staged_files = stage_index(
                as_lines(
                    self._spark.read.text(
                        [(source / name).for_reading for name in new_shards]
                    )
                ),
                staging / "sorted",
                self._kind,
                changed_relations,
                on_malformed=get_malformed_policy(version, strict),
                expected_bytes=existing_bytes + sum(new_shards.values()),
                already_indexed=(
                    read_index_lines(self._spark, folders_to_merge)
                    if folders_to_merge
                    else None
                ),
            )
            for relation, files in staged_files.items():
                publish_relation(files, version / relation, self._kind)
            manifest["applied"] = sorted(applied_shards | set(new_shards))
            manifest["held_in"].update(dict.fromkeys(staged_files, version.name))
            (version / _MANIFEST).write_text(json.dumps(manifest, indent=1))
        return sorted(new_shards)

    def _manifest(self) -> dict:
        if not self._versions.committed():
            return {"kind": self._kind.value, "applied": [], "held_in": {}}
        manifest = json.loads((self._versions.latest() / _MANIFEST).read_text())
        if manifest["kind"] != self._kind.value:
            raise ValueError(f"{self._versions.root} holds a {manifest['kind']} index")
        return manifest
