"""Build edge indexes from text shards, sorted so that each vertex's edges are contiguous."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.catalog import Relation, Relations
from edgeloom.errors import EdgeloomError, OutputExistsError
from edgeloom.operators.index_lines import IndexKind, check_indexable, build_index_lines
from edgeloom.operators.ranges import Sample, is_sampled, sample_fraction
from edgeloom.runtime.files import Location, PathLike, move_files
from edgeloom.runtime.scratch import checkpoint
from edgeloom.sinks.ordered import Layout, stage_ordered_text
from edgeloom.sinks.quarantine import (
    QUARANTINE_FOLDER,
    OnMalformed,
    Quarantine,
    filter_accepted,
    handle_malformed,
)
from edgeloom.sources.edges import edge_lines
from edgeloom.sources.text import read_lines, require_shards

logger = logging.getLogger(__name__)

# Consecutive relations are sorted in batches of up to this many source bytes. A failed batch is
# retried one relation at a time, so this only affects the work lost to a failure, not the output.
BATCH_BYTES = 16 * 1024**3
TYPICAL_LINE_BYTES = 32


@dataclass(frozen=True)
class IndexRun:
    """The output folders of all requested relations and the names of those built by this run."""

    folders: list[Location]
    built: list[str]


def index_dataset(
    spark: SparkSession,
    source: PathLike,
    out: PathLike,
    kind: IndexKind | str,
    relations: Relations | None = None,
    *,
    layout: Layout = Layout.WHOLE_KEYS,
    strict: bool = False,
    resume: bool = False,
    check: Callable[[Location], None] | None = None,
) -> IndexRun:
    """Build a ``forward``, ``reverse`` or ``dual`` index in ``<out>/<relation>/`` per relation.

    Files are sorted by first field in ascending UTF-8 byte order, and each starts with the header.
    Nothing is written if a relation is unknown, has no shards or already has a folder. Malformed
    lines go to ``<out>/_quarantine``, or fail their relation if ``strict`` is set.

    Relations are committed in order, each with a ``_SUCCESS`` marker, and are retained if a later
    one fails. ``resume`` skips committed relations, and moves aside and rebuilds any folder without
    a marker. ``check`` is called with each folder just before its marker is written, and may raise
    to abort the run.
    """
    kind = IndexKind(kind)
    relations = kind.relations(relations)
    source, out = Location(spark, source), Location(spark, out)
    pending = [r for r in relations if not _is_finished(out / r.name, kind, resume)]
    shards = require_shards(source, [r.shards for r in pending])
    sizes = {name: sum(file_sizes.values()) for name, file_sizes in shards.items()}

    batches = deque(_batch_relations(pending, sizes))
    while batches:
        batch = batches.popleft()
        logger.info(
            "sorting the %s index of %s", kind.value, ", ".join(r.name for r in batch)
        )
        with out.staging() as staging:
            rejects_dir = staging / "rejected"
            try:
                staged_files = stage_index(
                    read_lines(spark, source, [r.shards for r in batch]),
                    staging / "sorted",
                    kind,
                    batch,
                    on_malformed=(
                        "error" if strict else Quarantine(rejects_dir, ("relation",))
                    ),
                    layout=layout,
                    expected_bytes=sum(sizes[r.name] for r in batch),
                )
            except (EdgeloomError, PySparkException, Py4JJavaError, OSError) as error:
                if len(batch) == 1:
                    raise
                logger.warning("sorting the relations one by one after: %.200s", error)
                batches.extendleft([relation] for relation in reversed(batch))
                continue
            for name in (r.name for r in batch):
                _publish_rejects(rejects_dir, out / QUARANTINE_FOLDER, name)
                (out / name).set_aside()
                publish_relation(staged_files[name], out / name, kind, check)
    return IndexRun([out / r.name for r in relations], [r.name for r in pending])


def stage_index(
    lines: DataFrame,
    staging: Location,
    kind: IndexKind,
    relations: Sequence[Relation],
    *,
    on_malformed: OnMalformed,
    expected_bytes: int,
    layout: Layout = Layout.WHOLE_KEYS,
    already_indexed: DataFrame | None = None,
) -> dict[str, list[Location]]:
    """Sort delivered ``lines`` and any existing index lines into staged index files.

    The input is scanned twice: once to collect malformed lines and a sample, and once to sort.
    """
    fraction = sample_fraction(lines.sparkSession, expected_bytes // TYPICAL_LINE_BYTES)
    validated = check_indexable(lines, kind)
    is_malformed_or_sampled = col("reason").isNotNull() | is_sampled(fraction)
    malformed_or_sampled = checkpoint(
        edge_lines(validated.filter(is_malformed_or_sampled), relations)
    )

    entries = build_index_lines(edge_lines(filter_accepted(validated), relations), kind)
    sampled_entries = build_index_lines(
        handle_malformed(malformed_or_sampled, on_malformed), kind
    )
    if already_indexed is not None:
        entries = entries.unionByName(already_indexed)
        sampled_entries = sampled_entries.unionByName(
            already_indexed.filter(is_sampled(fraction))
        )
    sample = Sample(sampled_entries, fraction)
    return stage_ordered_text(entries, staging, kind.headers(relations), layout, sample)


def publish_relation(
    files: Sequence[Location],
    folder: Location,
    kind: IndexKind,
    check: Callable[[Location], None] | None = None,
) -> None:
    """Move staged files into the folder named after their relation, and mark it complete."""
    folder.make_folder()
    move_files(
        (file, folder / kind.file_name(folder.name, n)) for n, file in enumerate(files)
    )
    if check:
        check(folder)
    folder.mark_complete()


def _is_finished(folder: Location, kind: IndexKind, resume: bool) -> bool:
    if not resume and folder.exists():
        raise OutputExistsError(f"{folder} already exists")
    finished = resume and folder.is_complete()
    if finished and not (folder / kind.file_name(folder.name, 0)).exists():
        raise OutputExistsError(
            f"{folder} holds something other than a {kind.value} index"
        )
    return finished


def _publish_rejects(
    rejects_dir: Location, quarantine: Location, relation: str
) -> None:
    partition = f"relation={relation}"
    (quarantine / partition).set_aside()
    if (rejects_dir / partition).exists():
        (rejects_dir / partition).move_to(quarantine.make_folder() / partition)


def _batch_relations(
    relations: Sequence[Relation], sizes: Mapping[str, int]
) -> Iterator[list[Relation]]:
    batch: list[Relation] = []
    for relation in relations:
        if batch and sum(sizes[r.name] for r in [*batch, relation]) > BATCH_BYTES:
            yield batch
            batch = []
        batch.append(relation)
    if batch:
        yield batch
