"""Streaming jobs that process a delivery's lines as its shards arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.catalog import PERSON_PROPERTIES
from edgeloom.functions.fields import first_field
from edgeloom.operators.index_lines import IndexKind, check_indexable, build_index_lines
from edgeloom.operators.joins import lookup_join
from edgeloom.operators.properties import append_lists
from edgeloom.plans.index import publish_relation
from edgeloom.runtime.files import Location
from edgeloom.runtime.scratch import checkpoint
from edgeloom.sinks.ordered import stage_ordered_text
from edgeloom.sinks.quarantine import filter_accepted, filter_rejected
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources.edges import edge_lines, parse_edges, text_edge_columns
from edgeloom.sources.properties import parse_properties
from edgeloom.sources.tables import LINES_SCHEMA
from edgeloom.sources.vertices import parse_vertices
from edgeloom.streaming.batch_table import BatchTable, keep_latest
from edgeloom.streaming.job import StreamJob

_ID_CLUSTERS = 4096


class _LineJob(StreamJob):
    """Base class for jobs that quarantine malformed lines."""

    def read_quarantine(self) -> DataFrame:
        return self._read_appended(
            "quarantine", "file_name string, line string, reason string"
        )

    def _drain_screened(self, parsed: DataFrame, **writers: DataStreamWriter) -> None:
        self._drain(
            quarantine=self._append_to("quarantine", filter_rejected(parsed)), **writers
        )


class EdgeIngest(_LineJob):
    """Appends edges from incoming shards to a table partitioned by relation."""

    def run(self, lines: DataFrame) -> None:
        parsed = parse_edges(lines)
        edges = filter_accepted(parsed).select(
            "file_name", "relation", *text_edge_columns()
        )
        self._drain_screened(
            parsed, edges=self._append_to("edges", edges, ["relation"])
        )

    def read(self) -> DataFrame:
        schema = (
            "file_name string, relation string, src string, dst string, prop string"
        )
        return self._read_appended("edges", schema)


class ReverseIndexStream(_LineJob):
    """Appends the reversed edges of all directed relations to a table readable after each batch.

    Sorting is deferred to ``publish``, so a batch's cost depends on its size, not the table's.
    """

    _KIND = IndexKind.REVERSE

    def run(self, lines: DataFrame) -> None:
        parsed = check_indexable(edge_lines(lines, self._KIND.relations()), self._KIND)
        edges = build_index_lines(filter_accepted(parsed), self._KIND)
        self._drain_screened(parsed, edges=self._append_to("edges", edges))

    def read(self) -> DataFrame:
        return self._read_appended("edges", "relation string, line string")

    def publish(self) -> list[Location]:
        """Commit all ingested edges as a new version of ``<root>/index`` and return its folders."""
        headers = self._KIND.headers(self._KIND.relations())
        index_table = VersionedTable(self.spark, self.root / "index")
        with index_table.writing() as version, version.staging() as staging:
            staged = stage_ordered_text(self.read(), staging / "sorted", headers)
            for relation, files in staged.items():
                publish_relation(files, version / relation, self._KIND)
        return [version / relation for relation in headers]


class PersonMergeStream(_LineJob):
    """Maintains merged person lines as person and property lines arrive in any order.

    All lines are appended to a log. Each batch recomputes the merged lines for its ids from the log,
    so list order does not depend on arrival order. The log is clustered by a hash of the id,
    and a batch reads only the clusters of its own ids.
    """

    def run(self, lines: DataFrame) -> None:
        """Process a stream of numbered lines from person, email and language shards."""
        merge_writer = self._for_each_batch(lines, self._merge)
        self._drain_screened(parse_properties(lines), merged=merge_writer)

    def read(self) -> DataFrame:
        return self._merged().read()

    def _merged(self) -> BatchTable:
        return BatchTable(
            self.root / "merged", LINES_SCHEMA, keep_latest("file_name", "line_no")
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        schema = f"{LINES_SCHEMA}, vertex_id string, cluster int"
        log = BatchTable(self.root / "lines", schema, clustered_by="cluster")
        vertex_id = first_field(col("line"))
        person_lines = batch.filter(col("file_name").startswith("person_"))
        keyed = person_lines.withColumns(
            {"vertex_id": vertex_id, "cluster": pmod(F.hash(vertex_id), _ID_CLUSTERS)}
        )
        log.commit(keyed, batch_id)
        candidates = log.read(batch_id + 1).filter(
            log.matching(keyed.select("cluster"))
        )
        affected_ids = keyed.select("vertex_id").distinct()
        lines = checkpoint(
            lookup_join(candidates, affected_ids, "vertex_id", "left_semi")
        )
        merged = append_lists(
            parse_vertices(lines, ["person"]),
            filter_accepted(parse_properties(lines)),
            [p.name for p in PERSON_PROPERTIES],
        )
        self._merged().commit(merged.select("file_name", "line_no", "line"), batch_id)
