"""Command-line interface. Each command is a thin wrapper around the library."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from edgeloom.catalog import EDGE_SHARDS, VERTEX_SHARDS
from edgeloom.errors import EdgeloomError
from edgeloom.operators.index_lines import IndexKind
from edgeloom.plans import (
    archive,
    audit,
    clean,
    export,
    index,
    load,
    merge,
    prepare,
    reshard,
)
from edgeloom.plans.incremental_index import IncrementalIndex
from edgeloom.queries.registry import all_queries
from edgeloom.runtime.files import Location
from edgeloom.runtime.session import build_session
from edgeloom.sinks.ordered import Layout
from edgeloom.sources.properties import stored_property_values
from edgeloom.sources.tables import load_edges, load_table, load_tables
from edgeloom.sources.text import read_numbered_lines, require_shards
from edgeloom.streaming.arrivals import watch_shards
from edgeloom.streaming.shards import EdgeIngest

Command = Callable[[SparkSession, Namespace], None]

_ROWS_SHOWN = 50
_ARGUMENTS = {
    "kind": {
        "choices": [kind.value for kind in IndexKind],
        "help": "the kind of index",
    },
    "source": {"help": "a flat folder of delivered text shards"},
    "data": {"help": "a folder of Parquet tables"},
    "out": {"help": "the folder to write to"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "--out": {
        "help": "store the result in this folder instead of showing its first rows"
    },
    "--relations": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "instead of the kind's usual ones",
    },
    "--layout": {
        "choices": [layout.value for layout in Layout],
        "default": Layout.WHOLE_KEYS.value,
        "help": "how a relation is divided into files",
    },
    "--pieces": {
        "type": int,
        "default": 16,
        "help": "the most files for each table and header",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on malformed input, do not quarantine it",
    },
    "--resume": {
        "action": "store_true",
        "help": "finish an earlier run that was stopped",
    },
    "--overwrite": {"action": "store_true", "help": "replace an earlier result"},
}


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build an edge index in which each vertex's edges are contiguous."""
    options = {
        "layout": Layout(args.layout),
        "strict": args.strict,
        "resume": args.resume,
    }
    run = index.index_dataset(
        spark, args.source, args.out, args.kind, args.relations, **options
    )
    print(f"built {len(run.built)} of {len(run.folders)} relations")


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Merge new shards into a versioned edge index."""
    incremental_index = IncrementalIndex(spark, args.out, args.kind, args.relations)
    print(f"applied {len(incremental_index.update(args.source, args.strict))} shards")
    print(*incremental_index.folders().values(), sep="\n")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Append each person's emails and languages to the person shards."""
    options = {"strict": args.strict, "overwrite": args.overwrite}
    merge.merge_vertex_properties(spark, args.source, args.out, **options)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build and verify all three indexes and the merged person shards."""
    options = {"strict": args.strict, "resume": args.resume}
    prepare.prepare_dataset(spark, args.source, args.out, **options).show(
        _ROWS_SHOWN, False
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report invalid files, unknown ids and duplicates in a dataset."""
    audit.audit_delivery(spark, args.source, args.out).show(_ROWS_SHOWN, False)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the edge shards without malformed lines, dangling edges or duplicate pairs."""
    require_shards(Location(spark, args.source), [*EDGE_SHARDS, *VERTEX_SHARDS])
    edges = read_numbered_lines(spark, args.source, EDGE_SHARDS)
    vertices = read_numbered_lines(spark, args.source, VERTEX_SHARDS)
    clean.clean_edge_shards(edges, vertices, args.out)


def _reshard(spark: SparkSession, args: Namespace) -> None:
    """Rewrite all shards as files of equal size, keeping lines, order and headers."""
    reshard.reshard_delivery(spark, args.source, args.out, args.pieces)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Convert the edge and person shards to typed Parquet tables."""
    load.load_typed_edges(spark, args.source, args.out, strict=args.strict)
    load.load_typed_persons(spark, args.source, args.out, strict=args.strict)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw shard lines as the tables that the built-in queries read."""
    archive.archive_delivery(spark, args.source, args.data)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the edge shards that have arrived since the last call to a table."""
    EdgeIngest(spark, args.out).run(watch_shards(spark, args.source, EDGE_SHARDS))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the stored edges and persons as text shards."""
    persons = load_table(spark, args.data, "persons")
    property_tables = load_tables(spark, args.data, "person_emails", "person_languages")
    export.export_edges(
        load_edges(spark, args.data), f"{args.out}/edges", strict=args.strict
    )
    export.export_persons(
        persons,
        stored_property_values(*property_tables),
        f"{args.out}/persons",
        strict=args.strict,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    result = all_queries()[args.name].run(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(_ROWS_SHOWN)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "index": (_index, "kind source out --relations --layout --strict --resume"),
    "update-index": (_update_index, "kind source out --relations --strict"),
    "merge": (_merge, "source out --strict --overwrite"),
    "prepare": (_prepare, "source out --strict --resume"),
    "audit": (_audit, "source out"),
    "clean": (_clean, "source out"),
    "reshard": (_reshard, "source out --pieces"),
    "load": (_load, "source out --strict"),
    "archive": (_archive, "source data"),
    "ingest": (_ingest, "source out"),
    "export": (_export, "data out --strict"),
    "query": (_query, "name data --out"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "edgeloom", description="Prepare, audit and analyse social graphs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job rejects its input and 2 for a usage error."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28}{query.summary}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("edgeloom").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"edgeloom {args.command}"),
            args,
        )
    except (EdgeloomError, ValueError) as error:
        print(f"edgeloom: {error}", file=sys.stderr)
        return 1
    return 0
