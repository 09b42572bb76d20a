"""Prepare, audit and analyse large social-network graphs with PySpark."""

import sys

from pyspark import cloudpickle

from edgeloom.catalog import ListProperty, Relation
from edgeloom.operators.index_lines import IndexKind
from edgeloom.plans.incremental_index import IncrementalIndex
from edgeloom.plans.index import index_dataset
from edgeloom.plans.merge import merge_vertex_properties
from edgeloom.plans.prepare import prepare_dataset
from edgeloom.plans.table_index import write_columnar_index, write_text_index
from edgeloom.sinks.ordered import Layout
from edgeloom.sinks.quarantine import Quarantine
from edgeloom.sources.edges import scan_edges
from edgeloom.sources.properties import scan_properties
from edgeloom.sources.vertices import scan_persons, scan_vertices

__all__ = [
    "IncrementalIndex",
    "IndexKind",
    "Layout",
    "ListProperty",
    "Quarantine",
    "Relation",
    "index_dataset",
    "merge_vertex_properties",
    "prepare_dataset",
    "scan_edges",
    "scan_persons",
    "scan_properties",
    "scan_vertices",
    "write_columnar_index",
    "write_text_index",
]

# Pickle the few functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
