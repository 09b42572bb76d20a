"""Finding benchmark items inside documents, with DataFrame functions only.

A document is compared with an item through its windows of the item's own length:

1. Windows that cannot reach the similarity, because too few of their shingles occur in any item
   of that length, are passed over. This loses nothing and spares nearly all of a corpus.
2. The others, and the items, get a SimHash of their weighted shingles.
3. A multi-index finds every window and item whose fingerprints lie within a Hamming radius.
4. The exact weighted Jaccard similarity of their shingles decides.

A shingle weighs less the more items hold it, so that a template which items share counts little.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from edgeloom.llm.columns import (
    join_by_document_keys,
    document_keys,
    let,
    positions,
    unpack,
    words,
)
from edgeloom.llm.simhash import MultiIndex, simhash
from edgeloom.operators.joins import lookup_join
from edgeloom.operators.projection import with_columns_no_pushdown
from edgeloom.runtime.scratch import store

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The weight of a shingle that at most one item holds. Whole weights keep every sum exact.
FULL_WEIGHT = 60
_DOCUMENT_KEYS = ["doc_key", "text_hash"]
_WINDOW_KEYS = [*_DOCUMENT_KEYS, "size", "start"]
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """When a window matches an item. Words are runs of letters and digits, in lower case.

    A verbatim item is always found. The default index finds about 95% of the windows that are
    just at a similarity of 0.8, and 99.8% of those at 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    index: MultiIndex = MultiIndex()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 1]"
            )

    def runs(self, tokens: Column) -> Column:
        """Each shingle of ``tokens`` as a struct of words. Fewer words than one make a short one.

        Shifted copies are zipped, since a lambda over positions would not be compiled.
        """
        n_words = F.size(tokens)
        count = greatest(n_words - self.shingle_words + 1, least(n_words, lit(1)))
        return arrays_zip(
            *(F.slice(tokens, n + 1, count) for n in range(self.shingle_words))
        )

    def shingles(self) -> Column:
        """The hashes of the ``runs`` of ``text``."""
        return transform(let(_tokens(), self.runs), lambda run: xxhash64(run))


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add whether a document is ``contaminated`` by an ``item_id`` and ``text`` of ``benchmark``.

    ``n_items`` counts the items found. ``item_id``, ``similarity`` and ``start_word`` describe the
    best match and are null in a clean document; ties go to the smaller id and the earlier start.

    Texts that are null or have no words match nothing, on either side, and an item shorter than a
    shingle matches only a text of just its words. Repeated items count once, repeated documents
    get the same result, and ids may be null. With an empty benchmark all documents are clean.
    """
    best = F.min(struct(-col("similarity"), "item_id", "start", "similarity"))
    findings = _find_matches(docs, benchmark, matching).groupBy(*_DOCUMENT_KEYS)
    rows = join_by_document_keys(
        docs, findings.agg(count_distinct("item").alias("n_items"), best.alias("best"))
    )
    results = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        "item_id": col("best.item_id"),
        "similarity": col("best.similarity"),
        "start_word": col("best.start"),
    }
    return unpack(rows, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that ``mark_contaminated`` finds clean, with their own columns."""
    found = _find_matches(docs, benchmark, matching).select(*_DOCUMENT_KEYS).distinct()
    return unpack(join_by_document_keys(docs, found, "left_anti"))


def _tokens() -> Column:
    return words(lower("text"), _WORD_PATTERN)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Every ``_WINDOW`` that matches an ``item``, with its ``item_id`` and their ``similarity``."""
    item_terms = _item_terms(benchmark, matching)
    items = item_terms.groupBy("item", "item_id", "size").agg(
        simhash("shingle", "item_mass").alias("fingerprint"),
        F.sum("item_mass").alias("item_total"),
    )
    weights = item_terms.select("shingle", "weight").distinct()

    shingles = _candidate_windows(docs, item_terms, matching)
    counted = shingles.groupBy(*_WINDOW_KEYS, "shingle").count()
    mass = (col("count") * coalesce("weight", lit(FULL_WEIGHT))).alias("mass")
    terms = store(
        lookup_join(counted, weights, "shingle").select(*_WINDOW_KEYS, "shingle", mass)
    )
    windows = terms.groupBy(*_WINDOW_KEYS).agg(
        simhash("shingle", "mass").alias("fingerprint"), F.sum("mass").alias("total")
    )

    candidates = lookup_join(
        terms, matching.index.join(windows, items, ["size"]), _WINDOW_KEYS, "inner"
    )
    in_item = item_terms.select("item", "shingle", "item_mass")
    shared = lookup_join(candidates, in_item, ["item", "shingle"], "inner")
    overlap = F.sum(least("mass", "item_mass"))
    similarity = overlap / (F.max("total") + F.max("item_total") - overlap)
    pairs = shared.groupBy(*_WINDOW_KEYS, "item", "item_id").agg(
        similarity.alias("similarity")
    )
    return pairs.filter(col("similarity") >= matching.similarity)


def _item_terms(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each ``shingle`` of each ``item`` of ``size`` shingles, its ``weight`` and ``item_mass``."""
    items = with_columns_no_pushdown(
        benchmark.select("item_id", "text").distinct(),
        {"item": xxhash64("item_id", "text"), "shingles": matching.shingles()},
    )
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    occurrences = items.select("item", "item_id", size, shingle)
    terms = store(occurrences.groupBy(*occurrences.columns).count())
    weights = terms.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / F.count("*")).alias("weight")
    )
    weighted = lookup_join(terms, weights, "shingle")
    return store(weighted.withColumn("item_mass", col("count") * col("weight")))


def _candidate_windows(
    docs: DataFrame, item_terms: DataFrame, matching: MatchConfig
) -> DataFrame:
    """A row for each ``shingle`` of every ``_WINDOW`` that could match an item of its ``size``.

    The first pass over the texts keeps only the places of shingles that the benchmark has. The
    second cuts the windows out of the few documents that have any.
    """
    texts = docs.select(
        "text", *(key.alias(name) for name, key in document_keys().items())
    )
    known = item_terms.select("shingle", "size", "weight").distinct()
    totals = item_terms.groupBy("item", "size").agg(F.sum("item_mass").alias("total"))
    needs = totals.groupBy("size").agg(
        ceil(F.min("total") * matching.similarity - _ROUNDING_TOLERANCE).alias("need")
    )

    each_run = posexplode(matching.runs(col("tokens"))).alias("place", "run")
    runs = with_columns_no_pushdown(texts, {"tokens": _tokens()}).select(
        *_DOCUMENT_KEYS, each_run
    )
    placed = runs.select(*_DOCUMENT_KEYS, "place", xxhash64("run").alias("shingle"))
    hits = lookup_join(placed, lookup_join(known, needs, "size"), "shingle", "inner")
    listed = sort_array(collect_set(struct("place", "weight"))).alias("hits")
    by_size = hits.groupBy(*_DOCUMENT_KEYS, "size", "need").agg(listed)
    starts = with_columns_no_pushdown(
        by_size,
        {"starts": _candidate_window_starts(*map(col, ("hits", "size", "need")))},
    )
    suspects = starts.filter(F.size("starts") > 0).select(
        *_DOCUMENT_KEYS, "size", "starts"
    )

    found = lookup_join(texts, suspects, _DOCUMENT_KEYS, "inner")
    found = with_columns_no_pushdown(found, {"shingles": matching.shingles()})
    last_start = greatest(F.size("shingles") - col("size"), lit(0))

    def window_at(start: Column) -> Column:
        inside = F.slice("shingles", start + 1, col("size"))
        return struct(start.alias("start"), inside.alias("inside"))

    fitting = transform(
        F.filter("starts", lambda start: start <= last_start), window_at
    )
    windows = found.select(*_DOCUMENT_KEYS, "size", inline(fitting)).dropDuplicates(
        _WINDOW_KEYS
    )
    return windows.select(*_WINDOW_KEYS, explode("inside").alias("shingle"))


def _candidate_window_starts(hits: Column, size: Column, need: Column) -> Column:
    """The starts of all windows of ``size`` whose ascending ``hits`` weigh at least ``need``.

    Each hit answers for the windows in which it is the first.
    """

    def before(hit: Column, number: Column) -> Column:
        def gather(state: Column, later: Column) -> Column:
            end = later["place"].alias("end")
            more = struct((state["mass"] + later["weight"]).alias("mass"), end)
            return when(state["mass"] < need, more).otherwise(state)

        nothing = struct(lit(0).cast("bigint").alias("mass"), hit["place"].alias("end"))
        enough = aggregate(F.slice(hits, number + 1, size), nothing, gather)
        after_last = coalesce(get(hits, number - 1)["place"] + 1, lit(0))

        def starts(state: Column) -> Column:
            first = greatest(state["end"] - size + 1, after_last)
            reachable = (state["mass"] >= need) & (first <= hit["place"])
            return when(reachable, sequence(first, hit["place"])).otherwise(array())

        return let(enough, starts)

    return flatten(transform(hits, before))
