"""Exact top-k co-occurrence: each member's partners by shared groups, even with huge groups.

Pairs are never shuffled. Each member receives the member lists of its groups, and a single task
counts them and keeps the top k. A hot member, one with too many entries to count, has its lists
spread across all tasks instead.

A list is sent to a task once, as one message for all of its members in that task. Members with the
same longest list are colocated, so they share that message and any others they have in common,
regardless of the number of tasks.

Large groups (hubs) are never collected into lists, however many there are:

* Each member carries a sorted array of its hub numbers, so shared hubs are an array intersection.
* That leaves partners that co-occur only in hubs. Take such a partner and the smallest hub shared
  with it. Everyone in that hub who is in the same larger hubs as the partner forms an equivalence
  class, and each of them shares at least as many groups with the member. So only the first few of
  each class, by appeal and id, can reach the top k, and only they become candidates.
* A class can be skipped for a member that is in none of its larger hubs. Its members score no
  better than anyone else in the hub, whose first few are candidates for all of the hub's members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from edgeloom.operators.joins import LookupTable, skew_join
from edgeloom.operators.numbering import number_rows
from edgeloom.operators.pairs import join_top_ranked
from edgeloom.operators.ranking import top_k
from edgeloom.runtime.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metric,
)
from edgeloom.runtime.session import rows_per_group, rows_per_task, compute_task_count

HUB_SIZE = 2000

# Message payload: the ``partners`` ids, ``their_hubs`` (null if none is in a hub), their
# ``appeals`` (null if all are 1), and the ``weight`` each entry adds to the shared count.
_LIST_COLUMNS = ("partners", "their_hubs", "appeals", "weight")
_MESSAGE_COLUMNS = ("member", *_LIST_COLUMNS)
# Counting an entry takes this many times more memory than sending it.
_COUNTERS_PER_SENDER = 4
# Joining a member's bucket onto a list shuffles as much data as about eight ids. Colocation saves
# roughly half of the list per member, so it does not pay off for lists shorter than this.
_LONG_LIST_THRESHOLD = 16
# Each task expands its messages for one chunk of its members at a time.
_PARTS_PER_TASK = 4
_HOT_KEY_BUCKET = -1
_EXCLUSION_WEIGHT = -(2**40)
_SEATS_PER_OFFER = 16
_WHOLE_HUB = 0


def top_partners(
    memberships: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
    appeals: DataFrame | None = None,
    exclude_own_groups: bool = False,
) -> DataFrame:
    """Return each member's top ``k`` partners as ``member``, ``rank_no``, ``partner``, ``shared``.

    ``memberships`` holds distinct ``group``, ``member`` rows, and ``excluded`` holds distinct
    ``member``, ``partner`` pairs to omit. Both are read twice and should be checkpointed.
    Groups larger than ``hub_size`` are hubs. If ``appeals`` gives every ``member`` a positive
    ``appeal``, partners are ranked by shared group count times appeal. Ties go to the smaller id.

    When groups are also members, as in a graph, ``exclude_own_groups`` excludes a member's groups
    from its partners. This shuffles far less data than listing those pairs in ``excluded``.
    """
    spark = memberships.sparkSession
    is_non_hub = col("hub_no").isNull()
    workload = F.sum(when(is_non_hub, col("size")).otherwise(_SEATS_PER_OFFER))
    sizes, has_hubs = _group_sizes(memberships, hub_size)
    enriched = skew_join(memberships, sizes, "group").withColumn("appeal", lit(1.0))
    if appeals is not None:
        enriched = skew_join(enriched.drop("appeal"), appeals, "member")
    enriched, (total_workload, num_memberships) = checkpoint_with_metric(
        enriched, struct(coalesce(workload, lit(0)), count("*"))
    )
    num_tasks = compute_task_count(spark, total_workload)

    # Excluded pairs need a member's bucket to be derivable from its id alone.
    by_longest_list = (
        excluded is None and total_workload > _LONG_LIST_THRESHOLD * num_memberships
    )
    bucket = hash_bucket = pmod(F.hash("member"), num_tasks)
    if by_longest_list:
        bucket = coalesce(
            _bucket_of_longest_list(workload, num_tasks, rows_per_group(spark)), bucket
        )
    exceeds_limit = workload > max(total_workload // num_tasks, rows_per_group(spark))
    hubs = when(count("hub_no") > 0, sort_array(collect_list("hub_no")))
    null_hubs = lit(None).cast("array<int>")
    members = checkpoint(
        enriched.groupBy("member").agg(
            (hubs if has_hubs else null_hubs).alias("own_hubs"),
            when(exceeds_limit, _HOT_KEY_BUCKET).otherwise(bucket).alias("bucket"),
        )
    )
    is_hot = col("bucket") == _HOT_KEY_BUCKET
    hot_members = LookupTable(members.filter(is_hot))
    hub_or_hot_members = LookupTable(
        members.filter(col("own_hubs").isNotNull() | is_hot)
    )

    def add_hubs_and_bucket(df: DataFrame) -> DataFrame:
        """Add ``own_hubs`` and ``bucket``, for hub, hot or hash-bucketed members only."""
        if hub_or_hot_members.is_empty:
            return df.withColumns({"own_hubs": null_hubs, "bucket": hash_bucket})
        joined = hub_or_hot_members.join_to(df, "member")
        return joined.withColumn("bucket", coalesce("bucket", hash_bucket))

    non_hub = enriched.filter(is_non_hub).select("group", "member", "appeal")
    non_hub = (
        _skew_join_members(non_hub, members, hot_members, num_tasks)
        if by_longest_list
        else add_hubs_and_bucket(non_hub)
    )
    # Replication makes shuffle output quadratic in list size, which AQE cannot anticipate.
    num_senders = compute_task_count(spark, total_workload // _COUNTERS_PER_SENDER)
    unused_cols = [] if has_hubs else ["own_hubs", "their_hubs"]
    unused_cols += ["appeal", "appeals"] if appeals is None else []
    messages = _replicate_lists_by_bucket(
        non_hub.drop(*unused_cols).repartition(num_senders, "group"), exclude_own_groups
    )

    own_group_cols = ["member", col("group").alias("partner")]
    direct_messages = [] if excluded is None else [_exclusion_messages(excluded)]
    if has_hubs:
        hub_memberships = enriched.filter(~is_non_hub)
        if exclude_own_groups:
            direct_messages.append(
                _exclusion_messages(hub_memberships.select(*own_group_cols))
            )
            own_groups = memberships.select(*own_group_cols)
            excluded = (
                own_groups if excluded is None else excluded.unionByName(own_groups)
            )
        direct_messages.append(
            generate_hub_candidates(add_hubs_and_bucket(hub_memberships), excluded, k)
        )
    for message_df in direct_messages:
        routed = (
            add_hubs_and_bucket(message_df)
            .withColumn("members", array("member"))
            .drop("member")
        )
        messages = messages.unionByName(routed, allowMissingColumns=True)

    partitioned = (
        messages.filter(~is_hot).drop(*unused_cols).repartitionById(num_tasks, "bucket")
    )
    top_ranked = partitioned.groupBy("bucket").applyInArrow(
        lambda table: _count_partner_lists(table, k),
        "member bigint, rank_no int, partner bigint, shared bigint",
    )
    if hot_members.is_empty:
        return top_ranked
    hot_messages = messages.filter(is_hot).select(
        explode("members").alias("member"), *_LIST_COLUMNS
    )
    if exclude_own_groups:
        hot_messages = hot_messages.union(
            _exclusion_messages(memberships.select(*own_group_cols))
        )
    return top_ranked.unionByName(
        _count_across_partitions(
            hot_members.join_to(hot_messages, "member", "inner"), k
        )
    )


def _group_sizes(memberships: DataFrame, hub_size: int) -> tuple[DataFrame, bool]:
    """Return ``size`` and ``hub_no`` for groups with multiple members, and whether any is a hub.

    Hubs are numbered from 1 by descending size. Other groups have a null ``hub_no``.
    """
    counts = memberships.groupBy("group").agg(count("*").alias("size"))
    is_hub = col("size") > hub_size
    sizes, num_hubs = checkpoint_with_metric(
        counts.filter(col("size") > 1), count_if(is_hub)
    )
    non_hubs = sizes.filter(~is_hub).withColumn("hub_no", lit(None).cast("int"))
    if not num_hubs:
        return non_hubs, False
    hubs = sizes.filter(is_hub).withColumn("smallness", -col("size"))
    numbered = number_rows(hubs, [], ["smallness", "group"], "hub_no", num_hubs)
    return (
        non_hubs.union(numbered.select("group", "size", col("hub_no").cast("int"))),
        True,
    )


def _bucket_of_longest_list(workload: Column, num_tasks: int, limit: int) -> Column:
    """Return an aggregate for the bucket of a member's largest non-hub group, or null if none.

    A group's members are salted across enough buckets to leave about ``limit`` entries in each.
    """
    list_size = when(col("hub_no").isNull(), col("size"))
    base_bucket = max_by(pmod(F.hash("group"), num_tasks), list_size)
    salt = pmod(F.hash("member"), ceil(F.max(list_size) * workload / limit))
    return pmod(base_bucket + salt, num_tasks).cast("int")


def _skew_join_members(
    df: DataFrame, members: DataFrame, hot_members: LookupTable, num_tasks: int
) -> DataFrame:
    """Join ``df`` to ``members``, handling ``hot_members`` (fewer than the tasks) separately."""
    non_hot = (
        df if hot_members.is_empty else hot_members.join_to(df, "member", "left_anti")
    )
    joined = non_hot.repartition(num_tasks, "member").join(
        members.repartition(num_tasks, "member").hint("merge"), "member"
    )
    return (
        joined
        if hot_members.is_empty
        else joined.unionByName(hot_members.join_to(df, "member", "inner"))
    )


def _replicate_lists_by_bucket(
    memberships: DataFrame, exclude_group: bool
) -> DataFrame:
    """Emit each group's list once per ``bucket``, with the group's ``members`` in that bucket.

    ``barred`` is a partner to exclude for those members: the group if ``exclude_group``, else null.
    """
    entries = _collect_member_entries(memberships).alias("entries")
    lists = memberships.groupBy("group").agg(
        *_partner_list_aggregates(memberships, weight=1), entries
    )
    replicated = lists.withColumn("bucket", explode(array_distinct("entries.bucket")))
    bucket_entries = F.filter("entries", lambda entry: entry["bucket"] == col("bucket"))
    excluded_id = (col("group") if exclude_group else lit(None)).cast("bigint")
    return replicated.select(
        "bucket",
        excluded_id.alias("barred"),
        *_LIST_COLUMNS,
        bucket_entries["member"].alias("members"),
    )


def _exclusion_messages(pairs: DataFrame) -> DataFrame:
    """Build messages whose negative weight excludes each ``partner`` for its ``member``."""
    payload = [array("partner"), lit(None), lit(None), lit(_EXCLUSION_WEIGHT)]
    return pairs.select("member", *payload).toDF(*_MESSAGE_COLUMNS)


def _collect_member_entries(members: DataFrame) -> Column:
    """Return an aggregate that collects ``members`` and their attributes, sorted by id."""
    attribute_cols = [
        name for name in ("own_hubs", "appeal", "bucket") if name in members.columns
    ]
    return sort_array(collect_list(struct("member", *attribute_cols)))


def _partner_list_aggregates(members: DataFrame, weight: int) -> list[Column]:
    """Return the aggregates that build a message payload from grouped ``members``."""
    entries = _collect_member_entries(members)
    partner_hubs = appeals = lit(None)
    if "own_hubs" in members.columns:
        partner_hubs = when(count("own_hubs") > 0, entries["own_hubs"])
    if "appeal" in members.columns:
        appeals = when(bool_or(col("appeal") != 1), entries["appeal"])
    return [
        entries["member"].alias("partners"),
        partner_hubs.cast("array<array<int>>").alias("their_hubs"),
        appeals.cast("array<double>").alias("appeals"),
        lit(weight).cast("bigint").alias("weight"),
    ]


def generate_hub_candidates(
    hub_memberships: DataFrame, excluded: DataFrame | None, k: int
) -> DataFrame:
    """Return enough top candidates per member, hub and class to leave ``k`` after exclusions.

    ``hub_memberships`` has one row per ``member`` and ``hub_no``, with ``own_hubs`` and ``appeal``.
    """

    def to_batch_no(rank: Column) -> Column:
        return ceil(rank / _SEATS_PER_OFFER)

    larger_hubs = F.filter("own_hubs", lambda hub_no: hub_no < col("hub_no"))
    whole_hub = array(lit(_WHOLE_HUB))
    classes = array_remove(
        array(array_join(whole_hub, " "), array_join(larger_hubs, " ")), ""
    )
    members = hub_memberships.select("hub_no", "member", "own_hubs", "appeal")
    candidates, num_candidates = checkpoint_with_count(
        members.withColumn("class", explode(classes)).withColumn(
            "dullness", -col("appeal")
        )
    )
    ranked = number_rows(
        candidates, ["hub_no", "class"], ["dullness", "member"], "place", num_candidates
    )
    grouped = ranked.groupBy(
        "hub_no", "class", to_batch_no(col("place")).alias("seat_no")
    )
    batches = grouped.agg(*_partner_list_aggregates(ranked, weight=0))
    batches = batches.withColumn(
        "also_in", explode(split("class", " ").cast("array<int>"))
    )

    other_hub = explode(concat(whole_hub, larger_hubs)).alias("also_in")
    requests = members.select("hub_no", "member", other_hub)
    num_required = lit(k + 1)
    if excluded is not None:
        requests = skew_join(
            requests, excluded.groupBy("member").count(), "member", "left"
        )
        num_required += coalesce("count", lit(0))
    requests = requests.withColumn("wanted", to_batch_no(num_required))
    return join_top_ranked(
        requests, batches.drop("class"), ["hub_no", "also_in"]
    ).select(*_MESSAGE_COLUMNS)


def _count_partner_lists(messages: pa.Table, k: int) -> pa.Table:
    """Fan out each message to its ``members`` and return their top ``k`` partners."""
    recipients = messages["members"].combine_chunks()
    payloads = messages.drop_columns("members")
    member_ids = recipients.flatten()
    message_idx = recipients.value_parent_indices()
    chunk_idx = (
        np.unique_inverse(np.asarray(member_ids)).inverse_indices % _PARTS_PER_TASK
    )

    def rank_chunk(mask: np.ndarray) -> pa.Table:
        chunk = payloads.take(message_idx.filter(mask))
        return _count_in_task(chunk.append_column("member", member_ids.filter(mask)), k)

    return pa.concat_tables(rank_chunk(chunk_idx == n) for n in np.unique(chunk_idx))


def _count_in_task(messages: pa.Table, k: int) -> pa.Table:
    """Return each member's top ``k`` partners. The table must hold all of the member's messages."""
    lists = messages["partners"].combine_chunks()
    message_idx = np.asarray(lists.value_parent_indices())
    members, recipient_idx = np.unique_inverse(np.asarray(messages["member"]))
    partners, partner_idx = np.unique_inverse(np.asarray(lists.flatten()))
    pairs, pair_idx = np.unique_inverse(
        recipient_idx[message_idx] * len(partners) + partner_idx
    )
    shared_counts = np.zeros(len(pairs), np.int64)
    entry_idx = np.empty(len(pairs), np.int64)
    np.add.at(shared_counts, pair_idx, np.asarray(messages["weight"])[message_idx])
    entry_idx[pair_idx] = np.arange(len(pair_idx))
    member_idx, partner_idx = np.divmod(pairs, len(partners))

    def get_partner_values(column: str) -> pa.Array:
        """Return each pair's value from a list parallel to ``partners``, or null if it is null."""
        values = messages[column].combine_chunks()
        source_idx = message_idx[entry_idx]
        shifts = (
            np.asarray(values.offsets)
            - np.asarray(lists.offsets)
            + lists.offsets[0].as_py()
        )
        is_null = np.asarray(values.is_null())[source_idx]
        return values.values.take(
            pa.array(entry_idx + shifts[source_idx], mask=is_null)
        )

    def encode_hub_keys(
        hubs: pa.ListArray, owner_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.asarray(hubs.value_parent_indices())
        return row_idx, owner_idx[row_idx] << 32 | np.asarray(hubs.flatten())

    # A member's own hubs arrive with its candidate batches, and it gets at least one per hub.
    if "their_hubs" in messages.column_names:
        _, member_hub_keys = encode_hub_keys(
            messages["own_hubs"].combine_chunks(), recipient_idx
        )
        row_idx, partner_hub_keys = encode_hub_keys(
            get_partner_values("their_hubs"), member_idx
        )
        np.add.at(shared_counts, row_idx[np.isin(partner_hub_keys, member_hub_keys)], 1)

    excluded_idx = np.asarray(
        pc.index_in(messages["barred"], pa.array(partners)).fill_null(-1)
    )
    shared_counts[
        np.isin(
            pairs, (recipient_idx * len(partners) + excluded_idx)[excluded_idx >= 0]
        )
    ] = 0

    member_ids = members[member_idx]
    partner_ids = partners[partner_idx]
    valid_idx = np.flatnonzero((shared_counts > 0) & (member_ids != partner_ids))
    scores = shared_counts[valid_idx]
    if "appeals" in messages.column_names:
        scores = (
            scores * np.asarray(get_partner_values("appeals").fill_null(1))[valid_idx]
        )
    ranked = valid_idx[np.lexsort((-scores, member_ids[valid_idx]))]
    ranks = np.arange(1, len(ranked) + 1) - np.searchsorted(
        member_ids[ranked], member_ids[ranked]
    )
    top_idx = ranked[ranks <= k]
    columns = [
        member_ids[top_idx],
        ranks[ranks <= k].astype(np.int32),
        partner_ids[top_idx],
        shared_counts[top_idx],
    ]
    return pa.table(columns, names=["member", "rank_no", "partner", "shared"])


def _count_across_partitions(messages: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` partners of hot members, combining counts map-side before shuffling."""
    entries = messages.select("*", posexplode("partners").alias("place", "partner"))
    pairs = entries.filter("member != partner").withColumns(
        {
            "their_hubs": get("their_hubs", "place"),
            "appeal": coalesce(get("appeals", "place"), lit(1.0)),
        }
    )
    num_shared_hubs = coalesce(
        array_size(array_intersect("own_hubs", "their_hubs")), lit(0)
    )
    counts = pairs.groupBy("member", "partner").agg(
        (F.sum("weight") + F.max(num_shared_hubs)).alias("shared"),
        F.max("appeal").alias("appeal"),
    )
    rank_order = [(col("shared") * col("appeal")).desc(), "partner"]
    return top_k(counts.filter("shared > 0"), ["member"], rank_order, k).drop("appeal")
