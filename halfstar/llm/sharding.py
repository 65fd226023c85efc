"""Build balanced shards that co-locate linked documents, using balanced label propagation.

This follows Ugander and Backstrom (2013). Linked documents are first clustered by a neighbor vote,
and the clusters are distributed evenly across the shards. In each step, documents then propose a
move to the shard containing most of their neighbors. Moves are applied up to the quotas, starting
with those that reduce the edge cut most. The quotas include a circulation, so documents can also
move along a cycle of full shards. Finally, unlinked documents fill each shard to its target size.

Rows are processed only by built-in DataFrame operations. The driver collects one row per pair of
shards.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, pairwise
from math import inf
from operator import gt, lt, ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.numeric import sum_or_zero, truncating_div
from halfstar.llm.scratch import stored_result
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_running_sums, with_position
from halfstar.operators.skew import (
    SALT_COLUMN,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.workspace import materialize

MAX_SHARDS = 1024

# Rounds of initial clustering, and thus the maximum number of hops from a node to its leader.
_VOTING_ROUNDS = 3
# Steps cycle through these filters: a node may follow only neighbors with smaller ids, only those
# with larger ids, or any neighbor. Without the first two, neighbors would swap shards indefinitely.
# Without the last, the two moves of some swaps would never be proposed in the same step.
_MOVE_COMPARATORS = (lt, gt, ne)


def build_group_edges(df: DataFrame, key: str) -> DataFrame:
    """Build edges ``a``, ``b`` from each ``doc_id`` to the smallest id sharing its non-null ``key``."""
    members = df.select(col("doc_id").alias("a"), col(key).alias("group")).dropna()
    group_stats = members.groupBy("group").agg(
        F.min("a").alias("b"), F.count("*").alias("n")
    )
    edges = lookup(
        members, materialize(group_stats.filter("n > 1")), ["group"], count="n"
    )
    return edges.filter(col("a") != col("b")).select("a", "b")


def _find_circulation(demand: Counter) -> Counter:
    """Route flow along cycles of shards until the residual demand is acyclic. No size changes."""
    flows, residual = Counter(), defaultdict(dict)
    for (source, target), requested in sorted(demand.items()):
        residual[source][target] = requested
    for path in [[start] for start in residual]:
        while path:
            target = next(iter(residual[path[-1]]), None)
            if target is None:
                dead_end = path.pop()
                if path:
                    del residual[path[-1]][dead_end]
            elif target not in path:
                path.append(target)
            else:
                cycle = list(pairwise([*path[path.index(target) :], target]))
                bottleneck = min(residual[a][b] for a, b in cycle)
                for a, b in cycle:
                    flows[a, b] += bottleneck
                    residual[a][b] -= bottleneck
                    if not residual[a][b]:
                        del residual[a][b]
                del path[path.index(target) + 1 :]
    return flows


def compute_move_quotas(
    demand: Mapping[tuple[int, int], int], room: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Compute a move quota per shard pair so that no shard exceeds its free capacity, ``room``.

    Pairwise swaps are allocated first, then longer cycles, then one-way moves that fit. Each
    one-way move frees capacity in its source shard for further moves.
    """
    demand, room = +Counter(demand), list(room)
    quotas = demand & Counter(
        {(target, source): n for (source, target), n in demand.items()}
    )
    quotas += _find_circulation(demand - quotas)
    while feasible_pairs := [
        pair for pair in sorted(demand - quotas) if room[pair[1]] > 0
    ]:
        for source, target in feasible_pairs:
            increment = min(
                demand[source, target] - quotas[source, target], room[target]
            )
            quotas[source, target] += increment
            room[target] -= increment
            room[source] += increment
    return dict(+quotas)


def _even_shard_sizes(df: DataFrame, shards: int) -> list[int]:
    base_size, remainder = divmod(df.agg(sum_or_zero("weight")).first()[0], shards)
    return [base_size + (shard < remainder) for shard in range(shards)]


def _assign_by_weight(
    df: DataFrame, capacities: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` by splitting rows, ordered by ``group_cols`` and ``ticket``, by cumulative weight."""
    shard_starts = lit([0, *accumulate(capacities[:-1])])
    midpoint = col("weight_before") + truncating_div(col("weight"), 2)
    assigned = with_running_sums(
        df, [], [*group_cols, "ticket"], ["weight"]
    ).withColumn("shard", lit(0))
    # Binary search for the last shard that starts at or before the row's midpoint.
    for bit in reversed(range(len(capacities).bit_length())):
        candidate = col("shard") + 2**bit
        shard = when(get(shard_starts, candidate) <= midpoint, candidate).otherwise(
            col("shard")
        )
        assigned = assigned.withColumn("shard", shard)
    return assigned.select(*df.columns, "shard")


def _assign_initial_shards(
    nodes: DataFrame, edges: DataFrame, salt_counts: Column, shards: int
) -> DataFrame:
    """Add an initial ``shard``, co-locating nodes with the same leader except at shard boundaries.

    Each node starts as its own leader. In every round it adopts the most frequent leader among
    itself and its neighbors, breaking ties by highest degree. Nodes are sorted by their leaders from
    the last round to the first, so shard boundaries tend not to split the tightest clusters.
    """
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    leader_cols = ["leader_0"]
    labeled = nodes.join(degrees, "doc_id").withColumn(
        leader_cols[0], struct("degree", "ticket")
    )
    for round_num in range(1, _VOTING_ROUNDS + 1):
        labeled = materialize(labeled)
        own_votes = labeled.select("doc_id", col(leader_cols[0]).alias("choice"))
        neighbor_votes = edges.join(
            replicate_for_salts(own_votes.toDF("near", "choice"), salt_counts),
            ["near", SALT_COLUMN],
        )
        vote_counts = (
            own_votes.union(neighbor_votes.select("doc_id", "choice"))
            .groupBy("doc_id", "choice")
            .count()
        )
        leader_cols.insert(0, f"leader_{round_num}")
        new_leader = F.max(struct("count", "choice"))["choice"].alias(leader_cols[0])
        labeled = labeled.join(vote_counts.groupBy("doc_id").agg(new_leader), "doc_id")
    assigned = _assign_by_weight(
        materialize(labeled), _even_shard_sizes(nodes, shards), leader_cols
    )
    return assigned.select(*nodes.columns, "shard")


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, salt_counts: Column, step: int
) -> DataFrame:
    """Add each node's ``cut`` edge count and the ``target`` shard, if any, with the best ``gain``."""
    labels = nodes.select(col("doc_id").alias("near"), col("shard").alias("target"))
    is_eligible = _MOVE_COMPARATORS[step % len(_MOVE_COMPARATORS)](
        col("near"), col("doc_id")
    )
    candidate = struct(
        "links", xxhash64("doc_id", "target").alias("lot"), "target", "leads"
    )
    candidates = (
        edges.join(replicate_for_salts(labels, salt_counts), ["near", SALT_COLUMN])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("links"), bool_or(is_eligible).alias("leads"))
        .groupBy("doc_id")
        .agg(F.sum("links").alias("degree"), collect_list(candidate).alias("options"))
    )
    current = get(F.filter("options", lambda option: option.target == col("shard")), 0)
    best = array_max(F.filter("options", lambda option: option.leads))
    gain = best.links - zeroifnull(current.links)
    return nodes.join(candidates, "doc_id", "left").select(
        *nodes.columns,
        (col("degree") - zeroifnull(current.links)).alias("cut"),
        when(gain > 0, best.target).alias("target"),
        gain.alias("gain"),
    )


def _apply_moves(
    proposals: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Move nodes to their target shards in descending order of gain, up to each quota."""
    pair_cols = ["shard", "target"]
    quotas_json = json.dumps(
        [{"shard": a, "target": b, "quota": n} for (a, b), n in quotas.items()]
    )
    quota_array = from_json(
        lit(quotas_json), "ARRAY<STRUCT<shard: INT, target: INT, quota: BIGINT>>"
    )
    quotas_df = proposals.sparkSession.range(1, numPartitions=1).select(
        inline(quota_array)
    )
    proposals = proposals.join(broadcast(quotas_df), pair_cols, "left")
    has_quota = col("quota").isNotNull()
    ranked = with_running_sums(
        proposals.filter(has_quota), pair_cols, [desc("gain"), "ticket"], ["weight"]
    )
    within_quota = col("weight_before") + col("weight") <= col("quota")
    moved = ranked.withColumn(
        "shard", when(within_quota, col("target")).otherwise(col("shard"))
    )
    return moved.unionByName(proposals.filter(~has_quota), allowMissingColumns=True)


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacities: Sequence[int], max_steps: int | None
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` assignment with the smallest edge cut seen, and the free capacities.

    Stops early once a full cycle through ``_MOVE_COMPARATORS`` brings no improvement.
    """
    salt_counts = compute_salt_counts(edges, ["near"])
    salt_counts = lit(1) if salt_counts is None else salt_counts
    edges = salt_rows(edges, salt_counts)
    nodes = materialize(
        _assign_initial_shards(nodes, edges, salt_counts, len(capacities))
    )
    best_cut, best_step = inf, 0
    for step in count():
        proposals = materialize(_propose_moves(nodes, edges, salt_counts, step))
        pair_totals = proposals.groupBy("shard", "target").agg(
            F.sum("weight"), sum_or_zero("cut")
        )
        load, demand, cut = Counter(), {}, 0
        for shard, target, weight, cut_endpoints in pair_totals.collect():
            load[shard] += weight
            cut += cut_endpoints
            if target is not None:
                demand[shard, target] = weight
        free_capacity = [
            capacity - load[shard] for shard, capacity in enumerate(capacities)
        ]
        if cut < best_cut:
            best = (nodes, [max(free, 0) for free in free_capacity])
            best_cut = cut
            best_step = step
        if cut == 0 or step in (best_step + len(_MOVE_COMPARATORS), max_steps):
            break
        if quotas := compute_move_quotas(demand, free_capacity):
            nodes = materialize(_apply_moves(proposals, quotas).select(*nodes.columns))
    return best


@stored_result
def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    weight: str | None = None,
    max_steps: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's zero-based ``shard`` and ``slot`` (its position in the shard).

    ``links`` holds pairs of ids in ``a`` and ``b``. Shard row counts differ by at most one. If
    ``weight`` names an integer column, its sums are balanced instead, to within a few rows; nulls
    and values below 1 count as 1. Balance takes priority, so a group larger than a shard is split.
    Iteration continues while the edge cut improves, limited by ``max_steps`` if given.

    Duplicate links count once; self-loops and links to null or unknown ids are ignored. Rows with a
    null or duplicate ``doc_id`` are treated as unlinked. Ties are broken by a hash of the id and
    ``seed``. All columns are shuffled with their rows, so omit text that can be joined back later.
    Empty input gives empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"Expected 1 to {MAX_SHARDS} shards, not {shards}")
    row_weight = (
        greatest(col(weight) if weight else lit(1), lit(1)).cast("long").alias("weight")
    )
    tiebreaker = xxhash64(lit(seed), "doc_id").alias("ticket")
    rows = docs.drop("shard", "slot").select(
        "doc_id", row_weight, tiebreaker, struct("*").alias("row")
    )
    rows = materialize(rows)

    directions = [
        struct(col(x).alias("doc_id"), col(y).alias("near")) for x, y in ("ab", "ba")
    ]
    edges = (
        links.filter(col("a") != col("b")).select(inline(array(*directions))).distinct()
    )
    edges = materialize(edges)
    nodes = materialize(
        rows.groupBy("doc_id")
        .agg(F.count("*").alias("n"), F.min("weight").alias("weight"))
        .filter("n = 1")
        .join(edges.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "weight", tiebreaker)
    )
    nodes, free_capacity = _propagate_labels(
        nodes, edges, _even_shard_sizes(rows, shards), max_steps
    )

    rows = materialize(lookup(rows, nodes.select("doc_id", "shard"), ["doc_id"]))
    is_assigned = col("shard").isNotNull()
    unlinked = _assign_by_weight(rows.filter(~is_assigned).drop("shard"), free_capacity)
    assigned = materialize(rows.filter(is_assigned).unionByName(unlinked))
    slot = col("position").cast("long").alias("slot")
    return with_position(assigned, ["shard"], ["ticket"]).select("row.*", "shard", slot)


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new directory, partitioned by shard.

    Multiple tasks can write one shard. Reading its Parquet files in name order gives slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
