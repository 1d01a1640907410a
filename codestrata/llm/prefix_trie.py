"""A prefix trie over conversation turns, to find shared prefixes and the tokens saved by encoding them only once.

Each conversation is reduced to a path of turn digests, and the paths are range partitioned and sorted. Every task
builds the forest for its range and passes on only the few open nodes at its two boundaries. These are merged level by
level with a bounded fan-in, so conversations that share a very common prefix are never collected in a single task.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codestrata.frames import union_all
from codestrata.llm.documents import WHITESPACE
from codestrata.llm.trie_forest import TURN_DIGEST_BYTES, Forest, Node, node_key
from codestrata.runtime import materialize, get_partition_count

FAN_IN = 64
MEMBERS_PER_ROW = 1024

_STAT_FIELDS = dict.fromkeys(
    ("depth", "conv_id", "n_convs", "n_children", "n_leaves"), pa.int64()
)
_OPEN_NODE_FIELDS = {
    "path": pa.binary(),
    "words": pa.list_(pa.int32()),
    **_STAT_FIELDS,
    "saved": pa.int64(),
    "is_bound": pa.bool_(),
}
_CHAIN_FIELDS = {
    "node": pa.binary(),
    "parent": pa.binary(),
    "parent_conv_id": pa.int64(),
    "savings": pa.list_(pa.int64()),
}
# Open nodes, chains and endings share one output schema. A non-null path, savings or members identifies the row type.
_ROW_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        **_OPEN_NODE_FIELDS,
        **_CHAIN_FIELDS,
        "members": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """The result of :func:`build_prefix_trie`. Nodes are keyed by ``conv_id`` (the smallest member) and ``depth``."""

    nodes: DataFrame
    """One row per node with ``parent_conv_id``, the member count ``n_convs``, ``n_children``, and two subtree
    aggregates: ``n_leaves`` and ``saved_tokens``, the sum of each node's word count times ``n_convs - 1``."""

    endings: DataFrame
    """The sorted ``members`` that end at each node. Long lists span several rows with non-overlapping id ranges."""


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, fan_in: int = FAN_IN
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at the empty prefix at depth 0.

    ``turns`` needs an integer ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    compared by role and text, with nulls treated as empty strings. They are ordered by ``turn``, nulls first, with ties
    broken by digest. Duplicate rows count as repeated turns, and rows with a null id are dropped. ``conversations``
    may list additional ids, which end at the root if they have no turns. With no conversations there are no nodes.

    Each text is reduced to 20 bytes before the shuffle, and a conversation is held as a single value of that size per
    turn. ``fan_in`` is the number of ranges that one task merges and does not affect the result.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    n_ranges = get_partition_count(turns.sparkSession)
    ranges = _build_conversation_paths(turns, conversations).repartitionByRange(
        n_ranges, "path", "conv_id"
    )
    schema = from_arrow_schema(_ROW_SCHEMA)
    levels = [
        materialize(
            ranges.sortWithinPartitions("path", "conv_id").mapInArrow(
                _contract_range, schema
            )
        )
    ]
    while len(levels) == 1 or n_ranges > 1:
        n_ranges = ceil(n_ranges / fan_in)
        open_nodes = (
            levels[-1]
            .where("path IS NOT NULL")
            .selectExpr(f"int(range div {fan_in:d}) AS range", *_OPEN_NODE_FIELDS)
        )
        merge = partial(_merge_ranges, n_ranges == 1)
        levels.append(
            materialize(
                open_nodes.groupBy("range").applyInArrow(
                    lambda nodes: merge(nodes), schema
                )
            )
        )

    chains = union_all(levels).where("savings IS NOT NULL")
    node_lookup = chains.select("node", "conv_id", "depth").hint("merge")
    endings = (
        levels[0]
        .where("members IS NOT NULL")
        .select("node", "members")
        .join(node_lookup, "node")
    )
    return PrefixTrie(
        _explode_chains(_resolve_parent_ids(chains)),
        endings.select("conv_id", "depth", "members"),
    )


def with_ending_checksums(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the checksum of the comma-joined ids that end at each node.

    Nodes with no endings get the checksum of the empty string. The hash is updated row by row, so a node's full id
    list is never materialized.
    """
    key_columns = ["conv_id", "depth"]

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(node_rows):
                digest.update(b"," * (index > 0) + ids.encode())
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            yield pa.record_batch(list(zip(*rows)), [*key_columns, "digest"])

    sorted_endings = trie.endings.repartition(*key_columns).sortWithinPartitions(
        *key_columns, F.get("members", 0)
    )
    id_strings = sorted_endings.selectExpr(
        *key_columns, "array_join(CAST(members AS array<string>), ',')"
    )
    checksums = id_strings.mapInArrow(
        hash_partition, "conv_id bigint, depth bigint, digest string"
    ).hint("merge")
    joined = trie.nodes.join(checksums, key_columns, "left")
    return joined.selectExpr(
        "* EXCEPT (digest)", "coalesce(digest, sha2('', 256)) AS ends_sha256"
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, looked up in ``turns``. Both are null at the root.

    Each node joins on its smallest member, so a turn shared by many conversations is stored once and is not a hot
    key. These rows and the endings are enough to reconstruct every conversation, with nulls as empty strings.
    """
    filled = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", "role", "text"
    ).fillna("", ["role", "text"])
    depth = "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY turn, digest)) AS depth"
    hashed = filled.where("conv_id IS NOT NULL").withColumn(
        "digest", _hash_turn(F.col("role"), F.col("text"))
    )
    numbered = hashed.selectExpr("conv_id", depth, "role", "text")
    return nodes.join(numbered.hint("merge"), ["conv_id", "depth"], "left")


def _hash_turn(role: Column, text: Column) -> Column:
    return F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256).substr(
            1, 2 * TURN_DIGEST_BYTES
        )
    )


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each ``conv_id`` with its concatenated turn digests (``path``) and per-turn word counts (``words``)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = _hash_turn(role, text)
    n_words = F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+"))
    steps = turns.select(
        "conv_id",
        F.struct("turn", digest.alias("digest"), n_words.alias("n_words")).alias(
            "step"
        ),
    )
    if conversations is not None:
        steps = union_all([steps, conversations.select("conv_id")])
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
            "steps.n_words AS words",
        )
    )


def _contract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the forest for one partition of sorted conversations, one batch at a time."""
    range_id = TaskContext.get().partitionId()
    open_nodes = []
    for batch in filter(len, batches):
        nodes, endings = [], []
        rows = zip(*(batch[name].to_pylist() for name in ("path", "words", "conv_id")))
        for (path, words), path_rows in groupby(rows, lambda row: row[:2]):
            ids = [conv_id for *_, conv_id in path_rows]
            nodes.append(Node(path, words, len(words), ids[0], len(ids)))
            endings += (
                {"node": node_key(path), "members": chunk}
                for chunk in batched(ids, MEMBERS_PER_ROW)
            )
        nodes[0].is_bound = nodes[-1].is_bound = True
        forest = Forest(open_nodes + nodes)
        open_nodes = forest.open_nodes
        yield _to_record_batch(range_id, forest.chains + endings)
    yield _to_record_batch(range_id, map(_open_node_to_row, open_nodes))


def _merge_ranges(is_whole: bool, open_nodes: pa.Table) -> pa.Table:
    forest = Forest(
        [Node(**row) for row in open_nodes.drop_columns("range").to_pylist()], is_whole
    )
    rows = [*forest.chains, *map(_open_node_to_row, forest.open_nodes)]
    return pa.Table.from_batches(
        [_to_record_batch(open_nodes["range"][0].as_py(), rows)]
    )


def _open_node_to_row(node: Node) -> dict:
    return {name: getattr(node, name) for name in _OPEN_NODE_FIELDS}


def _to_record_batch(range_id: int, rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [row | {"range": range_id} for row in rows], _ROW_SCHEMA
    )


def _resolve_parent_ids(chains: DataFrame) -> DataFrame:
    """Fill in ``parent_conv_id`` for chains below open nodes. Lookups are deduplicated per range to avoid hot keys."""
    unresolved = chains.where("parent IS NOT NULL").drop("parent_conv_id")
    parents = chains.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    parent_lookup = (
        unresolved.select("range", "parent")
        .distinct()
        .join(parents.hint("merge"), "parent")
    )
    return chains.where("parent IS NULL").unionByName(
        unresolved.join(parent_lookup.hint("merge"), ["range", "parent"])
    )


def _explode_chains(chains: DataFrame) -> DataFrame:
    return chains.selectExpr(
        "*", "posexplode(savings) AS (height, saved_tokens)"
    ).selectExpr(
        "conv_id",
        "depth - height AS depth",
        "IF(height = size(savings) - 1, parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "IF(height = 0, n_children, 1) AS n_children",
        "n_leaves",
        "saved_tokens",
    )
