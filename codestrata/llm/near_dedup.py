"""Groups of near copies: MinHash bands, verified links and their connected components.

No step lists the pairs of a bucket, since one bucket may hold a large share of the corpus:

1. Texts with equal shingle sets become one node.
2. Buckets that overlap are merged into a neighbourhood around their most central node, the hub.
3. A neighbourhood that fits one tile is settled there. In a larger one every member is compared with the hub, which
   settles most of them at a linear cost.
4. Where many are left, as with pages from one template, counting the shingles that no other member holds proves
   most of their pairs to be too far apart.
5. Only the members that are still open are compared with the whole neighbourhood, tile by tile.

Every pair that shares a bucket is thus compared, already connected, or surely below the threshold. Only texts that
share a bucket take part in the last three steps, and a step with nothing to do starts no job. Both sides of every join
grow with the corpus, so none is ever broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.llm.components import find_connected_components
from codestrata.llm.documents import document_key, filter_kept_documents
from codestrata.llm.minhash import SKETCH_TYPE, MinHash
from codestrata.llm.tasks import map_texts, readable
from codestrata.runtime import materialize, materialize_with_metrics

TILE_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 1024


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id, null last, that chains of links reach, and ``kept`` marks that document.
    Null texts and texts without words are linked to nothing. Rows with equal id and text are one document and
    get equal results. Other columns are ignored, and an empty table gives no rows. A task compares about twice
    ``tile_bytes`` of text at a time, or two very long texts; the result does not depend on it.
    """
    return _assign_canonical_documents(docs, minhash, tile_bytes).selectExpr(
        "document.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "document = keeper AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """One row, with all its columns, of each document that :func:`near_duplicates` keeps."""
    return filter_kept_documents(
        docs,
        _assign_canonical_documents(docs, minhash, TILE_BYTES).withColumn(
            "kept", F.expr("document = keeper")
        ),
    )


def _assign_canonical_documents(
    docs: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """The ``document`` and ``n_shingles`` of every row, with the first document of its component as ``keeper``."""
    texts = docs.select(document_key(), "text")
    sketched = texts.withColumn(
        "sketch", map_texts(minhash.sketches, "text", SKETCH_TYPE)
    )
    weight = f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L AS weight"
    sketches = materialize(sketched.selectExpr("document", weight, "sketch.*"))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.min(F.struct("document", "weight", "n_shingles", "buckets")).alias(
                "first"
            )
        )
        .select("set_digest", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    components = find_connected_components(
        _find_duplicate_edges(nodes, texts, minhash, tile_bytes)
    ).withColumnRenamed("node", "document")
    keepers = nodes.join(components.hint("merge"), "document", "left")
    keepers = keepers.selectExpr(
        "set_digest", "coalesce(component, document) AS keeper"
    )
    return lookup_join(
        sketches, keepers.hint("merge"), ["set_digest"], "left"
    ).selectExpr("document", "n_shingles", "coalesce(keeper, document) AS keeper")


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Pairs of documents, ``node`` and ``other``, that connect just what all verified links would."""
    ranked, n_ranked = materialize_with_metrics(_rank_nodes(nodes), "count(*)")
    wanted = ranked.select("document", "node", "n_shingles").hint("shuffle_hash")
    candidates = texts.where(
        build_bloom_filter_condition(ranked, ["document"], n_ranked)
    ).join(wanted, "document")
    candidates = materialize(
        candidates.dropDuplicates(["document"]).withColumn("text", readable("text"))
    )

    met = _compare_with_hubs(
        materialize(_assign_hubs(ranked)), candidates, minhash, tile_bytes
    )
    met, open_bytes = materialize_with_metrics(met, "sum(IF(probe, weight, 0))")
    links = met.select("document", "first")
    if open_bytes:
        rest = met.where("probe IS NOT NULL").select(
            "hub", "node", "weight", "n_shingles", "probe"
        )
        if open_bytes > tile_bytes:
            rest = materialize(_prune_probes(rest, candidates, minhash, tile_bytes))
        links = links.union(
            materialize(
                _met_in_pairs(_build_tile_pairs(rest, tile_bytes), candidates, minhash)
            )
        )
    return links.toDF("node", "other")


def _rank_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that share ``buckets``, with those. The fuller they are, the higher is a node's ``rank``."""
    postings = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = postings.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return (
        lookup_join(postings, sizes.hint("merge"), ["bucket"])
        .groupBy("node")
        .agg(F.sum("size").alias("fullness"), F.collect_list("bucket").alias("buckets"))
        .join(
            nodes.select("node", "document", "weight", "n_shingles").hint("merge"),
            "node",
        )
        .withColumn("rank", F.struct("fullness", "node", "weight"))
    )


def _assign_hubs(ranked: DataFrame) -> DataFrame:
    """Each ``hub`` with the ``node`` and ``weight`` of its members, itself included. A bucket's nodes share a hub.

    That is the highest-ranked node that shares a bucket with one of them, so the many buckets of one group of copies
    agree on one hub.
    """

    def best_of_buckets(by_node: DataFrame) -> DataFrame:
        in_buckets = by_node.select(
            "node", "weight", "rank", F.explode("buckets").alias("bucket")
        )
        return _with_group_aggregates(in_buckets, "bucket", "max(rank) AS best")

    led = best_of_buckets(ranked).groupBy("node", "weight")
    led = materialize(
        led.agg(F.max("best").alias("rank"), F.collect_list("bucket").alias("buckets"))
    )
    with_hub = "inline(array(struct(node, weight), struct(best.node, best.weight)))"
    return best_of_buckets(led).selectExpr("best.node AS hub", with_hub).distinct()


def _with_group_aggregates(rows: DataFrame, group: str, *totals: str) -> DataFrame:
    return lookup_join(
        rows, rows.groupBy(group).agg(*map(F.expr, totals)).hint("merge"), [group]
    )


def _compare_with_hubs(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Each member with the ``first`` document that its tile, which the hub joins, connects it to.

    Where a hub has several tiles, ``probe`` tells whether a member is still apart from the hub. Otherwise it is null.
    """
    described = ["hub", "node", "weight", "n_shingles", "document"]

    def compare(tile: pa.Table) -> pa.Table:
        tile = _sort_by_id(tile)
        is_hub = pc.equal(tile["node"], tile["hub"]).to_numpy()
        is_whole = tile["n_tiles"][0].as_py() == 1
        hub_first = np.argsort(~is_hub)
        first = minhash.groups(
            tile["text"].combine_chunks(),
            hub_first if is_whole else hub_first[:1],
            hub_first,
        )
        probe = pa.array(first != first[hub_first[0]], mask=is_hub | is_whole)
        return (
            tile.select(described)
            .append_column("first", tile["document"].take(first))
            .append_column("probe", probe)
        )

    sized = _with_group_aggregates(
        members,
        "hub",
        f"least(count(*) - 1, ceil(sum(weight) / {tile_bytes:d})) AS n_tiles",
    )
    tiles = F.expr(
        "explode(IF(node = hub, sequence(0, n_tiles - 1), array(pmod(xxhash64(node), n_tiles))))"
    )
    seated = sized.withColumn("tile", tiles).join(candidates.hint("merge"), "node")
    layout = seated.selectExpr(
        *described, "document AS first", "boolean(NULL) AS probe"
    ).schema
    return seated.groupBy("hub", "tile").applyInArrow(compare, layout)


def _prune_probes(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """The members that can be linked to another, such that each link that ends in a ``probe`` still does.

    A private shingle adds to the union of a pair but not to its intersection. A member with too many is linked to
    nothing. And of two linked members, the one with fewer is *plain*: it could afford a partner with as many as its
    own. Every link thus ends in a plain member, so these become a hub's probes if they weigh less.
    """
    needed = minhash.exact_threshold

    def could_reach(union: str) -> Column:
        return F.expr(
            f"(n_shingles - n_private) * {needed.denominator} >= ({union}) * {needed.numerator}"
        )

    private = _count_unique_shingles(members, candidates, minhash, tile_bytes).hint(
        "merge"
    )
    linkable = (
        members.join(private, ["hub", "node"], "left")
        .fillna({"n_private": 0})
        .where(could_reach("n_shingles"))
    )
    linkable = materialize(
        linkable.withColumn("plain", could_reach("n_shingles + n_private"))
    )
    lighter = (
        "sum(IF(plain, weight, 0)) < sum(IF(probe, weight, 0)) AS plain_is_lighter"
    )
    return _with_group_aggregates(linkable, "hub", lighter).selectExpr(
        "hub", "node", "weight", "IF(plain_is_lighter, plain, probe) AS probe"
    )


def _count_unique_shingles(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Per ``hub`` and ``node``, as ``n_private``, how many of its shingles no other member holds.

    A tile sends each of its distinct shingles once. Hubs whose probes fit one tile are left out, since comparing
    their members costs no more than counting would.
    """

    def holders(tile: pa.Table) -> pa.Table:
        shingles, sole = minhash.sole_holders(tile["text"].combine_chunks())
        hubs = pa.repeat(tile["hub"][0], len(shingles))
        return pa.table(
            {"hub": hubs, "shingle": shingles, "node": tile["node"].take(sole)}
        )

    sized = _with_group_aggregates(
        members,
        "hub",
        "sum(IF(probe, weight, 0)) AS probe_bytes",
        "sum(weight) AS all_bytes",
    )
    return (
        sized.where(F.col("probe_bytes") > tile_bytes)
        .selectExpr(
            "hub",
            "node",
            f"pmod(xxhash64(node), ceil(all_bytes / {tile_bytes:d})) AS tile",
        )
        .join(candidates.select("node", "text").hint("merge"), "node")
        .groupBy("hub", "tile")
        .applyInArrow(holders, "hub bigint, shingle bigint, node bigint")
        .groupBy("hub", "shingle")
        .agg(F.expr("IF(count(*) = 1, max(node), NULL) AS node"))
        .where("node IS NOT NULL")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("n_private"))
    )


def _build_tile_pairs(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Deal out each hub's members so that every ``probe`` meets every other member in some ``meeting``.

    Probes fill the first tiles of a hub and the other members the later ones. A meeting is a pair of tiles of
    which the first holds probes.
    """
    sized = _with_group_aggregates(
        members,
        "hub",
        "count_if(probe) AS n_probes",
        f"least(count_if(probe), ceil(sum(IF(probe, weight, 0)) / {tile_bytes:d})) AS probe_tiles",
        f"least(count_if(NOT probe), ceil(sum(IF(probe, 0, weight)) / {tile_bytes:d})) AS other_tiles",
    )
    tile = "IF(probe, pmod(xxhash64(node), probe_tiles), probe_tiles + pmod(xxhash64(node), other_tiles))"
    return (
        sized.where("n_probes > 0")
        .withColumn("tile", F.expr(tile))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, probe_tiles + IF(probe, other_tiles, 0) - 1))"),
        )
        .where("tile <> partner OR n_probes > 1")
        .selectExpr(
            "struct(hub, least(tile, partner) AS first, greatest(tile, partner) AS second) AS meeting",
            "node",
            "tile <= partner AS in_first",
            "tile >= partner AS in_second",
        )
    )


def _met_in_pairs(
    seats: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Each ``document`` with an earlier one, ``first``, that the links between a meeting's two tiles connect it to."""

    def compare(meeting: pa.Table) -> pa.Table:
        meeting = _sort_by_id(meeting)
        probes, targets = (
            np.flatnonzero(meeting[name].to_numpy())
            for name in ("in_first", "in_second")
        )
        first = minhash.groups(meeting["text"].combine_chunks(), probes, targets)
        linked = pa.table(
            {"document": meeting["document"], "first": meeting["document"].take(first)}
        )
        return linked.filter(first != np.arange(len(first)))

    layout = candidates.selectExpr("document", "document AS first").schema
    return (
        seats.join(candidates.hint("merge"), "node")
        .groupBy("meeting")
        .applyInArrow(compare, layout)
    )


def _sort_by_id(seated: pa.Table) -> pa.Table:
    """In this order a group's links form a star around its smallest id, which spares the components a step."""
    return seated.take(pc.sort_indices(pc.struct_field(seated["document"], "doc_id")))
