"""The manifest that marks a shard directory as complete and lets readers verify the integrity of a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata import files

_MANIFEST_DIR = "_manifest"
_STAT_COLUMNS = ("n_rows", "n_bytes", "checksum")


def write_manifest(spark: SparkSession, path: str, n_shards: int) -> None:
    """Write per-shard statistics computed from the files under ``path``. Empty shards get zeros."""
    shard_ids = spark.range(n_shards).selectExpr("int(id) AS shard")
    shard_ids.join(_compute_shard_stats(spark, path), "shard", "left").fillna(
        0
    ).write.parquet(f"{path}/{_MANIFEST_DIR}/shards")


def verify_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``shard`` with its current ``n_rows``, ``n_bytes`` and ``checksum``, and whether it is ``intact``.

    The checksum hashes each text with its slot, so it detects both modified and reordered texts; other columns are not
    covered. A shard missing from the manifest is not intact. Raises ``FileNotFoundError`` if there is no manifest.
    """
    if not files.exists(spark, f"{path}/{_MANIFEST_DIR}/shards"):
        raise FileNotFoundError(f"{path} has no manifest; its shards may be incomplete")
    stats_sql = f"struct({', '.join(_STAT_COLUMNS)})"
    manifest = spark.read.parquet(f"{path}/{_MANIFEST_DIR}/shards").selectExpr(
        "shard", f"{stats_sql} AS listed"
    )
    joined = manifest.join(_compute_shard_stats(spark, path), "shard", "full").fillna(
        0, _STAT_COLUMNS
    )
    return joined.selectExpr(
        "shard", *_STAT_COLUMNS, f"listed <=> {stats_sql} AS intact"
    )


def _compute_shard_stats(spark: SparkSession, path: str) -> DataFrame:
    """Compute per-shard statistics. All of them aggregate map-side, so a large shard is spread over many tasks."""
    shards = spark.read.schema(
        "text string, size bigint, slot bigint, shard int"
    ).parquet(path)
    return shards.groupBy("shard").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(size) AS n_bytes"),
        F.expr("bit_xor(xxhash64(slot, text IS NULL, text)) AS checksum"),
    )
