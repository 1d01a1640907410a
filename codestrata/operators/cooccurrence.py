"""Co-occurrence within commits: change coupling between files and frequent itemsets of refactoring types."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codestrata.frames import empty, with_group_aggregates
from codestrata.functions.paths import folder
from codestrata.functions.text import label_name
from codestrata.operators.changes import filter_java_modifications
from codestrata.runtime import materialize, get_partition_count
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY, parse_schema

_FILE_KEY = [*PROJECT_KEY, "path"]
_FILES_PER_TILE = 128
# A 64-bit Bloom filter over a set of commits. A commit whose bit is unset is definitely not in the set.
_COMMIT_BITMASK_AGG = "bit_or(shiftleft(1L, int(pmod(xxhash64(commit_hash), 64))))"


def compute_change_coupling(changes: DataFrame, min_together: int = 3) -> DataFrame:
    """Return every pair of existing Java files that changed together in at least ``min_together`` commits.

    Large commits must be counted without being expanded into all their file pairs. Prefix filtering (Chaudhuri et
    al., 2006) does this with exact results: two files that share k commits still share one after each file's k - 1
    largest commits (its suffix, ``held_back``) are excluded. Candidate pairs are generated from the remaining prefix
    commits, and suffix commits are looked up only for those candidates. Duplicate changes count once.
    """
    if min_together < 2:
        raise ValueError(
            "files that changed together only once are not coupled; min_together must be at least 2"
        )
    modifications = (
        filter_java_modifications(changes)
        .selectExpr(*COMMIT_KEY, "new_path AS path")
        .distinct()
    )
    file_commits = materialize(
        with_group_aggregates(modifications, COMMIT_KEY, "count(*) AS commit_size")
    )
    files = materialize(_build_file_prefix_filter(file_commits, min_together - 1))

    def build_join_side(alias: str) -> DataFrame:
        file_struct_sql = f"struct(array_min(held_back) AS limit, path, n_commits, held_back, project_name) AS {alias}"
        return files.selectExpr(f"file_id AS id_{alias}", file_struct_sql)

    # A shared commit in either file's suffix is always in the suffix of the file with the lower limit.
    suffix_lookups = (
        _generate_candidate_pairs(file_commits, files)
        .join(build_join_side("a"), "id_a")
        .join(build_join_side("b"), "id_b")
        .selectExpr(
            "a.project_name",
            "least(struct(a.path, a.n_commits), struct(b.path, b.n_commits)) AS first",
            "greatest(struct(a.path, a.n_commits), struct(b.path, b.n_commits)) AS second",
            "n_seen",
            "IF(a.limit <= b.limit, b.path, a.path) AS path",
            "explode(IF(a.limit <= b.limit, a.held_back, b.held_back).commit_hash) AS commit_hash",
        )
    )
    return (
        suffix_lookups.join(file_commits, [*COMMIT_KEY, "path"], "left")
        .selectExpr(
            *PROJECT_KEY,
            "first.path AS path_a",
            "second.path AS path_b",
            "first.n_commits AS n_a",
            "second.n_commits AS n_b",
            "n_seen",
            "commit_size",
        )
        .groupBy(*PROJECT_KEY, "path_a", "path_b", "n_a", "n_b")
        .agg(F.expr("max(n_seen) + count(commit_size) AS n_together"))
        .where(f"n_together >= {min_together:d}")
        .selectExpr(*PROJECT_KEY, "path_a", "path_b", "n_together", "n_a", "n_b")
        .withColumn("coupling", F.expr("n_together / (n_a + n_b - n_together)"))
        .withColumn("cross_package", folder("path_a") != folder("path_b"))
    )


def _build_file_prefix_filter(file_commits: DataFrame, suffix_length: int) -> DataFrame:
    """Return files with more than ``suffix_length`` commits, each with its largest commits and a compact id."""
    size_window = Window.partitionBy(*_FILE_KEY).orderBy(
        F.desc("commit_size"), F.desc("commit_hash")
    )
    suffixes = (
        file_commits.withColumn("place", F.row_number().over(size_window))
        .where(f"place <= {suffix_length:d}")
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("collect_list(struct(commit_size, commit_hash)) AS held_back"),
            F.expr(f"{_COMMIT_BITMASK_AGG} AS held_bits"),
        )
    )
    eligible_files = (
        file_commits.groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(*) AS n_commits"),
            F.expr(f"{_COMMIT_BITMASK_AGG} AS all_bits"),
        )
        .where(f"n_commits > {suffix_length:d}")
    )
    return eligible_files.join(suffixes, _FILE_KEY).withColumn(
        "file_id", F.monotonically_increasing_id()
    )


def _generate_candidate_pairs(file_commits: DataFrame, files: DataFrame) -> DataFrame:
    """Return candidate file id pairs with ``n_seen``, the number of commits in both files' prefixes.

    The remaining rows of a large commit are salted into tiles to spread its self-join across tasks. A pair is pruned
    early if its bitmasks prove that the suffix commits cannot bring it up to the threshold.
    """
    n_partitions = get_partition_count(file_commits.sparkSession)
    prefix_commits = materialize(
        file_commits.join(files, _FILE_KEY)
        .where("struct(commit_size, commit_hash) < array_min(held_back)")
        .withColumn(
            "n_tiles",
            F.expr(f"least(ceil(commit_size / {_FILES_PER_TILE}), {n_partitions})"),
        )
        .select(*COMMIT_KEY, "file_id", "held_bits", "all_bits", "n_tiles")
    )

    def build_join_side(alias: str, tile_sql: str) -> DataFrame:
        aliased_columns = (
            f"file_id AS id_{alias}",
            f"held_bits AS held_{alias}",
            f"all_bits AS all_{alias}",
        )
        return prefix_commits.selectExpr(
            *COMMIT_KEY, f"{tile_sql} AS tile", *aliased_columns
        ).repartition(n_partitions, *COMMIT_KEY, "tile")

    min_unshared_sql = "least(bit_count(held_a & ~all_b), bit_count(held_b & ~all_a))"
    return (
        build_join_side("a", "pmod(xxhash64(file_id), n_tiles)")
        .join(
            build_join_side("b", "explode(sequence(0, n_tiles - 1))"),
            [*COMMIT_KEY, "tile"],
        )
        .where("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(
            F.expr("count(*) AS n_seen"),
            F.expr(f"max({min_unshared_sql}) AS n_ruled_out"),
        )
        .where("n_seen > n_ruled_out")
    )


def mine_refactoring_itemsets(
    refactorings: DataFrame, min_commits: int = 3, one_in: int = 500
) -> DataFrame:
    """Mine frequent itemsets of two or more refactoring types applied in the same commit, using FP-growth.

    An itemset must occur in at least ``min_commits`` commits and have a support of at least 1 / ``one_in`` among
    commits that contain a refactoring.
    """
    baskets = materialize(
        refactorings.where("refactoring_type IS NOT NULL")
        .groupBy(*COMMIT_KEY)
        .agg(F.collect_set(label_name("refactoring_type")).alias("items"))
        .select("items")
    )
    n_baskets = baskets.count()
    min_support_count = max(min_commits, -(-n_baskets // one_in), 1)
    if min_support_count > n_baskets:
        return empty(
            baskets.sparkSession,
            parse_schema("types string, n_types int, n_commits bigint, support double"),
        )
    # Subtract 0.5 so that floating-point rounding cannot shift the threshold.
    model = FPGrowth(minSupport=(min_support_count - 0.5) / n_baskets).fit(baskets)
    return model.freqItemsets.where("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ',') AS types",
        "size(items) AS n_types",
        "freq AS n_commits",
        f"freq / {n_baskets} AS support",
    )
