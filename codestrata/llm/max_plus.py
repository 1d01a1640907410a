"""Best-path (Viterbi) decoding using a parallel scan over sparse max-plus transition matrices."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.runtime import materialize

Matrix = dict[tuple[int, int], float]

MATRIX_TYPE = "array<struct<entry: int, exit: int, weight: double>>"
STEPS_PER_BLOCK = 256

_MATRIX_ARROW_TYPE = pa.list_(
    pa.struct({"entry": pa.int32(), "exit": pa.int32(), "weight": pa.float64()})
)
_ENDPOINTS_ARROW_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))


def as_cells(matrices: list[Matrix]) -> pa.Array:
    """Convert matrices to an Arrow array of ``MATRIX_TYPE``. Missing cells represent negative infinity."""
    return pa.array(
        [
            [(*endpoints, weight) for endpoints, weight in sorted(matrix.items())]
            for matrix in matrices
        ],
        _MATRIX_ARROW_TYPE,
    )


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product of two sparse matrices. The operation is associative."""
    right_rows = defaultdict(list)
    for (middle, target), weight in right.items():
        right_rows[middle].append((target, weight))
    product = {}
    for (source, middle), weight in left.items():
        for target, right_weight in right_rows[middle]:
            product[source, target] = max(
                weight + right_weight, product.get((source, target), float("-inf"))
            )
    return product


def decode_best_path(
    steps: DataFrame, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each ``step`` on the highest-weight path through its ``chain``.

    ``steps`` has one ``matrix`` per step of a chain, numbered from 0. Blocks of steps are multiplied in parallel, the
    block products determine the states at block boundaries, and each block then decodes its interior states. A task
    needs at most one block's matrices, or one product per block, at a time.
    """
    block_id = (F.col("step") / steps_per_block).cast("int").alias("block")
    blocks = steps.groupBy("chain", block_id).agg(
        _collect_sorted_matrices("step", "matrix")
    )
    product_udf = _make_rowwise_udf(
        lambda matrices: reduce(multiply, _parse_matrices(matrices)),
        as_cells,
        MATRIX_TYPE,
    )
    blocks = materialize(blocks.withColumn("product", product_udf("matrices")))

    path_udf = _make_rowwise_udf(
        _path,
        lambda rows: pa.array(rows, _ENDPOINTS_ARROW_TYPE),
        "array<struct<entry: int, exit: int>>",
    )
    chains = blocks.groupBy("chain").agg(_collect_sorted_matrices("block", "product"))
    block_endpoints = chains.select(
        "chain", F.posexplode(path_udf("matrices")).alias("block", "ends")
    )
    return (
        blocks.join(block_endpoints, ["chain", "block"])
        .select(
            "chain",
            "block",
            F.posexplode(path_udf("matrices", "ends")).alias("place", "ends"),
        )
        .selectExpr("chain", f"block * {steps_per_block:d} + place AS step", "ends.*")
    )


def _collect_sorted_matrices(order_col: str, matrix_col: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(struct({order_col}, {matrix_col}))).{matrix_col} AS matrices"
    )


def _make_rowwise_udf(
    row_func: Callable, to_array: Callable[[list], pa.Array], result_type: str
) -> Callable[..., Column]:
    def apply(*columns: pa.Array) -> pa.Array:
        return to_array(
            [row_func(*(value.as_py() for value in row)) for row in zip(*columns)]
        )

    return F.arrow_udf(apply, result_type)


def _parse_matrices(listed: list[list[dict]]) -> list[Matrix]:
    return [
        {(cell["entry"], cell["exit"]): cell["weight"] for cell in cells}
        for cells in listed
    ]


def _path(listed: list[list[dict]], ends: dict | None = None) -> list[tuple[int, int]]:
    """Return each matrix's entry and exit state on the Viterbi path, with endpoints fixed by ``ends`` if given."""
    matrices = _parse_matrices(listed)
    trellis = [
        {
            state: (0.0, None)
            for state in (
                [ends["entry"]] if ends else (entry for entry, _ in matrices[0])
            )
        }
    ]
    for matrix in matrices:
        layer = {}
        for (entry, state), weight in matrix.items():
            if entry in trellis[-1]:
                candidate = trellis[-1][entry][0] + weight, entry
                layer[state] = max(candidate, layer.get(state, candidate))
        trellis.append(layer)
    states = [ends["exit"] if ends else max(trellis[-1], key=trellis[-1].get)]
    for layer in reversed(trellis[1:]):
        states.append(layer[states[-1]][1])
    return list(pairwise(reversed(states)))
