"""Tests for detecting extracted and inlined code and moved types and members. All source code is synthetic."""

from collections import defaultdict
from itertools import product
from pathlib import PureWindowsPath

import pyarrow.parquet as pq
import pytest

from codestrata.detectors.extractions import extractions
from codestrata.detectors.structure import detect_structure_changes
from codestrata.frames import lookup_by_nearest_scope
from codestrata.operators.method_pairs import MethodPairs
from codestrata.operators.type_pairs import type_pairs
from codestrata.runtime import run_in_parallel
from codestrata.schemas import COMMIT_KEY, EXPORT_SCHEMAS
from codestrata.sources import records
from tests.building import make_df, rows
from tests.plain_java import (
    Method,
    ParsedSource,
    group_by_commit,
    members,
    method_pairs,
)
from tests.planted_java import (
    N_BULK_MODULES,
    EXTRACTION_CASES,
    RESTRUCTURING_CASES,
    BULK_EDITS,
    as_file_revisions,
)


@pytest.fixture(scope="module")
def revisions(small_dir) -> list[dict]:
    case_revisions = as_file_revisions(EXTRACTION_CASES | RESTRUCTURING_CASES)
    return (
        case_revisions
        + case_revisions[:5]
        + pq.read_table(f"{small_dir}/file_revisions.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def found(spark, revisions) -> dict[str, list]:
    all_rows = revisions + as_file_revisions({"sweeping": (BULK_EDITS, None)})
    methods = MethodPairs(
        records.deduplicate_revisions(
            make_df(spark, EXPORT_SCHEMAS["file_revisions"], all_rows)
        )
    )
    types_df = methods.types()
    type_pairs_df, edited_df = run_in_parallel(
        spark, lambda: type_pairs(types_df), lambda: methods.edited
    )
    id_exprs = [
        f"{side}.id.{field} AS {side}_{field}"
        for side in ("old", "new")
        for field in ("file_no", "type_no")
    ]
    results = run_in_parallel(
        spark,
        lambda: extractions(edited_df, methods.unpaired).toArrow().to_pylist(),
        lambda: detect_structure_changes(type_pairs_df, methods.pairs)
        .toArrow()
        .to_pylist(),
        lambda: rows(type_pairs_df.dropna().selectExpr(*COMMIT_KEY, *id_exprs)),
    )
    return dict(zip(("extractions", "structure", "type_pairs"), results))


def findings_for_commit(
    findings: list[dict], commit_hash: str, *columns: str
) -> list[tuple]:
    return sorted(
        tuple(row[name] for name in columns)
        for row in findings
        if row["commit_hash"] == commit_hash
    )


@pytest.mark.parametrize("commit", EXTRACTION_CASES)
def test_detects_exactly_the_expected_extractions(found, commit):
    labels = findings_for_commit(
        found["extractions"], commit, "refactoring_type", "name"
    )
    assert list(map(" ".join, labels)) == EXTRACTION_CASES[commit][1]


@pytest.mark.parametrize("commit", RESTRUCTURING_CASES)
def test_detects_exactly_the_expected_structure_changes(found, commit):
    labels = findings_for_commit(
        found["structure"], commit, "refactoring_type", "old_name", "new_name"
    )
    assert list(map(" ".join, labels)) == RESTRUCTURING_CASES[commit][1]


def test_duplicate_names_in_bulk_commit_resolve_within_their_module(found):
    file_nos = range(0, 2 * N_BULK_MODULES, 2)
    extracted = findings_for_commit(
        found["extractions"],
        "sweeping",
        "refactoring_type",
        "old_file_no",
        "declared_in",
    )
    assert extracted == [("extract_method", file_no, file_no) for file_no in file_nos]
    pulled_up = findings_for_commit(
        found["structure"], "sweeping", "refactoring_type", "old_file_no", "new_file_no"
    )
    assert pulled_up == [
        ("pull_up_attribute", file_no, file_no + 1) for file_no in file_nos
    ]


def parse_argument_lists(statement: tuple, method_name: str):
    for start in (
        i + 2
        for i in range(len(statement))
        if statement[i : i + 2] == (method_name, "(")
    ):
        arguments, depth = [[]], 0
        for token in statement[start:]:
            depth += (token in ("(", "[")) - (token in (")", "]"))
            if depth < 0:
                break
            if token == "," and not depth:
                arguments.append([])
            else:
                arguments[-1].append(token)
        yield [argument for argument in arguments if argument]


def occurs_in_statements(target: tuple, statements: set) -> bool:
    if target[0] != "return":
        return target in statements
    return any(
        stmt[i : i + len(target) - 1] == target[1:]
        for stmt in statements
        for i in range(len(stmt))
    )


def matched_statement_ratio(
    helper: Method, caller: Method, counterpart: Method
) -> float:
    best_ratio = 0
    for arguments in (
        args
        for stmt in caller.statements - counterpart.statements
        for args in parse_argument_lists(stmt, helper.name)
    ):
        bindings, inlined = dict(zip(helper.parameters, arguments)), []
        for stmt in helper.statements:
            parts = (
                [token] if prev == "." else bindings.get(token, [token])
                for prev, token in zip(("", *stmt), stmt)
            )
            inlined.append(tuple(token for part in parts for token in part))
        nontrivial = (stmt for stmt in inlined if len(stmt) > 1 + (stmt[0] == "return"))
        if any(
            occurs_in_statements(stmt, counterpart.statements - caller.statements)
            for stmt in nontrivial
        ):
            best_ratio = max(
                best_ratio,
                sum(
                    occurs_in_statements(stmt, counterpart.statements)
                    for stmt in inlined
                )
                / len(inlined),
            )
    return best_ratio


def test_extracted_and_inlined_methods_match_brute_force(found, revisions):
    pairs_by_commit = defaultdict(list)
    expected = set()
    for commit, *pair in method_pairs(revisions):
        pairs_by_commit[commit].append(pair)
    for (commit, files), side in product(group_by_commit(revisions).items(), (0, 1)):
        paired_ids, text_col = {pair[side].id for pair in pairs_by_commit[commit]}, (
            "text_before",
            "text_after",
        )[side]
        helpers = [
            m
            for row in files
            for m in members(row["file_no"], None, row[text_col])
            if m.id not in paired_ids
        ]
        for helper, pair in product(helpers, pairs_by_commit[commit]):
            ratio = matched_statement_ratio(helper, pair[side], pair[1 - side])
            if (
                ratio > 0.5
                and helper.name != helper.type_name
                and commit[1] != "ambiguous"
            ):
                expected.add(
                    (*commit, *pair[0].id, bool(side), helper.name, helper.id[0], ratio)
                )
    non_bulk_rows = (
        row for row in found["extractions"] if row["commit_hash"] != "sweeping"
    )
    method_rows = [
        list(row.values())
        for row in non_bulk_rows
        if row["refactoring_type"].endswith("method")
    ]
    assert sorted(
        (*row[:4], "extract" in row[5], *row[6:]) for row in method_rows
    ) == sorted(expected)
    assert sum(project != "ab" for project, *_ in expected) >= 10


def declared_types(
    files: list[dict], path_col: str, text_col: str
) -> dict[tuple, tuple[str, bool, set]]:
    """Map (file number, type number) to (type name, whether it matches the file name, its names and statements)."""
    types = {}
    for row in files:
        source = ParsedSource(row[text_col])
        methods = {
            method.id[1]: method
            for method in members(row["file_no"], None, row[text_col])
        }
        for type_ in source.types:
            elements = {type_.name} | {
                source[i]
                for i in source.declared(type_)
                if source.block[i] == type_.open
            }
            for method in (
                methods[span.number]
                for span in source.methods
                if source.block[span.open] == type_.open
            ):
                elements |= {method.name, *method.statements}
            is_main = PureWindowsPath(row[path_col] or "").stem == type_.name
            types[row["file_no"], type_.number] = (type_.name, is_main, elements)
    return types


def test_type_pairs_match_brute_force(found, revisions):
    expected = []
    for commit, files in group_by_commit(revisions).items():
        old_types = declared_types(files, "old_path", "text_before")
        new_types = declared_types(files, "new_path", "text_after")
        candidates = []
        for old_id, new_id in product(old_types, new_types):
            (old_name, was_main, old_elements), (new_name, is_main, new_elements) = (
                old_types[old_id],
                new_types[new_id],
            )
            similarity = len(old_elements & new_elements) / max(
                len(old_elements), len(new_elements)
            )
            if old_id[0] == new_id[0] and (
                old_name == new_name or was_main and is_main
            ):
                candidates.append((-3 if old_name == new_name else -2, old_id, new_id))
            elif similarity > 0.5:
                candidates.append((-similarity, old_id, new_id))
        for _, old_id, new_id in sorted(candidates):
            if old_id in old_types and new_id in new_types:
                del old_types[old_id], new_types[new_id]
                expected.append((*commit, *old_id, *new_id))
    assert found["type_pairs"] == sorted(
        expected + [("ab", "sweeping", n, 1, n, 1) for n in range(2 * N_BULK_MODULES)]
    )


def test_lookup_uses_nearest_unambiguous_scope(spark):
    definitions = [
        ("k", 1, ["a", "all"]),
        ("k", 1, ["a"]),
        ("k", 2, ["b", "all"]),
        ("m", 3, ["b", "all"]),
    ]
    lookups = [
        ("k", ["b", "a"]),
        ("k", ["all", "a"]),
        ("k", ["c", "all"]),
        ("m", ["a", "all"]),
        ("m", []),
        ("n", ["a"]),
    ]
    resolved_df = lookup_by_nearest_scope(
        make_df(spark, "name string, scopes array<string>", lookups),
        make_df(spark, "name string, place int, scopes array<string>", definitions),
        ["name"],
        "place",
    )
    assert rows(resolved_df) == [("k", 1), ("k", 2), ("m", 3)]
