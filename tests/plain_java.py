"""Pure-Python reference for the Java analysis rules, using token loops and the all-pairs comparisons the jobs avoid."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby, product

import regex

WORD_PATTERN = regex.compile(r"[\p{L}\p{N}_$]+")
LEXEME_PATTERN = regex.compile(
    r"""//[^\n]*|/\*(?s:.*?)(?:\*/|\Z)|("(?:[^"\\\n]|\\[^\n])*"|'(?:[^'\\\n]|\\[^\n])*'|[\p{L}\p{N}_$]+|&&|\|\||\S)"""
)
KINDS = ("class", "interface", "enum")
ENDS = (";", "{", "}")
ACCESS_MODIFIERS = {"public", "protected", "private"}
MODIFIERS = ACCESS_MODIFIERS | set(
    "abstract default final native static strictfp synchronized transient volatile".split()
)


def is_word(token: str) -> bool:
    return bool(WORD_PATTERN.match(token))


@dataclass(frozen=True)
class Span:
    number: int
    name: str
    name_at: int
    open: int
    close: int

    def holds(self, pos: int) -> bool:
        return self.open < pos < self.close


class ParsedSource:
    def __init__(self, content: str | None):
        self.tokens = []
        self.lines = []
        line = 1
        offset = 0
        for match in LEXEME_PATTERN.finditer(content or ""):
            if match[1]:
                line = line + content.count("\n", offset, match.start())
                offset = match.start()
                self.tokens.append(match[1])
                self.lines.append(line)
        self.partner, self.block = {}, []
        stacks = {"{": [], "(": []}
        for pos, token in enumerate(self.tokens):
            self.block.append(stacks["{"][-1] if stacks["{"] else None)
            if token in stacks:
                stacks[token].append(pos)
                self.partner[pos] = len(self.tokens)
            elif token in ("}", ")") and (
                stack := stacks["{" if token == "}" else "("]
            ):
                self.partner[stack.pop()] = pos
        self.methods, self.types = self._spans(self._method_body), self._spans(
            self._type_body
        )

    def __getitem__(self, pos: int) -> str:
        return self.tokens[pos] if 0 <= pos < len(self.tokens) else ""

    def skip(self, pos: int, predicate) -> int:
        while self[pos] and predicate(self[pos]):
            pos += 1
        return pos

    def body(self, span: Span) -> list[str]:
        return self.tokens[span.open + 1 : span.close]

    def declared(self, span: Span) -> list[int]:
        return [
            pos
            for pos in range(span.open + 1, span.close)
            if self[pos + 1] in ("=", ";") and is_word(self[pos])
            if self[pos - 1] in (">", "]")
            or is_word(self[pos - 1])
            and self[pos - 1] not in ("return", "throw", "else")
        ]

    def dotted(self, pos: int) -> list[str]:
        words = [self[pos]] if is_word(self[pos]) else []
        while words and self[pos + 1] == "." and is_word(self[pos + 2]):
            pos += 2
            words.append(self[pos])
        return words

    def supertypes(self, type_: Span) -> list[list[str]]:
        header = range(type_.name_at + 1, type_.open)
        depths = angle_bracket_depths(self.tokens[header.start : header.stop])
        separators = (
            pos
            for pos, depth in zip(header, depths)
            if not depth and self[pos] in ("extends", "implements", ",")
        )
        return [name for pos in separators if (name := self.dotted(pos + 1))]

    def _spans(self, find_body) -> list[Span]:
        matches = [
            (pos, brace)
            for pos in range(len(self.tokens))
            if (brace := find_body(pos)) and self[brace] == "{"
        ]
        return [
            Span(number, self[pos], pos, brace, self.partner[brace])
            for number, (pos, brace) in enumerate(matches, 1)
        ]

    def _method_body(self, pos: int) -> int | None:
        if (
            self[pos + 1] != "("
            or not is_word(self[pos])
            or self[pos - 1] in ("new", ".")
        ):
            return None
        end = self.skip(pos + 2, lambda token: token not in ("(", ")"))
        if self[end] != ")" or self[pos] in (
            "if",
            "for",
            "while",
            "switch",
            "catch",
            "try",
            "synchronized",
        ):
            return None
        if self[end + 1] == "throws":
            return self.skip(
                end + 1, lambda token: is_word(token) or token in (".", ",")
            )
        return end + 1

    def _type_body(self, pos: int) -> int | None:
        if self[pos - 1] in KINDS and self[pos - 2] != "." and is_word(self[pos]):
            return self.skip(pos + 1, lambda token: token not in KINDS + ENDS)
        return None


def angle_bracket_depths(tokens: list[str]) -> list[int]:
    depths = [0]
    for token in tokens:
        depths.append(max(depths[-1] + (token == "<") - (token == ">"), 0))
    return depths[1:]


class Method:
    """A method declared directly in the body of a type."""

    def __init__(
        self,
        source: ParsedSource,
        method: Span,
        type_: Span,
        file_no: int,
        path: str | None,
        attributes: set,
    ):
        self.id = (file_no, method.number)
        self.name = method.name
        self.type_name = type_.name
        self.in_main = (
            path is not None
            and re.split(r"[/\\]", path)[-1].rsplit(".", 1)[0] == type_.name
        )
        self.supertypes = [name[-1] for name in source.supertypes(type_)]
        self.body = source.body(method)
        end = source.tokens.index(")", method.name_at)
        self.parameter_tokens = source.tokens[method.name_at + 2 : end]
        runs = (
            tuple(run)
            for is_end, run in groupby(self.body, ENDS.__contains__)
            if not is_end
        )
        self.statements = {run for run in runs if any(map(is_word, run))}
        starts = (
            pos
            for pos in range(end + 2, method.open)
            if source[pos - 1] != "." and is_word(source[pos])
        )
        self.thrown = {".".join(source.dotted(pos)) for pos in starts}

        self.parameters, declarations = {}, [[]]
        for token, depth in zip(
            self.parameter_tokens, angle_bracket_depths(self.parameter_tokens)
        ):
            if token == "," and not depth:
                declarations.append([])
            else:
                declarations[-1].append(token)
        for declaration in declarations:
            if word_positions := [
                pos for pos, token in enumerate(declaration) if is_word(token)
            ]:
                name = declaration.pop(word_positions[-1])
                self.parameters.setdefault(
                    name, [token for token in declaration if token != "final"]
                )
        self.kinds = dict.fromkeys(attributes, "attribute") | {
            source[pos]: "variable" for pos in source.declared(method)
        }
        self.kinds |= dict.fromkeys(self.parameters, "parameter")

        pos, depth = method.name_at, 0
        while pos > 0 and (depth or source[pos - 1] not in ENDS):
            pos, depth = pos - 1, max(
                depth + (source[pos - 1] == ")") - (source[pos - 1] == "("), 0
            )
        self.annotations, self.prefix = set(), []
        while pos < method.name_at:
            if source[pos] == "@" and (name := source.dotted(pos + 1)):
                self.annotations.add(".".join(name))
                pos += 2 * len(name)
                pos = source.partner[pos] + 1 if source[pos] == "(" else pos
            else:
                self.prefix.append(source[pos])
                pos += 1


def members(file_no: int, path: str | None, content: str | None) -> list[Method]:
    source, methods = ParsedSource(content), []
    for type_ in source.types:
        attributes = {
            source[pos]
            for pos in source.declared(type_)
            if source.block[pos] == type_.open
        }
        direct_methods = (
            method
            for method in source.methods
            if source.block[method.open] == type_.open
        )
        methods += (
            Method(source, method, type_, file_no, path, attributes)
            for method in direct_methods
        )
    return methods


def similarity(old: Method, new: Method) -> float:
    return len(old.statements & new.statements) / (
        len(old.statements | new.statements) or 1
    )


def is_same_declaring_type(old: Method, new: Method) -> bool:
    return old.id[0] == new.id[0] and (
        old.type_name == new.type_name or old.in_main and new.in_main
    )


def same_name(old: Method, new: Method) -> bool:
    return (
        old.name == new.name or old.name == old.type_name and new.name == new.type_name
    )


def group_by_commit(revisions: list[dict]) -> dict[tuple, list[dict]]:
    commits = defaultdict(dict)
    for row in revisions:
        commits[row["project_name"], row["commit_hash"]][row["file_no"]] = row
    return {commit: list(rows.values()) for commit, rows in commits.items()}


def method_pairs(revisions: list[dict]) -> list[tuple[tuple, Method, Method]]:
    rules = (
        lambda old, new: same_name(old, new)
        and is_same_declaring_type(old, new)
        and old.parameter_tokens == new.parameter_tokens,
        lambda old, new: same_name(old, new) and is_same_declaring_type(old, new),
        lambda old, new: similarity(old, new) > 0.5,
    )
    pairs = []
    for commit, rows in group_by_commit(revisions).items():
        unmatched_old = {
            method
            for row in rows
            for method in members(row["file_no"], row["old_path"], row["text_before"])
        }
        unmatched_new = {
            method
            for row in rows
            for method in members(row["file_no"], row["new_path"], row["text_after"])
        }
        for rule in rules:
            candidates = [
                pair for pair in product(unmatched_old, unmatched_new) if rule(*pair)
            ]
            for old, new in sorted(
                candidates,
                key=lambda pair: (-similarity(*pair), pair[0].id, pair[1].id),
            ):
                if old in unmatched_old and new in unmatched_new:
                    unmatched_old.remove(old)
                    unmatched_new.remove(new)
                    pairs.append((commit, old, new))
    return pairs


def classify_move_or_rename(old: Method, new: Method) -> str | None:
    if not same_name(old, new):
        return (
            "rename_method"
            if is_same_declaring_type(old, new)
            else "move_and_rename_method"
        )
    if is_same_declaring_type(old, new):
        return None
    if new.type_name in old.supertypes:
        return "pull_up_method"
    return "push_down_method" if old.type_name in new.supertypes else "move_method"


def detect_variable_refactorings(old: Method, new: Method) -> set[tuple]:
    def iter_name_contexts(method: Method, other: Method):
        for statement in method.statements - other.statements:
            for start, first in enumerate(statement):
                for stop in range(start + 1, len(statement) + 1, 2):
                    names = statement[start:stop:2]
                    separators = set(statement[start + 1 : stop : 2])
                    is_exclusive = (
                        names[-1] in method.kinds and names[-1] not in other.kinds
                    )
                    if (
                        separators - {","}
                        or not is_exclusive
                        or method.kinds[names[-1]] != method.kinds[first]
                    ):
                        break
                    yield (
                        method.kinds[first],
                        statement[:start],
                        statement[stop:],
                    ), names

    findings = set()
    for (old_context, removed), (new_context, added) in product(
        iter_name_contexts(old, new), iter_name_contexts(new, old)
    ):
        if old_context == new_context and 1 in (len(removed), len(added)):
            action = (
                "merge" if len(removed) > 1 else "split" if len(added) > 1 else "rename"
            )
            findings.add(
                (
                    old.id[1] * (old_context[0] != "attribute"),
                    f"{action}_{old_context[0]}",
                    ",".join(removed),
                    ",".join(added),
                )
            )
    for name in set(old.body) & set(new.body) & old.kinds.keys() & new.kinds.keys():
        old_kind = old.kinds[name]
        new_kind = new.kinds[name]
        if old_kind not in (new_kind, "parameter"):
            label = (
                f"parameterize_{old_kind}"
                if new_kind == "parameter"
                else f"replace_{old_kind}_with_{new_kind}"
            )
            findings.add((old.id[1], label, name, name))
    return findings


def detect_signature_refactorings(old: Method, new: Method) -> set[tuple]:
    already_reported = {
        name
        for _, _, *names in detect_variable_refactorings(old, new)
        for name in ",".join(names).split(",")
    }
    names = {
        "parameter": (
            old.parameters.keys() - already_reported,
            new.parameters.keys() - already_reported,
        ),
        "method_annotation": (old.annotations, new.annotations),
        "thrown_exception_type": (old.thrown, new.thrown),
    }
    findings = {
        (f"add_{label}", name)
        for label, (before, after) in names.items()
        for name in after - before
    }
    findings |= {
        (f"remove_{label}", name)
        for label, (before, after) in names.items()
        for name in before - after
    }
    shared = [name for name in old.parameters if name in new.parameters]
    findings |= {
        ("change_parameter_type", name)
        for name in shared
        if old.parameters[name] != new.parameters[name]
    }
    return_types = [
        [token for token in method.prefix if token not in MODIFIERS]
        for method in (old, new)
    ]
    method_level_changes = {
        "reorder_parameter": shared
        != [name for name in new.parameters if name in shared],
        "change_method_access_modifier": ACCESS_MODIFIERS & set(old.prefix)
        != ACCESS_MODIFIERS & set(new.prefix),
        "change_return_type": return_types[0] != return_types[1],
    }
    return findings | {
        (label, "") for label, applies in method_level_changes.items() if applies
    }


def detect_statement_smells(source: ParsedSource) -> set[tuple]:
    findings = set()
    method_by_pos = {
        pos: method
        for method in source.methods
        for pos in range(method.open + 1, method.close)
    }
    for pos, method in method_by_pos.items():
        token = source[pos]
        smells = {
            "magic_number": token[0] in "0123456789" and token not in ("0", "1"),
            "long_identifier": is_word(token) and len(token) >= 30,
        }
        if token == ";":
            start = next(i for i in range(pos - 1, -1, -1) if source[i] in ENDS)
            smells["long_statement"] = (
                len("".join(source.tokens[start + 1 : pos])) > 120
            )
        if token in ("if", "while") and source[pos + 1] == "(":
            condition = source.tokens[pos : source.partner[pos + 1]]
            smells["complex_conditional"] = (
                condition.count("&&") + condition.count("||") >= 3
            )
        if token == "switch" and source[brace := source.skip(pos, "{".__ne__)]:
            switch_tokens = (
                source[i]
                for i in range(brace, source.partner[brace])
                if source.block[i] == brace
            )
            smells["missing_default"] = "default" not in switch_tokens
        findings |= {
            (method.number, smell, source.lines[pos], method.name)
            for smell, applies in smells.items()
            if applies
        }
    return findings


def detect_clones(snapshot: dict[str, ParsedSource], window_size: int) -> list[tuple]:
    windows = {
        (path, method): [
            tuple(body[start : start + window_size])
            for start in range(len(body) - window_size + 1)
        ]
        for path, source in snapshot.items()
        for method in source.methods
        if (body := source.body(method))
        and not any(other.holds(method.open) for other in source.methods)
    }
    occurrences = Counter(
        window for method_windows in windows.values() for window in method_windows
    )
    clones = []
    for (path, method), method_windows in windows.items():
        cloned_positions = sorted(
            {
                start + offset
                for start, window in enumerate(method_windows)
                if occurrences[window] > 1
                for offset in range(window_size)
            }
        )
        for _, run in groupby(
            enumerate(cloned_positions), lambda entry: entry[1] - entry[0]
        ):
            run = [pos for _, pos in run]
            lines = (
                snapshot[path].lines[method.open + 1 + pos] for pos in (run[0], run[-1])
            )
            max_occurrences = max(
                occurrences[window]
                for window in method_windows[run[0] : run[-1] - window_size + 2]
            )
            clones.append(
                (
                    path,
                    method.number,
                    run[0] + 1,
                    method.name,
                    len(run),
                    *lines,
                    max_occurrences,
                )
            )
    return clones


def compute_dependency_metrics(snapshot: dict[str, ParsedSource]) -> list[tuple]:
    def parse_qualified_names(source: ParsedSource, keyword: str) -> list[str]:
        starts = (
            pos + 1
            for pos, token in enumerate(source.tokens)
            if token == keyword and source[pos + 1] != "static"
        )
        texts = (
            "".join(source.tokens[pos : source.skip(pos, ";".__ne__) + 1])
            for pos in starts
        )
        return [
            text[:-1]
            for text in texts
            if regex.fullmatch(r"[\w$]+(\.[\w$]+)*(\.\*)?;", text)
        ]

    prefixes = {
        path: "".join(
            f"{name}." for name in parse_qualified_names(source, "package")[:1]
        )
        for path, source in snapshot.items()
    }
    nodes = {
        (path, span): prefixes[path] + span.name
        for path, source in snapshot.items()
        for span in source.types
    }
    nodes_by_name, dependencies = defaultdict(set), {}
    for node, full_name in nodes.items():
        nodes_by_name[full_name].add(node)
    for path, type_ in nodes:
        source, referenced_names = snapshot[path], set()
        imports = parse_qualified_names(source, "import")
        nested_positions = {
            pos
            for span in source.types
            if type_.holds(span.open)
            for pos in range(span.name_at - 1, span.close)
        }
        for pos in set(range(type_.name_at + 1, type_.close)) - nested_positions:
            if source[pos - 1] != "." and (words := source.dotted(pos)):
                package_candidates = [
                    prefixes[path] + words[0],
                    *(name[:-1] + words[0] for name in imports if name.endswith("*")),
                ]
                candidates = [
                    name for name in imports if name.endswith(f".{words[0]}")
                ] + [*filter(nodes_by_name.get, package_candidates)]
                referenced_names |= {
                    *candidates[:1],
                    *(".".join(words[:length]) for length in range(2, len(words) + 1)),
                }
        dependencies[path, type_] = {
            node for name in referenced_names for node in nodes_by_name.get(name, ())
        } - {(path, type_)}

    def find_reachable(start: tuple) -> set:
        seen, frontier = {start}, {start}
        while (
            frontier := {target for node in frontier for target in dependencies[node]}
            - seen
        ):
            seen |= frontier
        return seen

    reachable = {node: find_reachable(node) for node in nodes}
    fan_in = Counter(node for targets in dependencies.values() for node in targets)
    return [
        (
            node[0],
            node[1].number,
            name,
            fan_in[node],
            len(dependencies[node]),
            sum(node in reachable[other] for other in reachable[node]),
        )
        for node, name in nodes.items()
    ]
