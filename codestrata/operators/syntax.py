"""Tokenize Java files and locate their types, methods and declared names.

Unlike :mod:`codestrata.operators.declarations`, this preserves literals and exact line numbers, which code comparison
needs. Each token has a one-character token class, its *mark*. A file's marks are concatenated into a short string, on
which regular expressions detect the structure:

====== ==========================================================================================
``w``  a word; ``k``, ``c``, ``n``, ``t`` and ``r`` are the keywords in :data:`_KEYWORDS`
``C``  the ``class``, ``interface`` or ``enum`` that begins a type; ``T`` opens its body
``M``  a method name; ``B`` opens its body, and ``X`` opens both a method and a type body
``D``  a name that is being declared
``?``  a literal, or punctuation that no pattern needs; other punctuation is its own mark
====== ==========================================================================================

Positions are 0-based token indexes within a file. Identical files are parsed once, and no window spans multiple files.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, pre_deduplicate
from codestrata.functions import java
from codestrata.operators.blocks import between, with_blocks
from codestrata.runtime import partition_count_for_size
from codestrata.schemas import CHANGE_KEY

# Once exploded into rows for window sorts, code uses about 50 times the memory of its source text.
CODE_BYTES_PER_TASK = 4 * 2**20

RUNNING_WINDOW = "OVER (PARTITION BY code_id ORDER BY at ROWS UNBOUNDED PRECEDING)"
OPENS = "mark IN ('{', 'T', 'B', 'X')"
CLOSES = "mark = '}'"
OPENS_METHOD = "mark IN ('B', 'X')"
OPENS_TYPE = "mark IN ('T', 'X')"
IS_WORD = "(mark BETWEEN 'a' AND 'z' OR mark IN ('C', 'M', 'D'))"

_KEYWORDS = {
    "k": ("if", "for", "while", "switch", "catch", "try", "synchronized"),
    "c": ("class", "interface", "enum"),
    "n": ("new",),
    "t": ("throws",),
    "r": ("return", "throw", "else"),
}
_STRUCTURE_PATTERNS = {
    r"(?<!\.)c([a-z][^c{};]*+)\{": "C$1T",
    r"(?<![n.])[wcntr](\([^()]*+\)(?:t[a-zC.,]*+)?)\{": "M$1B",
    r"(?<![n.])[wcntr](\([^()]*+\)(?:t[a-zC.,]*+)?)T": "M$1X",
    r"(?<=[>\]wkcntC])[a-z](?=[=;])": "D",
}


def code_id(content: str) -> Column:
    """Return the binary SHA-256 hash of the ``content`` column."""
    return F.unhex(F.sha2(content, 256))


def with_code_id(files: DataFrame) -> DataFrame:
    """Add ``code_id``, the hash of each file's ``content``. Files with null content are dropped."""
    return files.where("content IS NOT NULL").withColumn("code_id", code_id("content"))


def unpivot_revision_texts(revisions: DataFrame) -> DataFrame:
    """Unpivot each revision into up to two file rows with a ``code_id``. ``is_new`` flags the post-commit version."""
    stack_sql = "stack(2, false, old_path, text_before, true, new_path, text_after) AS (is_new, path, content)"
    return with_code_id(revisions.selectExpr(*CHANGE_KEY, stack_sql))


def deduplicate_contents(files: DataFrame) -> DataFrame:
    """Return one row per ``code_id`` with its ``content``, in partitions small enough to parse in memory."""
    sizes = files.selectExpr(
        "xxhash64(content)", "octet_length(content) AS size"
    ).distinct()
    n_partitions = partition_count_for_size(
        files.sparkSession, sizes.agg(F.sum("size")).first()[0], CODE_BYTES_PER_TASK
    )
    contents = pre_deduplicate(files.select("code_id", "content"), "code_id")
    return contents.repartition(n_partitions, "code_id").dropDuplicates(["code_id"])


def tokenized(files: DataFrame) -> DataFrame:
    """Tokenize each distinct ``code_id`` into three parallel arrays: ``tokens``, ``marks`` and ``lines``."""
    marks = F.array_join(F.transform("tokens", _classify_token), "")
    for pattern, replacement in _STRUCTURE_PATTERNS.items():
        marks = F.regexp_replace(marks, pattern, replacement)
    tokens_df = compute_once(
        deduplicate_contents(files), "tokens", java.tokens("content")
    ).where("size(tokens) > 0")
    classified_df = compute_once(tokens_df, "marks", F.split(marks, ""))
    return classified_df.select(
        "code_id", "tokens", "marks", java.token_line_numbers("content").alias("lines")
    )


def explode_tokens(tokenized_df: DataFrame) -> DataFrame:
    """Explode :func:`tokenized` files into one row per ``token``, with its position ``at``, ``mark`` and ``line``."""
    exploded_df = tokenized_df.selectExpr("*", "posexplode(marks) AS (at, mark)")
    return exploded_df.selectExpr(
        "code_id", "at", "mark", "tokens[at] AS token", "lines[at] AS line"
    )


def with_enclosing_scope(
    tokens: DataFrame, name: str, is_open: str, is_close: str, *extra_fields: str
) -> DataFrame:
    """Add a struct column ``name`` with the position and ``extra_fields`` of the opener of each token's innermost scope.

    ``extra_fields`` are SQL expressions. ``is_open`` and ``is_close`` are SQL predicates that match the delimiters,
    which belong to the scope they delimit. An unclosed scope extends to the end of the file.
    """
    level = f"sum(int({is_open}) - int({is_close})) {RUNNING_WINDOW} + int({is_close}) AS level"
    opener = f"IF({is_open}, struct({', '.join(['at', *extra_fields])}), NULL)"
    level_window = (
        "OVER (PARTITION BY code_id, level ORDER BY at ROWS UNBOUNDED PRECEDING)"
    )
    return tokens.selectExpr("*", level).selectExpr(
        "* EXCEPT (level)", f"last({opener}, true) {level_window} AS {name}"
    )


def with_spans(tokenized_df: DataFrame) -> DataFrame:
    """Add ``methods`` and ``types`` arrays, in source order, to :func:`tokenized` files. Files with neither are dropped.

    Each element has a 1-based number and the ``open`` and ``close`` positions of its braces; an unclosed body closes
    after the last token. A method also has ``name_at``, ``is_nested`` (inside another method), and the ``type_no`` of
    the type that directly contains it, if any. A type has ``kind_at`` and ``declared``, the positions of the names
    declared directly in its body.
    """

    def build_spans(is_open: str, header_mark: str, *extra_fields: str) -> Column:
        """Return a span for each block whose brace matches ``is_open``, with the position ``at`` of its header mark."""
        close = "coalesce(get(landmarks, block.close).at, size(tokens)) AS close"
        fields = ", ".join(
            [
                "head.at AS at",
                "landmarks[block.open].at AS open",
                close,
                "block.level AS level",
                *extra_fields,
            ]
        )
        headers = f"filter(landmarks, each -> each.mark = '{header_mark}')"
        bodies = f"filter(blocks, block -> landmarks[block.open].{is_open})"
        return F.expr(
            f"zip_with({headers}, {bodies}, (head, block) -> struct({fields}))"
        )

    landmarks_sql = "transform(marks, (mark, at) -> IF(contains('{}TBXMCD', mark), struct(at AS at, mark AS mark), NULL))"
    declared_sql = f"""filter({between("landmarks", "block.open", "block.close")},
        (each, i) -> each.mark = 'D' AND depths[block.open + 1 + i] = block.level).at AS declared"""
    # A method is not nested if every method that opened before it has already closed.
    methods_sql = """transform(methods, (method, k) -> struct(
        k + 1 AS method_no, method.at AS name_at, method.open AS open, method.close AS close,
        k > 0 AND ends[k - 1] > method.open AS is_nested,
        array_max(transform(types, (type, i) -> IF(
            type.level = method.level - 1 AND type.open < method.open AND method.open < type.close, i + 1, NULL
        ))) AS type_no))"""
    types_sql = """transform(types, (type, i) -> struct(
        i + 1 AS type_no, type.at AS kind_at, type.open AS open, type.close AS close, type.declared AS declared))"""
    return (
        compute_once(
            tokenized_df, "landmarks", F.expr(f"array_compact({landmarks_sql})")
        )
        .transform(with_blocks, "landmarks", f"part.{OPENS}", f"part.{CLOSES}")
        .transform(compute_once, "methods", build_spans(OPENS_METHOD, "M"))
        .transform(compute_once, "types", build_spans(OPENS_TYPE, "C", declared_sql))
        .where("size(methods) + size(types) > 0")
        .transform(compute_once, "ends", F.sort_array("methods.close"))
        .selectExpr(
            *tokenized_df.columns,
            f"inline(array(struct({methods_sql} AS methods, {types_sql} AS types)))",
        )
    )


def extract_revision_spans(revisions: DataFrame) -> DataFrame:
    """Apply :func:`with_spans` to the distinct texts from :func:`unpivot_revision_texts` and drop ``lines``."""
    return with_spans(tokenized(unpivot_revision_texts(revisions))).drop("lines")


def _classify_token(token: Column) -> Column:
    """Return the token's mark. Cheap checks run first so that few tokens reach the regex."""
    keyword_mark = F.coalesce(
        *(F.when(token.isin(*keywords), mark) for mark, keywords in _KEYWORDS.items())
    )
    starts_with_ascii_letter = ((token >= "a") & (token < "{")) | (
        (token >= "A") & (token < "[")
    )
    return (
        F.when(F.lit("(){};.,=>]").contains(token), token)
        .when(token.isin(*chain(*_KEYWORDS.values())), keyword_mark)
        .when(starts_with_ascii_letter | token.rlike(rf"\A{java.WORD_CHARACTER}"), "w")
        .otherwise("?")
    )
