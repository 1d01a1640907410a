"""Column layout and reshaping of feature tables.

Counts per refactoring type and per smell are held in two array columns, ``refactoring_counts`` and ``smell_counts``,
in vocabulary order. This keeps query plans small and within codegen limits. The *wide* format has one named column
per entry and is used for storage and display.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, quoted, string_array
from codestrata.functions.text import label_name
from codestrata.vocabulary import FEATURES, REFACTORING_TYPES, SMELL_TYPES

COUNT_LISTS = {"refactoring_counts": REFACTORING_TYPES, "smell_counts": SMELL_TYPES}


def label_index(label: str, vocabulary: Sequence[str]) -> Column:
    """Return the 1-based index of the normalised label in the vocabulary, or 0 if it is not found."""
    return F.coalesce(
        F.array_position(string_array(vocabulary), label_name(label)), F.lit(0)
    )


def count_by_slot(
    name: str, vocabulary: Sequence[str], weight: str | None = None
) -> Column:
    """Build an aggregate that counts rows, or sums their ``weight``, into an array indexed by the ``slot`` column."""
    agg_template = (
        f"sum(IF(slot = {{}}, double({weight}), 0D))"
        if weight
        else "count_if(slot = {})"
    )
    return _double_array(name, map(agg_template.format, range(1, len(vocabulary) + 1)))


def weighted_feature_sum(
    name: str, weight: str, count_lists: Mapping[str, Sequence[str]] = COUNT_LISTS
) -> Column:
    """Build an aggregate that sums a feature times ``weight``, element-wise for count arrays, treating null as zero."""
    if name not in count_lists:
        return F.expr(f"coalesce(sum({weight} * double({name})), 0D) AS {name}")
    return _double_array(
        name,
        (
            f"sum({weight} * coalesce({name}[{index}], 0D))"
            for index in range(len(count_lists[name]))
        ),
    )


def _double_array(name: str, element_exprs: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(element_exprs)}) AS array<double>) AS {name}")


def fill_null_features(df: DataFrame) -> DataFrame:
    """Cast feature columns to double and fill the nulls left by outer joins with zeros."""

    def fill_null_sql(name: str) -> str:
        if name in COUNT_LISTS:
            return f"coalesce({name}, array_repeat(0D, {len(COUNT_LISTS[name])})) AS {name}"
        return (
            f"coalesce(double({quoted(name)}), 0D) AS {quoted(name)}"
            if name in FEATURES
            else quoted(name)
        )

    return df.selectExpr(*map(fill_null_sql, df.columns))


def expand_count_lists(
    df: DataFrame, count_lists: Mapping[str, Sequence[str]] = COUNT_LISTS
) -> DataFrame:
    """Expand each count array into one named column per entry, preserving column order."""
    columns = []
    for name in df.columns:
        if name in count_lists:
            columns += [
                f"{name}[{index}] AS {quoted(entry)}"
                for index, entry in enumerate(count_lists[name])
            ]
        else:
            columns.append(quoted(name))
    return df.selectExpr(*columns)


def pack_count_lists(
    wide_df: DataFrame, count_lists: Mapping[str, Sequence[str]] = COUNT_LISTS
) -> DataFrame:
    """Pack the count columns that are present into trailing arrays; the inverse of :func:`expand_count_lists`."""
    input_columns = wide_df.columns
    columns_by_list = {
        name: [entry for entry in entries if entry in input_columns]
        for name, entries in count_lists.items()
    }
    packed_columns = {
        entry for entries in columns_by_list.values() for entry in entries
    }
    return wide_df.selectExpr(
        *(quoted(name) for name in input_columns if name not in packed_columns),
        *(
            f"array({', '.join(map(quoted, entries))}) AS {name}"
            for name, entries in columns_by_list.items()
            if entries
        ),
    )


def feature_columns(wide_df: DataFrame) -> list[str]:
    """Return the feature column names of a wide table, excluding keys and targets."""
    return [name for name in wide_df.columns if name in FEATURES]


def restrict_features(
    wide_df: DataFrame, names: Sequence[str], mode: str = "keep"
) -> DataFrame:
    """``keep`` only the named features or ``drop`` them. Keys and targets are retained; missing names are ignored."""
    if mode not in ("keep", "drop"):
        raise ValueError(f"mode must be 'keep' or 'drop', not {mode!r}")
    columns_to_drop = set(names) if mode == "drop" else set(FEATURES) - set(names)
    return wide_df.selectExpr(
        *(quoted(name) for name in wide_df.columns if name not in columns_to_drop)
    )


def align_to_vocabularies(
    wide_df: DataFrame, vocabularies: Sequence[Sequence[str]], sort: bool = False
) -> DataFrame:
    """Give a wide table one column per vocabulary entry, after all other columns, optionally sorting each vocabulary.

    A column whose normalised name matches an entry, such as ``Rename Method``, is renamed to that entry. Entries are
    cast to double, with 0 for nulls and missing columns.
    """
    source_columns = {
        entry: []
        for vocabulary in vocabularies
        for entry in (sorted(vocabulary) if sort else vocabulary)
    }
    other_columns = []
    for name in wide_df.columns:
        source_columns.get(name.lower().replace(" ", "_"), other_columns).append(
            quoted(name)
        )
    sum_terms = {
        entry: [f"coalesce(double({name}), 0D)" for name in names]
        for entry, names in source_columns.items()
    }
    return wide_df.selectExpr(
        *other_columns,
        *(
            f"{' + '.join(terms) or '0D'} AS {quoted(entry)}"
            for entry, terms in sum_terms.items()
        ),
    )


def pivot_labels(
    df: DataFrame, key: Sequence[str], label: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Pivot label counts per key into a wide table: out-of-vocabulary labels first, then the full vocabulary.

    Out-of-vocabulary labels keep their spelling, using the lexicographically smallest of any case variants. They
    determine the schema and are collected eagerly, so pass a materialised DataFrame. A label that collides with a key
    column gets a suffix.
    """
    in_vocabulary = F.array_contains(string_array(vocabulary), label_name(label))
    normalized = df.withColumn(
        "identity", F.when(in_vocabulary, label_name(label)).otherwise(F.lower(label))
    )
    unknown_labels = (
        normalized.where(~in_vocabulary)
        .where("identity <> ''")
        .groupBy("identity")
        .agg(F.min(label))
    )
    display_names = dict(sorted(unknown_labels.collect(), key=lambda row: row[1]))

    label_keys = [*display_names, *vocabulary]
    extra_columns = [
        f"{name}_count" if label_key in key else name
        for label_key, name in display_names.items()
    ]
    slot = F.coalesce(
        F.array_position(string_array(label_keys), F.col("identity")), F.lit(0)
    ).alias("slot")
    slot_counts = normalized.groupBy(*key, slot).agg(F.expr("double(count(*)) AS n"))
    sparse_counts = slot_counts.groupBy(*key).agg(
        F.expr("map_from_entries(collect_list(struct(slot, n))) AS counts")
    )
    dense_counts = F.expr(
        f"transform(sequence(1L, {len(label_keys)}), slot -> coalesce(counts[slot], 0D))"
    )
    return expand_count_lists(
        compute_once(sparse_counts, "counts", dense_counts),
        {"counts": [*extra_columns, *vocabulary]},
    )
