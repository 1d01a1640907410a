"""Declarative detection rules, each with a label, a SQL condition and an explanation template."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Rule(NamedTuple):
    """A detection rule.

    ``times`` is a boolean or integer SQL expression giving the number of findings for a row. ``explanation`` is a
    template with ``{SQL}`` placeholders.
    """

    label: str
    times: str
    explanation: str

    def findings(self) -> str:
        """Return a SQL expression for the array of this rule's findings on a row."""
        placeholder_exprs = re.findall(r"\{(.*?)\}", self.explanation)
        template = re.sub(r"\{.*?\}", "%s", self.explanation)
        explanation_sql = (
            f"format_string({', '.join([repr(template), *placeholder_exprs])})"
        )
        finding_sql = (
            f"named_struct('label', '{self.label}', 'explanation', {explanation_sql})"
        )
        return f"IF(int({self.times}) > 0, array_repeat({finding_sql}, int({self.times})), array())"


def feature_names(*rule_sets: Sequence[Rule]) -> set[str]:
    """Return the rule labels in the snake_case form used by the vocabularies."""
    return {
        rule.label.lower().replace(" ", "_") for rules in rule_sets for rule in rules
    }


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], *passthrough_exprs: str
) -> DataFrame:
    """Return one row per finding, with its ``label``, its ``explanation`` and the passthrough SQL expressions."""
    return df.selectExpr(
        *passthrough_exprs,
        f"inline(concat({', '.join(rule.findings() for rule in rules)}))",
    )
