"""Run configurations: which action to take for which projects and tables, and how to build features."""

import json
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields
from importlib import resources
from pathlib import Path

from codestrata.schemas import WAREHOUSE_SCHEMAS
from codestrata.sources.extracts import KIND_BY_TABLE, EXTRACT_KINDS, ExtractKind
from codestrata.vocabulary import (
    ARCHITECTURAL_REFACTORINGS,
    REFACTORING_TYPES,
    SMELL_TYPES,
)

try:
    import yaml
except ImportError:
    yaml = None

ACTIONS = ("generate", "load")
VERSION_STYLES = ("tags", "intervals")
_FEATURE_EXAMPLE_CONFIG = "architecture_by_interval.toml"
_NAMED_VOCABULARIES = {
    "refactorings": {
        "all": REFACTORING_TYPES,
        "architectural": ARCHITECTURAL_REFACTORINGS,
    },
    "smells": {"all": SMELL_TYPES},
}
_EXAMPLE_CONFIG = "master_branch_history.toml"
_PARSERS = {".toml": tomllib.loads, ".json": json.loads}
if yaml:
    _PARSERS |= {".yaml": yaml.safe_load, ".yml": yaml.safe_load}

# Long-form setting names accepted in config files.
_SETTING_ALIASES = {
    "database_action": "action",
    "projects_to_process": "projects",
    "targeted_tables": "tables",
}


@dataclass(frozen=True)
class RunConfig:
    """An action, its target tables, and optional project filters by name or main branch."""

    action: str
    tables: Sequence[str]
    projects: Sequence[str] | None = None
    main_branch: str | None = None

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(
                f"unknown action {self.action!r}; choose from {', '.join(ACTIONS)}"
            )
        unknown_tables = [
            table for table in self.tables if table not in WAREHOUSE_SCHEMAS
        ]
        if unknown_tables or not self.tables:
            raise ValueError(
                f"unknown tables {unknown_tables}; choose at least one of {', '.join(WAREHOUSE_SCHEMAS)}"
            )
        if isinstance(self.projects, str):
            raise ValueError("projects must be a list of names")

    @classmethod
    def from_settings(cls, settings: dict) -> "RunConfig":
        """Build a validated config from a settings dict.

        The action and table names are case-insensitive, and an extract kind's name is accepted as a table alias.
        """
        settings = {
            _SETTING_ALIASES.get(name, name): value for name, value in settings.items()
        }
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        table_aliases = {kind.name.lower(): kind.table for kind in EXTRACT_KINDS}
        tables = (
            table_aliases.get(name.lower(), name.lower())
            for name in settings.get("tables", ())
        )
        action = str(settings.get("action")).lower()
        return cls(
            **{**settings, "action": action, "tables": tuple(dict.fromkeys(tables))}
        )

    @classmethod
    def from_file(cls, path: str) -> "RunConfig":
        """Read a configuration from a TOML or JSON file, or from YAML if PyYAML is installed."""
        return cls.from_settings(_read_settings(path))

    @classmethod
    def example(cls) -> "RunConfig":
        """Load the example configuration bundled with this package."""
        return cls.from_settings(
            tomllib.loads(
                resources.files(__package__).joinpath(_EXAMPLE_CONFIG).read_text()
            )
        )

    @property
    def kinds(self) -> list[ExtractKind]:
        """The extract kinds for the configured tables. Projects and versions are cheap to derive and have none."""
        return [KIND_BY_TABLE[table] for table in self.tables if table in KIND_BY_TABLE]


@dataclass(frozen=True)
class FeatureConfig:
    """Settings shared by all feature tables: how history is split into versions and which labels are counted."""

    version_style: str = "tags"
    interval_days: int = 60
    refactorings: Sequence[str] = REFACTORING_TYPES
    smells: Sequence[str] = SMELL_TYPES

    def __post_init__(self):
        if self.version_style not in VERSION_STYLES:
            raise ValueError(
                f"unknown version style {self.version_style!r}; choose from {', '.join(VERSION_STYLES)}"
            )
        if self.interval_days < 0 or not self.refactorings:
            raise ValueError(
                "need an interval that is not negative, and at least one refactoring type"
            )

    @classmethod
    def from_settings(cls, settings: dict) -> "FeatureConfig":
        """Validate plain settings. A vocabulary is a name, or a list of labels such as ``Rename Package``."""
        if unknown_keys := settings.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        vocabularies = {}
        for name, presets in _NAMED_VOCABULARIES.items():
            selection = settings.get(name, "all")
            if isinstance(selection, str) and selection not in presets:
                raise ValueError(
                    f"{name} must be a list of labels or one of {', '.join(presets)}"
                )
            labels = presets[selection] if isinstance(selection, str) else selection
            vocabularies[name] = tuple(
                dict.fromkeys(label.lower().replace(" ", "_") for label in labels)
            )
        return cls(**settings | vocabularies)

    @classmethod
    def from_file(cls, path: str | None) -> "FeatureConfig":
        """Read a configuration file, or the bundled example if ``path`` is None."""
        example_file = resources.files(__package__).joinpath(_FEATURE_EXAMPLE_CONFIG)
        return cls.from_settings(
            _read_settings(path) if path else tomllib.loads(example_file.read_text())
        )


def _read_settings(path: str) -> dict:
    file = Path(path)
    if file.suffix not in _PARSERS:
        raise ValueError(
            f"cannot read {file.name}; a configuration ends in one of {', '.join(_PARSERS)}"
        )
    return _PARSERS[file.suffix](file.read_text(encoding="utf-8"))
