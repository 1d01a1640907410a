"""Column expressions for file paths. Here a *package* is a file's folder, not its declared Java package."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def forward_slashes(path: Column | str) -> Column:
    """Replace every backslash in the path with ``/``."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def file_name(path: Column | str) -> Column:
    """Return the file name, the part after the last ``/``."""
    return F.substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent folder, the part before the last ``/``; empty for a top-level file."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def source_root(path: Column | str) -> Column:
    """Return the path up to and including its last folder named ``java``; empty if there is none."""
    return F.regexp_extract(path, r"(?s)\A(.*/java)/", 1)


def folder_below_root(path: Column | str) -> Column:
    """Return the part of a file's folder after its :func:`source_root`."""
    return folder(F.substr(path, F.length(source_root(path)) + 1))


def has_java_extension(path: Column | str) -> Column:
    """Check whether the path ends in ``.java``, ignoring case."""
    return F.ilike(path, F.lit("%.java"))


def is_java_class_file(path: Column | str) -> Column:
    """Check whether the path is a ``.java`` file other than a package or module descriptor."""
    return has_java_extension(path) & ~F.lower(file_name(path)).isin(
        "package-info.java", "module-info.java"
    )


def is_named_java(path: Column | str) -> Column:
    """Check whether the path ends in ``java``, ignoring case and with or without a dot.

    This looser check determines which folders count as packages and source roots.
    """
    return F.ilike(path, F.lit("%java"))


def to_repository_relative(path: Column | str, project: Column | str) -> Column:
    """Return the part of an absolute path after the first ``/{project}/``; null for a path outside the checkout."""
    project_segment = F.concat(F.lit("/"), project, F.lit("/"))
    start = F.nullif(F.position(project_segment, path), F.lit(0))
    return F.substr(path, start + F.length(project_segment))


def package_folder(source_root: Column | str, dotted_package: Column | str) -> Column:
    """Return the folder of a dotted Java package under a source root."""
    root = F.regexp_replace(forward_slashes(source_root), r"/+\z", "")
    return F.concat(root, F.lit("/"), F.replace(dotted_package, F.lit("."), F.lit("/")))


def path_safe(version: Column | str) -> Column:
    """Sanitize a version name for use as a folder name: ``rel/1.0`` becomes ``rel-1.0``."""
    return F.replace(version, F.lit("/"), F.lit("-"))
