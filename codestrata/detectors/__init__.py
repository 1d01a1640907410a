"""Detect code smells in source snapshots and refactorings in commits for projects without external reports.

The detectors work on tokens rather than on a resolved syntax tree. They cover the smells and refactorings that
can be detected from tokens alone, and they write the same report formats that the loading jobs read.
"""
