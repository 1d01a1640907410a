"""Tests for license detection and inheritance. All files and copyright holders are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from textwrap import fill, indent

import pytest

from codestrata.llm import license_runs, licenses
from codestrata.llm.license_index import TemplateIndex
from tests.building import make_df, rows
from tests.llm.corpus import documents, make_text, uses_python_udf

FILES_SCHEMA = "number int, repository string, path string, text string"


def detect_licenses_by_path(spark, texts, templates=None):
    """Scan the texts and return a mapping of path to (license, similarity)."""
    files = make_df(
        spark, FILES_SCHEMA, [(0, "a", path, text) for path, text in texts.items()]
    )
    return {
        row[0]: row[1:]
        for row in rows(
            licenses.scan_licenses(files, templates), "path", "license", "similarity"
        )
    }


def test_files_use_own_notice_or_inherit_from_nearest_directory(spark):
    license_texts = dict(
        sorted(
            rows(licenses.load_default_templates(spark)), key=lambda pair: len(pair[1])
        )
    )
    header = "Copyright (c) 2031 Ondine Vask\nAll rights reserved.\n\n"
    gpl_text = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + make_text(
        3000, 1
    )
    java_source = f"/*\n{indent(license_texts['Apache-2.0'], ' * ')} */\nclass A {{}}"
    inherited_mit = ("MIT", "LICENSE", True)
    cases = [
        ("a", "LICENSE", header + license_texts["MIT"], "MIT", "LICENSE", False),
        ("a", "main.py", "print('no notice')", *inherited_mit),
        ("a", "main.py", "print('no notice')", *inherited_mit),
        ("a", "deep/er/still.py", None, *inherited_mit),
        ("a", "libs/license.py", "You need a license to fish here.", *inherited_mit),
        ("a", "lib/COPYING", gpl_text, "GPL-3.0", "lib/COPYING", False),
        ("a", "./lib\\sub//x.c", "", "GPL-3.0", "lib/COPYING", True),
        ("a", "lib/A.java", java_source, "Apache-2.0", "lib/A.java", False),
        (
            "a",
            "b.sh",
            indent(header + license_texts["BSD-3-Clause"], "# ", bool),
            "BSD-3-Clause",
            "b.sh",
            False,
        ),
        (
            "a",
            "c.sh",
            indent(header + license_texts["BSD-2-Clause"], "# ", bool),
            "BSD-2-Clause",
            "c.sh",
            False,
        ),
        ("a", "d.c", indent(license_texts["GPL-2.0"], "// "), "GPL-2.0", "d.c", False),
        (
            "a",
            "e.rs",
            "// SPDX-License-Identifier: MPL-2.0\r\nfn main() {}",
            "MPL-2.0",
            "e.rs",
            False,
        ),
        (
            "a",
            "f.txt",
            make_text(200_000, 2) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "f.txt",
            False,
        ),
        (
            "a",
            "g.txt",
            "All rights reserved.",
            licenses.RIGHTS_RESERVED,
            "g.txt",
            False,
        ),
        (
            "a",
            "vendor/LICENCE.md",
            "Ask first.",
            licenses.UNRECOGNISED,
            "vendor/LICENCE.md",
            False,
        ),
        ("a", "vendor/y.c", "int y;", licenses.UNRECOGNISED, "vendor/LICENCE.md", True),
        ("a", None, "no path", None, None, None),
        ("b", "main.py", "pass", None, None, None),
        (
            None,
            "LICENSE-B",
            "Released under the ISC License.",
            "ISC",
            "LICENSE-B",
            False,
        ),
        (
            None,
            "LICENSE-A",
            "Released under the ISC License.",
            "ISC",
            "LICENSE-A",
            False,
        ),
        (None, "z", "z", "ISC", "LICENSE-A", True),
    ]
    files = documents(
        spark, [(number, *case[:3]) for number, case in enumerate(cases)], FILES_SCHEMA
    )
    result = licenses.scan_licenses(files.withColumn("license", files.path))
    assert not uses_python_udf(result)
    added_columns = ["license", "similarity", "license_path", "inherited", "licenses"]
    assert result.columns == [*files.drop("text").columns, *added_columns]
    assert rows(result, "number", "license", "license_path", "inherited") == [
        (number, *case[3:]) for number, case in enumerate(cases)
    ]


def test_license_file_is_classified_by_its_header(spark):
    license_texts = dict(
        sorted(
            rows(licenses.load_default_templates(spark)), key=lambda pair: len(pair[1])
        )
    )
    headers = {
        "Apache-2.0": "\n    Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/",
        "MIT": "Copyright (c) 2031 Ondine Vask\n\n"
        + license_texts["MIT"].replace(".\n", ".\n\n"),
        "BSD-2-Clause": "All rights reserved.\n\n" + license_texts["BSD-2-Clause"],
        "GPL-1.0": "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989",
        "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
        "MPL-1.1": "MOZILLA PUBLIC LICENSE\r\nVersion 1.1\r",
        "EPL-1.0": "Eclipse Public License - v 1.0",
    }
    bundled = (
        "\n\nThis product bundles other works.\n\n" + license_texts["BSD-3-Clause"] * 3
    )
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(0, name, "LICENSE", header + bundled) for name, header in headers.items()],
    )
    assert dict(rows(licenses.scan_licenses(files), "repository", "license")) == {
        name: name for name in headers
    }


def test_detects_wrapped_headers_in_plain_text_and_docstrings(spark):
    license_texts = dict(
        sorted(
            rows(licenses.load_default_templates(spark)), key=lambda pair: len(pair[1])
        )
    )
    filler = fill(make_text(300, 3), 72)
    texts, expected = {}, {}
    for name in (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "Apache-2.0",
        "MPL-2.0",
    ):
        paragraphs = "\n\n".join(
            fill(part, 50) for part in license_texts[name].split(".\n")
        )
        layouts = {
            f"{name}.txt": f"{filler}\n{fill(license_texts[name], 72)}\n{filler}",
            f"{name}.md": f"# Notes\n\n{paragraphs}\n\n{filler}".replace("\n", "\r\n"),
            f"{name}.py": f'"""Sorts parcels.\n{fill(license_texts[name], 72)}\n"""\nimport os',
        }
        texts |= layouts
        expected |= dict.fromkeys(layouts, (name, 1.0))
    texts["two.txt"] = "Released under the MIT License.\n" + fill(
        license_texts["BSD-3-Clause"], 72
    )
    actual = detect_licenses_by_path(spark, texts)
    assert actual.pop("two.txt")[0] == "MIT"
    assert actual == expected


def test_prefilter_keywords_and_window_length_adapt_to_custom_templates(spark):
    # Synthetic license texts.
    license_texts = {"Short": "Share freely with friends", "Long": make_text(900, 4)}
    filler = make_text(900, 5)
    texts = {
        name: f"{filler}\n{fill(text, len(text) // 9 + 6)}\n{filler}"
        for name, text in license_texts.items()
    }
    templates = make_df(spark, "license string, text string", license_texts.items())
    actual = detect_licenses_by_path(
        spark, texts | {"other": "Friends share cake."}, templates
    )
    assert actual == {
        "Short": ("Short", 1.0),
        "Long": ("Long", 1.0),
        "other": (None, None),
    }


def test_selects_best_matching_grant_among_comment_lines_and_sentences(spark):
    # The copyright holder and description are synthetic.
    reserved = "Copyright (c) Example Corporation. All rights reserved."
    summary = "Sorts the parcels of a depot by weight and by the distance that is left to travel"
    cases = {
        "a.c": (
            f"// SPDX-License-Identifier: GPL-2.0\n// Copyright (c) 2020 Example Inc.\n// {summary}",
            "GPL-2.0",
        ),
        "b.py": (
            "# Copyright (c) 2020 Example Inc.\n# Released under the MIT License.",
            "MIT",
        ),
        "c.cs": (f"// {reserved}\n// Licensed under the MIT License.", "MIT"),
        "one_line.js": (
            f"/* {reserved} Licensed under the MIT License. {summary}. */ sort();",
            "MIT",
        ),
        "wrapped.py": (
            f"# {summary}. Released under the MIT\n# License. {summary}.",
            "MIT",
        ),
        "no_stop.py": (
            f"# {summary}. Released under the ISC License\n# {summary}",
            "ISC",
        ),
        "version.c": (
            f"// {summary}. Eclipse Public License v. 2.0. {summary}.",
            "EPL-2.0",
        ),
        "best.sh": (
            f"# Released under the MIT License.\n# {summary}\n# SPDX-License-Identifier: Zlib",
            "Zlib",
        ),
        "first.sh": (
            "# Released under the MIT License.\nsort\n# SPDX-License-Identifier: Zlib",
            "MIT",
        ),
        "reserved.c": (f"// {reserved}\n// {summary}", licenses.RIGHTS_RESERVED),
        "none.c": (f"// {summary}.\n// You need a license to fish here.", None),
    }
    actual = detect_licenses_by_path(
        spark, {path: text for path, (text, _) in cases.items()}
    )
    assert {path: name for path, (name, _) in actual.items()} == {
        path: name for path, (_, name) in cases.items()
    }


def test_declared_license_is_never_misclassified_as_permissive(spark):
    tag = "// SPDX-License-Identifier: "
    unknown = licenses.UNRECOGNISED
    cases = {
        tag + "Proprietary": (unknown, [unknown]),
        tag + "BUSL-1.1": (unknown, [unknown]),
        tag + "BSD-4-Clause": (unknown, [unknown]),
        tag + "MIT AND GPL-3.0": ("MIT AND GPL-3.0", ["GPL-3.0", "MIT"]),
        tag + "MIT OR LicenseRef-Own": (f"MIT OR {unknown}", ["MIT", unknown]),
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR LGPL-2.1+ */": (
            "(GPL-2.0 WITH Linux-syscall-note) OR LGPL-2.1",
            ["GPL-2.0", "LGPL-2.1", "Linux-syscall-note"],
        ),
        "Licensed under CC BY-NC 3.0.": (unknown, [unknown]),
        "Licensed under the BSD 4-Clause License.": (unknown, [unknown]),
        "# Released\n# under the Parcel Depot Licence.\nsort\nReleased under the ISC License.": (
            unknown,
            ["ISC", unknown],
        ),
        "# License: Proprietary": (unknown, [unknown]),
        "# License: Zlib": ("Zlib", ["Zlib"]),
        "All rights reserved. Proprietary and confidential.": (unknown, [unknown]),
        "This work is not licensed under the MIT License.": (unknown, [unknown]),
        "It isn't covered by the\nMIT License": (unknown, [unknown]),
        "This is no longer released under the MIT License. It is licensed under the ISC License.": (
            "ISC",
            ["ISC"],
        ),
        "Released under the ISC License.\nsort\nLicensed under CC BY-NC 4.0.": (
            "ISC",
            ["CC-BY-NC-4.0", "ISC"],
        ),
    }
    undeclared = [
        "The parcel was released under the bridge.",
        "class Permit:\n    license: str",
        "This code is licensed under the terms found in the\nLICENSE file at the top of the tree.",
    ]
    files = [
        (0, "a", "LICENSE", "MIT License"),
        (0, "a", "LICENSE-2", tag + "BSD-4-Clause"),
    ]
    files += [
        (number, "a", f"src/{number}", text)
        for number, text in enumerate([*cases, *undeclared], 1)
    ]
    actual = (
        licenses.scan_licenses(make_df(spark, FILES_SCHEMA, files))
        .where("number > 0")
        .orderBy("number")
        .collect()
    )
    assert dict(
        zip(
            [*cases, *undeclared],
            ((row.license, row.licenses, row.inherited) for row in actual),
        )
    ) == {
        **{text: (*expected, False) for text, expected in cases.items()},
        **dict.fromkeys(undeclared, ("MIT", ["MIT", unknown], True)),
    }


class ReferenceLicenseScanner:
    """Brute-force scanner that scores every window against every template, without prefiltering, blocking or pruning."""

    def __init__(self, templates):
        templates = {(name, tuple(self.words(text))) for name, text in templates}
        doc_freq = Counter(
            term for _, words in templates for term in {*words, *pairwise(words)}
        )
        self.rarity = {
            term: 1 + math.log((len(templates) + 1) / (count + 1))
            for term, count in doc_freq.items()
        }
        self.templates = [
            (name, self.vector(words), self.version(name, words))
            for name, words in templates
        ]
        self.longest = max(len(words) for _, words in templates)

    @staticmethod
    def words(text):
        return re.findall(
            r"[^\W\d_]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text.lower())
        )

    def version(self, name, words):
        numbers = [word for word in self.words(name) if word[0].isdigit()]
        return set(numbers[-1:]) & set(words) if len(words) <= 20 else set()

    def vector(self, words):
        counts = Counter([*words, *pairwise(words)])
        weights = {
            term: (1 + math.log(count)) * self.rarity.get(term, 1)
            for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def spans(self, segments):
        return list(
            pairwise(
                accumulate(
                    filter(None, (len(self.words(segment)) for segment in segments)),
                    initial=0,
                )
            )
        )

    def matches(self, text):
        words = self.words(text)
        lines = text.split("\n")
        paragraphs = text.split("\n\n")
        line_spans = self.spans(lines)
        windows = {
            (start, stop)
            for start, _ in line_spans
            for last, stop in line_spans
            if 0 <= last - start <= self.longest
        }
        windows.update(self.spans(paragraphs))
        for segments in (lines, paragraphs):
            windows.update(
                self.spans(
                    part
                    for segment in segments
                    for part in re.split(r"(?<=[.!?])(?<!\bv\.)\s", segment)
                )
            )
        scores = {}
        for start, stop in windows:
            vector = self.vector(words[start:stop])
            for name, template, version in self.templates:
                cosine = round(
                    sum(
                        vector[term] * template[term]
                        for term in vector.keys() & template.keys()
                    ),
                    6,
                )
                if (
                    cosine >= max(0.7, scores.get((name, start, stop), 0))
                    and version <= vector.keys()
                ):
                    scores[name, start, stop] = cosine
        return scores

    def verdict(self, text):
        scores = self.matches(text)
        line_stops = [stop for _, stop in self.spans(text.split("\n"))]
        best_scores = Counter()
        for (name, start, stop), cosine in scores.items():
            best_scores |= Counter(
                {(name, "start", start): cosine, (name, "stop", stop): cosine}
            )
        candidates = [
            (-cosine, start, -stop, name)
            for (name, start, stop), cosine in scores.items()
            if cosine
            == best_scores[name, "start", start]
            == best_scores[name, "stop", stop]
        ]
        if not (
            candidates := [
                match for match in candidates if match[3] != licenses.RIGHTS_RESERVED
            ]
            or candidates
        ):
            return None, None
        first_line_stop = min(
            end for _, _, stop, _ in candidates for end in line_stops if end >= -stop
        )
        cosine, _, _, name = min(
            match for match in candidates if match[1] < first_line_stop
        )
        return name, pytest.approx(-cosine, abs=2e-6)


def perturbed_license_notices(templates, count):
    """Generate texts that embed truncated, edited and rewrapped templates in filler, with no explicit grant phrase."""
    rng = random.Random(6)
    long, short = (
        [text for _, text in templates if (len(text) > 200) == is_long]
        for is_long in (True, False)
    )

    def perturb(seed):
        words = (
            rng.choice(rng.choice([long, short]))
            .replace("under", "by")
            .replace(":", "")
            .split()
        )
        words = words[: rng.choice([len(words), len(words) * 2 // 3 + 1])]
        return " ".join(
            word if rng.random() > 0.08 else make_text(2, seed) for word in words
        )

    def make_notice(seed):
        parts = [
            make_text(rng.choice([0, 5, 200]), seed),
            perturb(seed),
            make_text(rng.choice([0, 20]), -seed),
            perturb(seed),
        ]
        return "".join(
            fill(part, rng.choice([60, 120])) + rng.choice([" ", "\n", "\n\n"])
            for part in parts
            if part
        )

    return {f"{seed}.txt": make_notice(seed) for seed in range(count)}


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "count"),
    [(2**24, 60), (0, 12)],
    ids=["with_cues", "index_too_large"],
)
def test_scan_matches_brute_force_reference(
    spark, monkeypatch, max_broadcast_bytes, count
):
    templates = rows(licenses.load_default_templates(spark))
    texts = perturbed_license_notices(templates, count)
    reference = ReferenceLicenseScanner(templates)
    expected = {path: reference.verdict(text) for path, text in texts.items()}
    assert len({name for name, _ in expected.values()}) > count / 5

    index = TemplateIndex(licenses.load_default_templates(spark), max_broadcast_bytes)
    assert (
        "broadcast" in index.terms._jdf.queryExecution().analyzed().toString()
    ) == bool(max_broadcast_bytes)
    monkeypatch.setattr(licenses, "TemplateIndex", lambda _: index)
    assert detect_licenses_by_path(spark, texts) == expected


def test_scored_data_size_is_bounded_for_long_legal_text(spark, monkeypatch):
    # The legal text is synthetic, sampled from the vocabulary of real licenses.
    license_texts = dict(
        sorted(
            rows(licenses.load_default_templates(spark)), key=lambda pair: len(pair[1])
        )
    )
    legal_words = " ".join([*license_texts.values(), make_text(1500, 7)]).split()
    text = (
        fill(" ".join(random.Random(7).choices(legal_words, k=6000)), 72)
        + "\n"
        + fill(license_texts["GPL-3.0"], 72)
    )
    sizes = {}
    original_similarities = TemplateIndex.similarities
    original_steps = license_runs._steps

    def similarities_spy(index, notices):
        sizes["bytes"] = notices.selectExpr("sum(length(text))").first()[0]
        return original_similarities(index, notices)

    def steps_spy(terms, *args):
        sizes["terms"] = terms.count()
        return original_steps(terms, *args)

    monkeypatch.setattr(TemplateIndex, "similarities", similarities_spy)
    monkeypatch.setattr(license_runs, "_steps", steps_spy)
    files = make_df(spark, FILES_SCHEMA, [(0, "a", "COPYING", text)])
    assert "GPL-3.0" in licenses.scan_licenses(files).first().licenses
    assert sizes["bytes"] < 7 * len(text)
    # Each word and the bigram ending at it are counted in at most two blocks, however many windows contain them.
    assert sizes["terms"] < 3 * len(ReferenceLicenseScanner.words(text))


def test_similarity_matches_dense_tfidf_cosine(spark):
    templates = {"x": "red green blue green", "y": "blue sky", "z": "other words"}
    notices = {"first": "green green blue sea", "second": "blue sky"}

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(4 / (count + 1)) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = {
        (notice, name): sum(
            weight * vectorize(templates[name]).get(term, 0)
            for term, weight in vectorize(text).items()
        )
        for notice, text in notices.items()
        for name in "xy"
    }
    index = TemplateIndex(
        make_df(spark, "license string, text string", templates.items())
    )
    result = index.similarities(
        make_df(spark, "notice string, text string", notices.items())
    )
    assert {row[:2]: row[2] for row in rows(result)} == pytest.approx(
        expected, abs=1e-6
    )


def test_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, [], FILES_SCHEMA)).count() == 0
