"""Regex patterns for explicit licence statements in lowercase text: SPDX tags, grants and denials."""

_GRANT_VERBS = (
    "licensed",
    "relicensed",
    "released",
    "distributed",
    "published",
    "provided",
    "available",
)

_WORD_SEPARATOR = r"[^\p{L}\d.!?;]++"
_VERB_AND_UNDER = rf"\b(?:{'|'.join(_GRANT_VERBS).replace('licensed', 'licen[cs]ed')}){_WORD_SEPARATOR}under\b"
_REST_OF_CLAUSE = (
    rf"(?s:(?!\bbut\b|[.!?;]\s|\n[ \t\r]*+\n|spdx-|{_VERB_AND_UNDER}).){{0,200}}"
)
_SPDX_OPERAND = r"[( \t]*+[\w.+:-]*[\w+][) \t]*+"

SPDX_TAG_PATTERN = rf"spdx-licen[cs]e-identifier:((?:{_SPDX_OPERAND}(?:and|or|with)(?=[( \t]))*+{_SPDX_OPERAND})"
"""Matches an SPDX tag and captures its expression in group 1."""

SPDX_TAG_KEYWORD = "spdx"
"""Placeholder token that replaces an SPDX tag, so its identifiers are excluded from fuzzy matching."""

DENIAL_PATTERN = (
    rf"(?:\b(?:not|cannot|never|no longer)|n['’]t){_WORD_SEPARATOR}(?:\p{{L}}++{_WORD_SEPARATOR}){{0,2}}?"
    rf"(?:{_VERB_AND_UNDER}|(?:under|covered by|subject to)\b(?={_REST_OF_CLAUSE}?\blicen[cs]e\b)){_REST_OF_CLAUSE}"
)
"""Matches a clause stating that a licence does *not* apply."""

_MENTIONS_LICENSE_TERMS = (
    r"(?=.{0,200}?(?:licen[cs]e|\bterms\b|\bcc\b|commons|gpl|\d\.\d))"
)
_INDIRECT_LICENSE_REFERENCE = (
    rf"{_WORD_SEPARATOR}(?:the{_WORD_SEPARATOR}terms{_WORD_SEPARATOR}(?:and{_WORD_SEPARATOR}conditions{_WORD_SEPARATOR})?of{_WORD_SEPARATOR})?(?:the|this|that){_WORD_SEPARATOR}licen[cs]e\b"
    rf"|.{{0,200}}?(?:following|below|licen[cs]e(?:\.\w+)?{_WORD_SEPARATOR}file|file{_WORD_SEPARATOR}licen[cs]e)"
)
GRANT_PATTERN = (
    rf"(?sm)(?:\b(?:re)?licen[cs]ed{_WORD_SEPARATOR}under\b|{_VERB_AND_UNDER}{_MENTIONS_LICENSE_TERMS})(?!{_INDIRECT_LICENSE_REFERENCE})"
    r"|^(?:[ \t]*+[#/*;%-]++[ \t]*+)?licen[cs]e:[ \t]*+(?!see\b)\p{L}"
    rf"|\b(?:proprietary{_WORD_SEPARATOR}and{_WORD_SEPARATOR}confidential|confidential{_WORD_SEPARATOR}and{_WORD_SEPARATOR}proprietary)\b"
)
"""Matches a sentence that states licence terms directly, rather than referring to a licence file or surrounding text."""

LICENSE_KEYWORDS = (
    SPDX_TAG_KEYWORD,
    "license",
    "proprietary",
    *(f"{verb} under" for verb in _GRANT_VERBS),
)
"""Unigrams and bigrams for prefiltering. Every statement matched above contains at least one."""
