"""Extract the literals that a text must contain to match a regular expression.

The analysis is conservative: any token other than a plain letter or digit is treated as a wildcard.
Reported literals are always required, but some required literals may be missed.
"""

from __future__ import annotations

import re
from collections import deque

# Letters, digits and underscore. Including a letter above U+FFFF makes Java's lookbehind use whole code points.
_WORD_CHAR = "[\\p{L}\\p{N}_\U00010000]"
_BOUNDARIES = {
    r"\b": f"(?:(?<!{_WORD_CHAR})(?={_WORD_CHAR})|(?<={_WORD_CHAR})(?!{_WORD_CHAR}))",
    r"\B": f"(?:(?<={_WORD_CHAR})(?={_WORD_CHAR})|(?<!{_WORD_CHAR})(?!{_WORD_CHAR}))",
}
_QUOTED_LITERAL = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_TOKEN = re.compile(
    r"""\\(?: [pPxN]\{[^}]*\} | b\{g\} | [pPc]. | x.. | u.... | k<\w+> | [0-9]+ | . )
      | \(\?(?: <?[=!] | <\w+> | > | [a-zA-Z-]*[:)] )
      | (?: [?*+] | \{[0-9,]+\} ) [?+]?
      | \[\^?\]? | .""",
    re.DOTALL | re.VERBOSE,
)
# With free-spacing mode or Unicode case folding, a letter may not match literally.
_UNSAFE_FLAGS = re.compile(r"\(\?[a-zA-Z-]*[xuU]")
_UNCONSTRAINED = frozenset({("",)})


def extract_required_literals(pattern: str) -> list[str]:
    """Return alphanumeric literals such that every match contains at least one, or ``[""]`` if none are known.

    ASCII letters are lowercased. ``pattern`` must be a valid Java regular expression.
    """
    return sorted({literals[0] for literals in required_together(pattern)})


def required_together(pattern: str) -> list[tuple[str, ...]]:
    """Return tuples of each required literal followed by the other literals that its branch requires.

    Every match contains all the literals of at least one tuple.
    """
    tokens = deque(_tokens(pattern))
    return sorted(
        _UNCONSTRAINED
        if any(map(_UNSAFE_FLAGS.match, tokens))
        else _parse_alternation(tokens)
    )


def with_plain_boundaries(pattern: str) -> str:
    """Rewrite word boundaries so that only letters, digits and underscores count as word characters."""
    return "".join(_BOUNDARIES.get(token, token) for token in _tokens(pattern))


def _tokens(pattern: str) -> list[str]:
    """Tokenize a pattern into escapes, group openers, quantifiers, whole character classes and single characters."""
    tokens, depth = [], 0
    for token in _TOKEN.findall(_QUOTED_LITERAL.sub(_escape_quoted_literal, pattern)):
        tokens.append(tokens.pop() + token if depth else token)
        depth += token.startswith("[") - (token == "]" and depth > 0)
    return tokens


def _escape_quoted_literal(found: re.Match) -> str:
    if found[1] is None:
        return found[0]
    return "".join(
        char if char.isalpha() else f"\\x{{{ord(char):x}}}" for char in found[1]
    )


def _parse_alternation(tokens: deque[str]) -> frozenset[tuple[str, ...]]:
    """Consume tokens to the end of the current group and collect the required literals of each branch."""
    alternatives = set()
    requirements = []
    literal = ""
    while True:
        token = tokens.popleft() if tokens else ")"
        is_group = token.startswith("(") and not token.endswith(")")
        group_requirement = _parse_alternation(tokens) if is_group else _UNCONSTRAINED
        quantifiers = [] if token in ("|", ")") else _parse_quantifiers(tokens)
        is_required = not any(
            re.match(r"[?*]|\{0+[,}]", quantifier) for quantifier in quantifiers
        )
        if token.isalnum() and is_required:
            literal += token.lower() if token.isascii() else token
        if quantifiers or not token.isalnum():
            requirements.append(frozenset({(literal,)}))
            literal = ""
        if is_required and not token.endswith("!"):
            requirements.append(group_requirement)
        if token in ("|", ")"):
            alternatives |= _combine_requirements(requirements)
            requirements = []
        if token == ")":
            return (
                _UNCONSTRAINED
                if _UNCONSTRAINED <= alternatives
                else frozenset(alternatives)
            )


def _combine_requirements(
    requirements: list[frozenset[tuple[str, ...]]],
) -> set[tuple[str, ...]]:
    """Extend each option of a branch's most selective requirement with the literals of its single-option ones."""
    most_selective = max(
        requirements,
        key=lambda options: (min(len(option[0]) for option in options), -len(options)),
    )
    mandatory_literals = [
        literal
        for options in requirements
        if len(options) == 1
        for literal in min(options)
        if literal
    ]
    return {
        tuple(dict.fromkeys([*option, *mandatory_literals]))
        for option in most_selective
    }


def _parse_quantifiers(tokens: deque[str]) -> list[str]:
    quantifiers = []
    while tokens and tokens[0][0] in "?*+{":
        quantifiers.append(tokens.popleft())
    return quantifiers
