"""Translate user-supplied POSIX extended regular expressions to the Java regex syntax that Spark uses.

Java silently interprets ``[[:digit:]]`` as "a colon or one of d, i, g, t", and an invalid pattern would fail the whole
job, so each pattern is validated and translated before it is passed to ``rlike``.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmvalue.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_REGEX_FLAGS = "(?isU)"
# The largest repetition count that Java accepts.
_MAX_REPEAT = 2**31 - 1
_POSIX_CLASSES = {
    "alnum": r"\p{Alnum}",
    "alpha": r"\p{Alpha}",
    "blank": r"\p{Blank}",
    "cntrl": r"\p{Cntrl}",
    "digit": "0-9",
    "graph": r"\p{Graph}",
    "lower": r"\p{Lower}",
    "print": r"\p{Print}",
    "punct": r"\p{P}\p{S}",
    "space": r"\s",
    "upper": r"\p{Upper}",
    "xdigit": "0-9a-f",
}
_SYMBOL_TRANSLATIONS = {
    ".": ".",
    "^": "^",
    "$": r"\z",
    r"\<": r"\b(?=\w)",
    r"\>": r"\b(?<=\w)",
    **{"\\" + letter: "\\" + letter for letter in "bBdDsSwW"},
}
_CLASS_PATTERN = r"\[:\w*:\]"
# A collating symbol [.x.] or an equivalence class [=x=]. Without a locale, both match just that character.
_COLLATING_ELEMENT_PATTERN = r"\[\..+?\.\]|\[=.+?=\]"
_BRACKET_PATTERN = rf"\[(?P<negated>\^?+)(?P<members>\]?+(?:{_CLASS_PATTERN}|{_COLLATING_ELEMENT_PATTERN}|[^\]])*+)\]"
_QUANTIFIER_PATTERN = r"(?P<repeat>[*+?]|\{[0-9]+(?:,[0-9]*)?\})\??"
_TOKEN_RE = re.compile(
    rf"{_BRACKET_PATTERN}|{_QUANTIFIER_PATTERN}|\\(?P<group>[1-9])|\\.|.", re.DOTALL
)
_BRACKET_MEMBER_RE = re.compile(
    rf"{_CLASS_PATTERN}|(?P<low>{_COLLATING_ELEMENT_PATTERN}|\[[.=:]|.)(?:-(?P<high>{_COLLATING_ELEMENT_PATTERN}|.))?",
    re.DOTALL,
)


def _escape_literal(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):x}}}"


def _parse_collating_element(element: str) -> str:
    character = element if len(element) == 1 else element[2:-2]
    if len(character) != 1:
        raise ValueError(f"{element} does not name a single character")
    return character


def _translate_bracket_member(member: re.Match) -> str:
    if member["low"] is None:
        if member[0][2:-2] not in _POSIX_CLASSES:
            raise ValueError(f"unknown character class {member[0]}")
        return _POSIX_CLASSES[member[0][2:-2]]
    endpoints = [
        _parse_collating_element(endpoint)
        for endpoint in member.group("low", "high")
        if endpoint
    ]
    if endpoints != sorted(endpoints):
        raise ValueError(f"the range {member[0]} runs backwards")
    return "-".join(map(_escape_literal, endpoints))


def _apply_quantifier(
    atoms: list[str], quantifier: str, has_backreference: bool
) -> str:
    bounds = [int(bound) for bound in re.findall(r"\d+", quantifier)]
    if not atoms or atoms[-1] == "|":
        raise ValueError(f"{quantifier} has nothing to repeat")
    if bounds != sorted(bounds) or any(bound > _MAX_REPEAT for bound in bounds):
        raise ValueError(f"{quantifier} is not a valid count")
    # Java's optimized loop does not reset inner groups when backtracking. A never-matching alternative disables it.
    return f"(?:{atoms[-1]}{'|(?!)' if has_backreference and '(' in atoms[-1] else ''}){quantifier}"


def _translate_backreference(group_number: int, is_closed: list[bool]) -> str:
    if group_number > len(is_closed) or not is_closed[group_number - 1]:
        raise ValueError(rf"\{group_number} refers to no finished group")
    # Try a case-sensitive match first: Java 17 mishandles characters above U+FFFF when matching case-insensitively.
    return rf"(?>(?-i:\{group_number})|\{group_number})"


def to_java_pattern(posix_pattern: str) -> str:
    r"""Translate a POSIX pattern to an equivalent case-insensitive Java pattern. Raises ValueError if it is invalid.

    Backreferences ``\1`` to ``\9`` must refer to a group that is already closed.
    """
    group_stack: list[list[str]] = [[]]
    is_closed: list[bool] = []
    has_backreference = any(
        token["group"] for token in _TOKEN_RE.finditer(posix_pattern)
    )
    for token in _TOKEN_RE.finditer(posix_pattern):
        text = token[0]
        if token["members"]:
            group_stack[-1].append(
                f"[{token['negated']}{''.join(map(_translate_bracket_member, _BRACKET_MEMBER_RE.finditer(token['members'])))}]"
            )
        elif token["repeat"]:
            group_stack[-1][-1] = _apply_quantifier(
                group_stack[-1], token["repeat"], has_backreference
            )
        elif token["group"]:
            group_stack[-1].append(
                _translate_backreference(int(token["group"]), is_closed)
            )
        elif text == "(":
            group_stack.append([])
            is_closed.append(False)
        elif text == ")" and len(group_stack) > 1:
            group_stack[-2].append(f"({''.join(group_stack.pop())})")
            is_closed[
                max(index for index, closed in enumerate(is_closed) if not closed)
            ] = True
        elif text in ("[", "\\"):
            raise ValueError(f"{posix_pattern!r} has an unfinished {text}")
        else:
            group_stack[-1].append(
                "|"
                if text == "|"
                else _SYMBOL_TRANSLATIONS.get(text) or _escape_literal(text[-1])
            )
    if len(group_stack) > 1:
        raise ValueError(f"{posix_pattern!r} has an unclosed parenthesis")
    return _REGEX_FLAGS + "".join(group_stack[0])


def _try_to_java_pattern(posix_pattern: str) -> str | None:
    try:
        return to_java_pattern(posix_pattern)
    except ValueError:
        return None


def _translate_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_try_to_java_pattern(text or "") for text in texts.to_pylist()], pa.string()
    )


def java_pattern(posix_pattern: Column | str) -> Column:
    """Apply :func:`to_java_pattern` to a column of POSIX patterns, returning null for invalid ones."""
    return F.arrow_udf(_translate_batch, "string")(posix_pattern)
