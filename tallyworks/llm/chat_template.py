"""A chat template whose output can be parsed back losslessly for any turn content."""

from __future__ import annotations

import re
from collections.abc import Sequence

# A (role, text) pair.
Turn = tuple[str, str]

START, ROLE, TEXT, END = CONTROL_STRINGS = ("<s>", "[INST]", "[/INST]", "</s>")

_TURN_PATTERN = re.compile(
    f"{re.escape(ROLE)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def render(turns: Sequence[Turn]) -> str:
    """Render `<s>`, then `[INST]role[/INST]text</s>` for each turn, with role and text escaped."""
    return START + "".join(
        f"{ROLE}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text into turns; the inverse of `render`."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Double every backslash, and insert one after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    """Remove the backslashes added by `escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
