"""Chat templates that delimit turns with control strings and can be parsed back losslessly."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: ``begin``, followed by each turn wrapped in the two ``markers`` for its role.

    Roles without markers use the three ``other`` delimiters: before the role, between role and text, and after the
    text. Within texts and roles, the first character of every control string is escaped as a numeric reference such
    as ``&#91;``, as is the ``&`` of ``&#``. This prevents text from injecting a turn and keeps escaping reversible.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len({self.other[0], *self._roles}) <= len(self.markers):
            raise ValueError("every role needs an opening marker of its own")
        for control, other_control in product(self.controls, repeat=2):
            if not control or control.isdigit() or set(control) & set("&#;"):
                raise ValueError(f"{control!r} can't be told from an escape")
            overlaps = any(
                other_control.startswith(control[offset:])
                for offset in range(1, len(control))
            )
            if overlaps or (control != other_control and control in other_control):
                raise ValueError(
                    f"the control strings {control!r} and {other_control!r} can overlap"
                )

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._unsafe.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)

    def render_turn(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        if role in self.markers:
            return self.markers[role][0], self.escape(text), self.markers[role][1]
        return (
            self.other[0] + self.escape(role) + self.other[1],
            self.escape(text),
            self.other[2],
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation."""
        _, *segments = self._control.split(formatted)
        role = ""
        for control, content in zip(segments[::2], segments[1::2], strict=True):
            if control == self.other[0]:
                role = self.unescape(content)
            elif control == self.other[1] or control in self._roles:
                yield self._roles.get(control, role), self.unescape(content)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    @cached_property
    def _unsafe(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, [*self.controls, "&#"])))
