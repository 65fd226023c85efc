"""Chat template grammar, with column expressions to render and parse conversations.

::

    conversation = turn*
    turn         = opening content closing      for a role with dedicated markers
                 | prefix content separator content suffix      for any other role (role, then text)
    content      = any text without a control string

A control string is escaped by a backslash after its opening bracket, as in ``[\\INST]``, so that a
tokenizer can't mistake it for the special token. Text that already looks escaped gets an extra
backslash, and parsing removes one. All other backslashes are left unchanged.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

# Brackets may appear only at the ends, so control strings, escaped or not, can never overlap.
_CONTROL_STRING = re.compile(r"<[^][<>\\]+>|\[[^][<>\\]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit the turns of a conversation.

    ``roles`` maps a role to its opening and closing markers. ``any_role`` holds the prefix,
    separator and suffix used for all other roles.
    """

    any_role: tuple[str, str, str]
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        openings = [self.any_role[0], *(opening for opening, _ in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError(
                f"Expected a different opening for each role, not {openings}"
            )
        if not all(map(_CONTROL_STRING.fullmatch, self.control_strings)):
            raise ValueError(
                f"Expected markers like <name> or [name], not {self.control_strings}"
            )

    @property
    def control_strings(self) -> list[str]:
        """All distinct markers, sorted."""
        return sorted(set(self.any_role).union(*self.roles.values()))

    def _bracket(self, backslash_pattern: str) -> str:
        """Build a regex for a control string's opening bracket, before ``backslash_pattern``."""
        alternatives = [
            f"(?<={re.escape(marker[0])}){backslash_pattern}{re.escape(marker[1:])}"
            for marker in self.control_strings
        ]
        return rf"[<\[](?={'|'.join(alternatives)})"

    def escape_lookalikes(self, text: Column) -> Column:
        """Escape text that the parser would mistake for an escaped control string."""
        return regexp_replace(text, self._bracket(r"\\++"), r"$0\\")

    def escape_controls(self, text: Column) -> Column:
        """Escape each control string by inserting a backslash after its opening bracket."""
        return regexp_replace(text, self._bracket(""), r"$0\\")

    def unescape(self, content: Column) -> Column:
        """Reverse :meth:`escape_lookalikes` and :meth:`escape_controls`."""
        bracket_pattern = self._bracket(r"\\++")
        return regexp_replace(content, rf"({bracket_pattern})\\", "$1")

    def opening(self, role: Column) -> Column:
        """Return the text that precedes a turn's content for the given role."""
        prefix, separator, _ = map(lit, self.any_role)
        role_openings = [
            when(role == name, opening) for name, (opening, _) in self.roles.items()
        ]
        return coalesce(*role_openings, concat(prefix, role, separator))

    def render(self, role: Column, content: Column) -> Column:
        """Render a turn without escaping its role or content."""
        role_closings = [
            when(role == name, closing) for name, (_, closing) in self.roles.items()
        ]
        return concat(
            self.opening(role), content, coalesce(*role_closings, lit(self.any_role[2]))
        )

    def parse(self, formatted: Column) -> Column:
        """Parse turns into ``role`` and unescaped ``text``, stopping at the first syntax error.

        The next control string always determines the match and the regex never backtracks, so
        parsing takes linear time and constant stack depth regardless of turn length.
        """
        control_pattern = "|".join(map(re.escape, self.control_strings))
        content_pattern = rf"((?:[^<\[]++|(?!{control_pattern})[<\[])*+)"
        marker_groups = (self.any_role, *self.roles.values())
        turn_patterns = [
            content_pattern.join(map(re.escape, markers)) for markers in marker_groups
        ]

        def build_turn(role: Column, escaped_text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(escaped_text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            role, escaped_text = (
                regexp_extract(turn, turn_patterns[0], group) for group in (1, 2)
            )
            result = build_turn(self.unescape(role), escaped_text)
            for name, (opening, closing) in self.roles.items():
                content = substring(
                    turn, len(opening) + 1, length(turn) - len(opening + closing)
                )
                role_case = when(
                    turn.startswith(opening), build_turn(lit(name), content)
                )
                result = role_case.otherwise(result)
            return result

        turns = regexp_extract_all(
            formatted, lit(rf"\G(?:{'|'.join(turn_patterns)})"), 0
        )
        return transform(turns, parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate(
    any_role=("[ROLE]", "[TURN]", "[/TURN]"),
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
)
