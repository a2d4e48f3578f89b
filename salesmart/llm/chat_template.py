"""A reversible chat template. Escaping is lossless and prevents message text from injecting a turn."""

import re
from collections.abc import Iterator, Mapping, Sequence

# The opening and closing delimiters for each role.
DEFAULT_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role is rendered as [ROLE]role[TURN]text[/TURN].
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_TURN = "[/TURN]"

_CONTROL_TOKEN_PATTERN = re.compile(r"[\[<][^\[\]<>\\]+[\]>]")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Renders each turn on its own line, between the delimiters of its role.

    Text is escaped by doubling backslashes and inserting one after the first character of each control token. Control
    tokens are the delimiters and the ``reserved`` strings, such as special tokens. They must look like ``[...]`` or
    ``<...>``, so that none can form across the boundary between text and a delimiter.
    """

    def __init__(
        self,
        delimiters: Mapping[str, tuple[str, str]] = DEFAULT_ROLE_DELIMITERS,
        reserved: Sequence[str] = ("<s>",),
    ):
        self._marks = dict(delimiters)
        self._reserved = tuple(reserved)
        self._role_of = {opening: role for role, (opening, _) in delimiters.items()}
        control_tokens = {
            _ROLE,
            _TURN,
            _END_TURN,
            *reserved,
            *(token for pair in delimiters.values() for token in pair),
        }
        if len({_ROLE, *self._role_of}) <= len(delimiters) or not all(
            map(_CONTROL_TOKEN_PATTERN.fullmatch, control_tokens)
        ):
            raise ValueError(
                "control strings must look like [...] or <...>, and each role needs its own opening mark"
            )
        self._control = re.compile(
            f"({'|'.join(map(re.escape, sorted(control_tokens)))})"
        )

    def reserving(self, tokens: Sequence[str]) -> "ChatTemplate":
        return ChatTemplate(self._marks, (*self._reserved, *tokens))

    def escape(self, text: str) -> str:
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
        )

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as its opening delimiter, escaped text and closing delimiter."""
        opening, closing = self._marks.get(role) or (
            f"{_ROLE}{self.escape(role)}{_TURN}",
            _END_TURN,
        )
        return opening, self.escape(text), f"{closing}\n"

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse ``formatted`` and yield the role and unescaped text of each turn."""
        parts = self._control.split(formatted)
        segments = zip(parts[1::2], parts[2::2], strict=True)
        for opening, text in segments:
            if opening == _ROLE:
                yield self.unescape(text), self.unescape(next(segments)[1])
            else:
                yield self._role_of[opening], self.unescape(text)
            next(segments)
