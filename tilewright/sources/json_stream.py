"""Streaming parser for JSON documents larger than memory. Numbers keep their original notation."""

import json
import re
from typing import NoReturn, TextIO

from tilewright.session import register_pickle_by_value
from tilewright.sources.parsing import IncompleteSplitError

register_pickle_by_value(__name__)

_READ_CHARACTERS = 2**18
# A value or decode error this close to the end of the buffer may just be a truncated token.
_MAX_TOKEN_LENGTH = 16
_WHITE_SPACE = re.compile(r"[ \t\n\r]*")


class Literal(str):
    """Raw JSON text that is serialized verbatim. In parsed values, it represents a number."""


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _closing_bracket(container: list | dict) -> str:
    return "]" if isinstance(container, list) else "}"


class Cursor:
    """Cursor over a JSON stream. Raises ``ValueError`` on invalid input (``IncompleteSplitError`` if truncated)."""

    def __init__(self, stream: TextIO):
        self._text, self._buffer, self._at = stream, "", 0
        self._decoder = json.JSONDecoder(
            parse_int=Literal, parse_float=Literal, parse_constant=_reject_constant
        )

    def _read_more(self) -> bool:
        chunk = self._text.read(max(_READ_CHARACTERS, len(self._buffer) - self._at))
        self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at end of input."""
        while True:
            self._at = _WHITE_SPACE.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_more():
                return self._buffer[self._at : self._at + 1]

    def accept(self, character: str) -> bool:
        """Consume ``character`` if it comes next, and return whether it matched."""
        is_next = self.peek() == character
        self._at += is_next
        return is_next

    def expect(self, character: str) -> None:
        """Consume ``character``, or raise if it does not come next. Pass '' to expect end of input."""
        if not self.accept(character):
            raise (ValueError if self.peek() else IncompleteSplitError)(
                f"expected {character!r}"
            )

    def goes_on(self, closing_bracket: str) -> bool:
        """Consume the comma or ``closing_bracket`` after an element, and return whether more elements follow."""
        if self.accept(","):
            return True
        self.expect(closing_bracket)
        return False

    def key(self) -> str:
        """Read an object key and consume the colon after it."""
        if self.peek() != '"':
            self.expect('"')
        key = self.value()
        self.expect(":")
        return key

    def value(self) -> object:
        """Read the next complete JSON value."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._buffer, self._at)
            except RecursionError:
                return self.walk(keep=True)
            except json.JSONDecodeError as error:
                if error.pos + _MAX_TOKEN_LENGTH < len(
                    self._buffer
                ) and not error.msg.startswith("Unterminated string"):
                    raise
                if not self._read_more():
                    raise IncompleteSplitError(error.msg) from error
            else:
                length = end - self._at
                if end + _MAX_TOKEN_LENGTH < len(self._buffer) or not self._read_more():
                    self._at += length
                    return value

    def walk(self, keep: bool) -> object:
        """Iteratively parse a value of any depth. With ``keep=False`` it is discarded, so it can also be any size."""
        root: list = []
        stack: list[list | dict] = [root]
        while True:
            key = self.key() if isinstance(stack[-1], dict) else None
            value = [] if self.accept("[") else {} if self.accept("{") else self.value()
            if keep and key is None:
                stack[-1].append(value)
            elif keep:
                stack[-1][key] = value
            if isinstance(value, list | dict) and not self.accept(
                _closing_bracket(value)
            ):
                stack.append(value)
                continue
            while len(stack) > 1 and not self.goes_on(_closing_bracket(stack[-1])):
                stack.pop()
            if len(stack) == 1:
                return root[0] if keep else None


def to_canonical_json(value: object) -> str:
    """Serialize a parsed value of any depth as canonical JSON: sorted keys, no extra whitespace, minimal escaping."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, list | dict):
            is_list = isinstance(item, list)
            entries = (
                ([entry] for entry in item)
                if is_list
                else ([k, Literal(":"), item[k]] for k in sorted(item))
            )
            tokens = [token for entry in entries for token in (Literal(","), *entry)][
                1:
            ]
            stack += [
                Literal(_closing_bracket(item)),
                *reversed(tokens),
                Literal("[" if is_list else "{"),
            ]
        else:
            parts.append(
                item
                if isinstance(item, Literal)
                else json.dumps(item, ensure_ascii=False)
            )
    return "".join(parts)
