"""Split a multi-key service response into documents, preserving each document's original JSON tokens.

The client must determine within its task whether a response is complete, because that decides its next request. This
parser reaches the same verdict as triage, regardless of number size or nesting depth. The module is pickled by value
for the executors.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark import cloudpickle

from fieldgauge.functions.json_text import STRING_PATTERN

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_NON_WHITESPACE_RUN = re.compile(rf'(?:{STRING_PATTERN}|[^" \t\n\r]++)++')
# Whitespace between tokens is always next to a bracket, comma or colon. Ruling it out is cheaper than skipping strings.
_WHITESPACE_HINT = re.compile(r"[ \t\n\r](?:[\]},:]|(?<=[\[{,:].))", re.DOTALL)


class Document(NamedTuple):
    """An element of a JSON array: its key, if any, and its minified JSON text."""

    key: str | None
    text: str


def extract_documents(
    body: str | None, path: Sequence[str], key_field: str
) -> list[Document] | None:
    """Return the elements of the array at ``path``, or None if it is missing or ``body`` is not one complete JSON object."""
    reader = _JsonReader(body or "")
    try:
        documents = reader.documents(path, key_field)
    except ValueError:
        return None
    return None if reader.peek() else documents


class _JsonReader:
    """A cursor over JSON text. Each method consumes what it reads and raises ``ValueError`` on a syntax error."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=_raise_unexpected_token
        )

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at end of input."""
        self._at = _WHITESPACE.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def documents(self, path: Sequence[str], key_field: str) -> list[Document] | None:
        """Read the documents at ``path``. For duplicate field names, use the last value, ignoring any of the wrong type."""
        if self.peek() != _opening_bracket(path):
            self._skip()
            return None
        if not path:
            return [self._document(key_field) for _ in self._parts()]
        documents = None
        for name in self._parts():
            if name == path[0] and self.peek() in (_opening_bracket(path[1:]), "n"):
                documents = self.documents(path[1:], key_field)
            else:
                self._skip()
        return documents

    def _document(self, key_field: str) -> Document:
        self.peek()
        start, key = self._at, self._key(key_field)
        text = self._text[start : self._at]
        return Document(
            key,
            (
                "".join(_NON_WHITESPACE_RUN.findall(text))
                if _WHITESPACE_HINT.search(text)
                else text
            ),
        )

    def _key(self, key_field: str) -> str | None:
        """Return the last string value of ``key_field``.

        Falls back to a field-by-field scan only if the document is too deeply nested or decoding yields no string key.
        """
        start = self._at
        with suppress(RecursionError):
            decoded = self._decode()
            if isinstance(decoded, dict) and isinstance(decoded.get(key_field), str):
                return decoded[key_field]
        self._at, key = start, None
        for name in self._parts():
            if name == key_field and self.peek() == '"':
                key = self._decode()
            else:
                self._skip()
        return key

    def _skip(self) -> None:
        """Skip one value, using an explicit stack of open containers if it is too deeply nested for the decoder."""
        try:
            self._decode()
        except RecursionError:
            stack = [self._parts()]
            while stack:
                if next(stack[-1], None) is None:
                    stack.pop()
                else:
                    stack.append(self._parts())

    def _parts(self) -> Iterator[str]:
        """Yield the field name of each value in a container (empty for arrays). The caller must consume each value."""
        closing_bracket = "}" if self._takes("{") else "]" if self._takes("[") else None
        if closing_bracket is None:
            self._decode()
        elif not self._takes(closing_bracket):
            while True:
                yield self._name() if closing_bracket == "}" else ""
                if self._takes(closing_bracket):
                    break
                self._expect(",")

    def _name(self) -> str:
        name = (
            self._decode()
            if self.peek() == '"'
            else _raise_unexpected_token(self.peek())
        )
        self._expect(":")
        return name

    def _decode(self) -> Any:
        self.peek()
        value, self._at = self._decoder.raw_decode(self._text, self._at)
        return value

    def _takes(self, token: str) -> bool:
        is_match = self.peek() == token
        self._at += is_match
        return is_match

    def _expect(self, token: str) -> None:
        if not self._takes(token):
            _raise_unexpected_token(self.peek())


def _opening_bracket(path: Sequence[str]) -> str:
    return "{" if path else "["


def _raise_unexpected_token(found: str) -> str:
    raise ValueError(f"{found!r} cannot stand here in JSON")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
