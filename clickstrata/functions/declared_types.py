"""Column types as users declare them for a log table, Hive style.

Accepted, case ignored and blanks around tokens allowed: string, varchar(n),
char(n), tinyint, smallint, int, integer, bigint, long, float, double,
boolean, date, timestamp, timestamp_ntz, binary, decimal, decimal(p),
decimal(p,s), and array<T>, map<K,V> and struct<name:T,...> built from these.

``parse_type`` returns a small tree ``(kind, params, children)`` or None when
the text is not a valid type.  This module is shipped to Python workers by
value, since schema checks run it inside a vectorized UDF.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle

# Type names that take no parameters.
PLAIN_TYPES = (
    "string", "tinyint", "smallint", "int", "integer", "bigint", "long",
    "float", "double", "boolean", "date", "timestamp", "timestamp_ntz",
    "binary", "decimal",
)

# Blanks (characters U+0000 to U+0020) may surround any token.
_TOKEN = re.compile(r"[\x00-\x20]*(?:([A-Za-z_][A-Za-z0-9_]*)|([0-9]+)|(`(?:[^`]|``)+`)|([<>(),:]))")


def _tokens(text: str):
    pos, out = 0, []
    text = text.strip("".join(chr(c) for c in range(0x21)))
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            return None
        word, number, quoted, punct = m.groups()
        if word is not None:
            out.append(("word", word.lower()))
        elif number is not None:
            out.append(("number", number))
        elif quoted is not None:
            out.append(("word", quoted[1:-1].replace("``", "`")))
        else:
            out.append(("punct", punct))
        pos = m.end()
    return out


class _Parser:
    def __init__(self, tokens):
        self.tokens = tokens
        self.i = 0

    def peek(self):
        return self.tokens[self.i] if self.i < len(self.tokens) else (None, None)

    def take(self, kind=None, value=None):
        tok = self.peek()
        if tok[0] is None or (kind and tok[0] != kind) or (value and tok[1] != value):
            raise ValueError
        self.i += 1
        return tok[1]

    def number(self) -> int:
        return int(self.take("number"))

    def type(self):
        name = self.take("word")
        if name in ("varchar", "char"):
            self.take("punct", "(")
            n = self.number()
            self.take("punct", ")")
            if n < 1:
                raise ValueError
            return (name, (n,), ())
        if name == "decimal" and self.peek() == ("punct", "("):
            self.take("punct", "(")
            p = self.number()
            s = 0
            if self.peek() == ("punct", ","):
                self.take("punct", ",")
                s = self.number()
            self.take("punct", ")")
            return ("decimal", (p, s), ())
        if name in PLAIN_TYPES:
            return (name, (), ())
        if name == "array":
            self.take("punct", "<")
            inner = self.type()
            self.take("punct", ">")
            return ("array", (), (inner,))
        if name == "map":
            self.take("punct", "<")
            key = self.type()
            self.take("punct", ",")
            value = self.type()
            self.take("punct", ">")
            return ("map", (), (key, value))
        if name == "struct":
            self.take("punct", "<")
            fields = []
            while True:
                field = self.take("word")
                self.take("punct", ":")
                fields.append((field, self.type()))
                if self.peek() == ("punct", ","):
                    self.take("punct", ",")
                    continue
                break
            self.take("punct", ">")
            return ("struct", tuple(f for f, _ in fields), tuple(t for _, t in fields))
        raise ValueError


def parse_type(text):
    """The parse tree of a declared type, or None if it is not valid."""
    if text is None:
        return None
    tokens = _tokens(str(text))
    if not tokens:
        return None
    parser = _Parser(tokens)
    try:
        tree = parser.type()
    except ValueError:
        return None
    return tree if parser.i == len(tokens) else None


def is_valid_type(text) -> bool:
    return parse_type(text) is not None


def is_storable(tree) -> bool:
    """Whether Spark can hold values of a parsed type: decimals of at most 38 digits, and no maps inside map keys."""
    kind, params, children = tree
    if kind == "decimal" and params and not (1 <= params[0] <= 38 and params[1] <= params[0]):
        return False
    if kind == "map" and _holds_map(children[0]):
        return False
    return all(is_storable(child) for child in children)


def _holds_map(tree) -> bool:
    return tree[0] == "map" or any(_holds_map(child) for child in tree[2])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
