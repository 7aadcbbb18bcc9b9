"""Cleaning and parsing of language-model replies, entirely in the JVM.

A reply is asked to be one JSON object with ``topic``, ``sentiment`` and
``summary``.  Models wrap it in Markdown fences, add white space or prose, cut
it off or answer with something else.  The expressions here turn a raw reply
into a status plus the three fields without any Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import WS, strip_ws

# The fields an extraction carries, in silver column order.
EXTRACTION_FIELDS = ("topic", "sentiment", "summary")

# Reply outcomes.
PARSED, EMPTY, ERROR, MISSING = "parsed", "empty", "error", "missing"

_CORRUPT = "_corrupt_reply"
_PARSE_SCHEMA = ", ".join(f"{f} string" for f in EXTRACTION_FIELDS) + f", {_CORRUPT} string"

# Strict JSON: no single quotes, NaN/Infinity, comments, leading zeros or
# unquoted names; malformed input lands in the corrupt-record field.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_reply(c) -> Column:
    """Strip white space, one opening fence (with an optional ``json`` tag in
    any case) and one closing fence, then strip again.  Inner backticks stay."""
    s = strip_ws(c)
    s = F.regexp_replace(s, r"\A```(?i:json)?", "")
    s = F.regexp_replace(s, r"```\z", "")
    return F.regexp_replace(s, rf"\A{WS}+|{WS}+\z", "")


def _single_value(c: Column) -> Column:
    """True when ``c`` holds exactly one JSON value and nothing after it.

    The JSON reader stops after the first value and ignores what follows, so the
    text is wrapped as the first element of two arrays with different tails.
    Only a lone value gives lengths 2 and 3; trailing prose makes the array
    invalid, and a tail that closes the array early gives the same length to
    both.
    """
    n2 = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]")))
    n3 = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0,0]")))
    return F.coalesce((n2 == 2) & (n3 == 3), F.lit(False))


# A number outside strings, after all that comes before it since the last one.  An ill-formed
# number matches nothing, and nothing after it does, so the reader still sees it and fails.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER = rf'(?s)\G((?:[^"0-9-]|{_STRING})*+)({_NUMBER})(?=\s*+(?:[,\]}}]|\z))'
_MARK = "\x01#"


def _marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings behind a mark: the reader would respell numbers, but keeps strings."""
    return F.regexp_replace(text, _NEXT_NUMBER, rf'$1"\\u0001#$2"')


def _plain_numbers(value: Column) -> Column:
    """A field as in the reply: marked numbers, alone or within JSON text, as they were."""
    value = F.regexp_replace(value, rf"\A{_MARK}({_NUMBER})\z", "$1")
    return F.regexp_replace(value, rf'"\\u0001#({_NUMBER})"', "$1")


def parse_reply(c, cleaned: bool = False) -> Column:
    """Parse a reply into ``struct(status, topic, sentiment, summary)``.

    status is 'empty' for a NULL or empty cleaned reply, 'parsed' when it is
    one strict JSON object followed by nothing, else 'error'.  Keys are
    case-sensitive, the last duplicate wins, numbers and booleans keep their
    JSON text and arrays or objects become compact JSON; fields are NULL unless
    parsed.
    """
    text = _col(c) if cleaned else clean_reply(c)
    rec = F.from_json(_marked_numbers(text), _PARSE_SCHEMA, _JSON_OPTIONS)
    empty = text.isNull() | (F.length(text) == 0)
    ok = rec.isNotNull() & rec[_CORRUPT].isNull() & _single_value(text)
    status = F.when(empty, F.lit(EMPTY)).when(ok, F.lit(PARSED)).otherwise(F.lit(ERROR))
    fields = [F.when(status == PARSED, _plain_numbers(rec[f])).alias(f) for f in EXTRACTION_FIELDS]
    return F.struct(status.alias("status"), *fields)


def reply_outcome(raw, parsed_status: Column) -> Column:
    """'missing' for a NULL raw reply, otherwise the parse status."""
    return F.when(_col(raw).isNull(), F.lit(MISSING)).otherwise(parsed_status)
