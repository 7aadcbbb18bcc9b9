"""Text cleanup as Spark Column expressions.

Python's ``str.isspace``/``str.splitlines`` and Java's regex classes disagree on
what white space and a line break are, and Spark's ``trim`` only removes
spaces.  The character classes below spell out Python's sets so that cleanup
done in the JVM matches what a Python reader of the text would see.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it (Java regex syntax).
WS_CHARS = (r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

# Line boundaries of Python's str.splitlines(): CRLF, then any single separator.
LINE_BREAK = r"\r\n|[\n\x{0B}\x{0C}\r\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]"

# Line ends of a plain-text file reader: CRLF, CR or LF.
FILE_LINE_BREAK = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), rf"\A{WS}+|{WS}+\z", "")


def drop_blank_lines(c) -> Column:
    """Drop empty and white-space-only lines and join the rest with ``\\n``.

    Indentation and repeated lines stay.  NULL stays NULL, '' stays ''.
    """
    lines = F.split(_col(c), LINE_BREAK, -1)
    return F.array_join(F.filter(lines, lambda x: x.rlike(NON_WS)), "\n")


def non_blank_line_count(c) -> Column:
    """Number of lines that :func:`drop_blank_lines` keeps (NULL for NULL)."""
    col = _col(c)
    kept = F.size(F.filter(F.split(col, LINE_BREAK, -1), lambda x: x.rlike(NON_WS)))
    return F.when(col.isNotNull(), kept.cast("bigint"))


def concat_lines(c, sep: str = "") -> Column:
    """Join a text's lines (split at CRLF, CR or LF) with ``sep``.

    With the default empty separator, words at line ends fuse, which is how the
    extraction step reads a document.
    """
    if sep == "":
        return F.regexp_replace(_col(c), r"[\r\n]", "")
    return F.regexp_replace(_col(c), FILE_LINE_BREAK, sep)


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters (no-break space is white space)."""
    return F.regexp_count(_col(c), F.lit(f"{NON_WS}+")).cast("bigint")


def words(c) -> Column:
    """The text's words as an array (white-space runs separate them)."""
    col = _col(c)
    return F.filter(F.split(col, f"{WS}+", -1), lambda w: F.length(w) > 0)


def char_count(c) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")


def url_host(c) -> Column:
    """Lower-cased text between '://' and the next '/', NULL without '://'."""
    col = _col(c)
    return F.when(F.instr(col, "://") > 0,
                  F.lower(F.regexp_extract(col, r"://([^/]*)", 1)))


def normalize_label(c) -> Column:
    """A free-text model label stripped of surrounding white space and lower-cased."""
    return F.lower(strip_ws(c))


# Mis-decoded UTF-8: a lead byte read as Latin-1 'Â' or 'Ã' followed by a
# continuation byte read as U+0080..U+00BF.
MOJIBAKE_PAIR = r"[\x{C2}\x{C3}][\x{80}-\x{BF}]"
_CONT = "".join(chr(c) for c in range(0x80, 0xC0))
_CONT_AFTER_C3 = "".join(chr(c + 0x40) for c in range(0x80, 0xC0))


def mojibake_count(c) -> Column:
    """Number of mis-decoded pairs; they cannot overlap, so a regex count is exact."""
    return F.regexp_count(_col(c), F.lit(MOJIBAKE_PAIR)).cast("bigint")


def repair_mojibake(c) -> Column:
    """Repair every mis-decoded pair in one left-to-right pass.

    The text is split just before each pair, so every piece but possibly the
    first starts with a pair; 'Â'+c becomes c and 'Ã'+c becomes c shifted by
    0x40.  Doing the two kinds in one pass keeps a repaired 'Ã'+'\\x82' (which
    yields 'Â') from being repaired a second time.
    """
    pieces = F.split(_col(c), f"(?={MOJIBAKE_PAIR})", -1)

    def fix(p: Column) -> Column:
        lead = F.substring(p, 1, 1)
        cont = F.substring(p, 2, 1)
        rest = F.substring(p, 3, (1 << 31) - 1)
        is_pair = p.rlike(rf"\A{MOJIBAKE_PAIR}")
        return (F.when(is_pair & (lead == "Â"), F.concat(cont, rest))
                .when(is_pair, F.concat(F.translate(cont, _CONT, _CONT_AFTER_C3), rest))
                .otherwise(p))

    return F.array_join(F.transform(pieces, fix), "")


def distinct_words(c) -> Column:
    """A text's distinct words in lower case: runs of letters and decimal digits in any script."""
    words = F.regexp_extract_all(_col(c), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_distinct(F.transform(words, F.lower))
