"""Text rules of the booking forms, as JVM-side column expressions.

Browser and server code of the workshop measured and trimmed text the way
JavaScript does: ``trim`` strips every Unicode white-space and line-terminator
character, and ``length`` counts UTF-16 code units. The helpers below give the
same answers with built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by JavaScript's String.prototype.trim (ECMAScript
# WhiteSpace and LineTerminator): tab, LF, VT, FF, CR, space, NBSP, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR, NNBSP, MMSP,
# IDEOGRAPHIC SPACE and the byte-order mark.
WS = "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"

# Characters kept by the download-name rule; everything else becomes '_'.
SAFE_NAME_KEEP = "[^a-zA-Z0-9._ -]"
SAFE_NAME_MAX = 180
SAFE_NAME_DEFAULT = "print-file"
OCTET_STREAM = "application/octet-stream"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (NULL stays NULL)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def is_empty(c: Column | str) -> Column:
    """NULL or the empty string (white space alone is not empty)."""
    c = col_(c)
    return c.isNull() | (c == "")


def empty_to(c: Column | str, default: str) -> Column:
    """``default`` where the value is NULL or ''."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit(default))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as JavaScript counts it (an emoji counts 2)."""
    return (F.octet_length(F.encode(col_(c), "UTF-16LE")) / 2).cast("long")


def utf16_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` UTF-16 code units; a split surrogate pair decodes to U+FFFD."""
    c = col_(c)
    units = F.encode(c, "UTF-16LE")
    high = F.hex(F.substring(units, 2 * n, 1))  # the upper byte of the last unit that stays
    split = high.between("D8", "DB")
    cut = F.when(split, F.concat(F.decode(F.substring(units, 1, 2 * n - 2), "UTF-16LE"), F.lit("\uFFFD")))
    return F.when(utf16_length(c) <= n, c).otherwise(cut.otherwise(F.decode(F.substring(units, 1, 2 * n), "UTF-16LE")))


def base_name(c: Column | str) -> Column:
    """The part after the last '/'."""
    return F.regexp_extract(col_(c), "([^/]*)$", 1)


def extension(name: Column | str) -> Column:
    """Lower-cased extension of a file name, from the last '.' of its base name.

    Follows the usual path rule: a base name without a dot, whose only dot is
    its first character, or that is '..', has no extension (''). NULL names
    give ''.
    """
    base = base_name(F.coalesce(col_(name), F.lit("")))
    ext = F.regexp_extract(base, "(?s)^.+(\\.[^.]*)$", 1)
    return F.lower(F.when(base == "..", F.lit("")).otherwise(ext))


def safe_name(c: Column | str) -> Column:
    """Download name: base name, white-space runs collapsed, trimmed, unsafe units -> '_'.

    Characters outside the Basic Multilingual Plane are two UTF-16 units and
    so become '__'. The result is cut to 180 units; an empty result becomes
    'print-file'. NULL input gives 'print-file'.
    """
    base = base_name(F.coalesce(col_(c), F.lit(SAFE_NAME_DEFAULT)))
    collapsed = trim_ws(F.regexp_replace(base, f"{WS}+", " "))
    astral = F.regexp_replace(collapsed, "[\\x{10000}-\\x{10FFFF}]", "__")
    safe = F.substring(F.regexp_replace(astral, SAFE_NAME_KEEP, "_"), 1, SAFE_NAME_MAX)
    return F.when(safe == "", F.lit(SAFE_NAME_DEFAULT)).otherwise(safe)


def provider_or_local(c: Column | str) -> Column:
    """Storage provider, 'local' when NULL or ''."""
    return empty_to(c, "local")


def mime_or_default(c: Column | str) -> Column:
    return empty_to(c, OCTET_STREAM)


def like_pattern_from_search(search: str) -> str:
    """Turn a user search into a LIKE pattern that matches it as a substring.

    '%' and '_' keep their wildcard meaning and a backslash quotes the next
    character. A backslash before an ordinary character is dropped (Spark
    rejects such an escape), and a trailing backslash matches itself.
    """
    out = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            if i + 1 < len(search):
                nxt = search[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def trim_py(s: str | None) -> str:
    """Python twin of :func:`trim_ws` for parameters given on the driver."""
    if s is None:
        return ""
    ws = "\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
    return s.strip(ws)
