"""Decoding, hashing and line counting for source text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import let

LINE_END = r"\r\n|\r|\n"

# All line terminators recognised by Python's str.splitlines.
ANY_LINE_END = r"\r\n|[\n\r\x0B\x0C\x1C-\x1E\x85\x{2028}\x{2029}]"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode_replacing(content: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with one U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def decode_dropping(content: Column) -> Column:
    """Decode UTF-8 bytes, dropping invalid sequences and preserving any existing U+FFFD.

    Spark can only replace invalid bytes, so existing replacement characters are escaped while the
    inserted ones are removed.
    """
    text = content.cast("string")
    repaired = F.make_valid_utf8(
        replace_each(text, {"~": "~0", _REPLACEMENT_CHAR: "~1"})
    )
    unescaped = replace_each(
        repaired, {_REPLACEMENT_CHAR: "", "~1": _REPLACEMENT_CHAR, "~0": "~"}
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(unescaped)


def has_content(text: Column) -> Column:
    """Check whether the text has a non-whitespace character, as defined by ``str.strip``."""
    return text.rlike(r"[^\p{IsWhite_Space}\x1C-\x1F]")


def line_count(text: Column, line_end: str = LINE_END) -> Column:
    """Count lines, including an unterminated last line."""
    if line_end == LINE_END:
        # Literal searches are several times faster than trying a regex at every character.
        return let(replace_each(text, {"\r\n": "\n", "\r": "\n"}), _count_lf_lines)
    is_unterminated = (text != "") & ~F.right(text, F.lit(1)).rlike(line_end)
    return F.regexp_count(text, F.lit(line_end)) + is_unterminated.cast("bigint")


def _count_lf_lines(text: Column) -> Column:
    newline_count = F.octet_length(text) - F.octet_length(
        replace_each(text, {"\n": ""})
    )
    return newline_count + ((text != "") & ~text.endswith("\n")).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_key(text: Column) -> Column:
    """Return a 32-byte hash of the text for use as a grouping or join key.

    The tables publish MD5 as ``content_hash``, but MD5 collisions are easy to craft, so this key
    uses SHA-256.
    """
    return F.unhex(F.sha2(text, 256))


def parent_folders(path: Column) -> Column:
    """Return all ancestor folders of a ``/``-separated path. The root is the empty string."""

    def build_prefixes(segments: Column) -> Column:
        return F.transform(
            segments, lambda _, n: F.array_join(F.slice(segments, 1, n), "/")
        )

    return F.array_distinct(let(F.split(path, "/"), build_prefixes))
