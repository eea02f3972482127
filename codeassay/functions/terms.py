"""Tokenise source code into unigrams and bigrams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import let

# Stripped before tokenising, in this order: triple-quoted strings, quoted strings, comments.
# Escapes are ignored, and an apostrophe in a comment can cause code to be stripped too.
NOISE_PATTERNS = (
    '(?s)""".*?"""',
    "(?s)'''.*?'''",
    '"[^"]*"',
    "'[^']*'",
    r"#[^\n]*",
)

# A piece (subtoken) is a run of ASCII letters and digits, also split at camelCase boundaries.
_PIECE_CONTINUATION_PATTERN = "(?:[a-z0-9]++|(?<![a-z])[A-Z]++)"
_PIECE_PATTERN = f"[a-zA-Z0-9]{_PIECE_CONTINUATION_PATTERN}*+"

# A word is a piece that starts with a letter and has at least two characters.
_WORD_PATTERN = f"[a-zA-Z](?<![A-Z0-9].|[a-z][a-z]){_PIECE_CONTINUATION_PATTERN}++"


def _join_matches(code: Column, token_pattern: str) -> Column:
    text = code
    for pattern in NOISE_PATTERNS:
        text = F.regexp_replace(text, pattern, " ")
    return F.lower(
        F.array_join(F.regexp_extract_all(text, F.lit(token_pattern), 0), " ")
    )


def normalize_code(code: Column) -> Column:
    """Normalise code to space-separated lower-case tokens, splitting snake_case and camelCase."""
    return _join_matches(code, _PIECE_PATTERN)


def terms(code: Column) -> Column:
    """Return an array of the code's unigrams followed by its bigrams."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.array_size(words))
        return F.concat(
            words,
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word)),
        )

    return let(
        F.array_remove(F.split(_join_matches(code, _WORD_PATTERN), " "), ""),
        append_bigrams,
    )
