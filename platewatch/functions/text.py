"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``initcap`` handle only the ASCII space."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    trim,
    upper,
    when,
)

# Unicode whitespace and the four ASCII separators, as a string and as a regex character class.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Matches anything but a space or a cased letter. Excluding ASCII letters first avoids most Unicode property lookups.
_WORD_BREAK = (
    rf"[^ {ascii_letters}](?<![\p{{IsUppercase}}\p{{IsLowercase}}\p{{IsTitlecase}}])"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_prose(text: Column) -> Column:
    """Like ``strip``, but faster on long texts: skips decoding if both ends are printable ASCII after ``trim``."""
    trimmed = trim(text)
    has_ascii_ends = trimmed.between("!", "~") & substring(
        trimmed.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return when(has_ascii_ends, trimmed).otherwise(strip(text))


def normalize(text: Column | str) -> Column:
    """Strip, collapse consecutive whitespace to one space, and uppercase. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    # Fast path: most values are already single-spaced ASCII, and checking for that is cheaper than regexp_replace.
    is_clean_ascii = text.rlike(r"^[ -~]*\z") & ~text.contains("  ")
    return upper(
        trim(
            when(is_clean_ascii, text).otherwise(regexp_replace(text, f"{SPACE}+", " "))
        )
    )


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters and lowercase the rest of it, e.g. ``Food/Non-Food``.

    ``initcap`` capitalizes only after spaces, so a temporary ``'~ '`` marker is inserted after all other word breaks.
    Tildes in the input get a marker too, so the markers can be removed unambiguously.
    """
    return replace(initcap(regexp_replace(text, _WORD_BREAK, "$0~ ")), lit("~ "))


def default_if_empty(text: Column | str, default: Column | str) -> Column:
    """Replace null and empty strings with ``default``, which may be a column or a literal."""
    return coalesce(nullif(text, lit("")), lit(default))


def cut(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points."""
    return substring(text, 1, max_length)


def after(text: Column, separator: str) -> Column:
    """Return the substring after the first ``separator``, or an empty string if it is not found."""
    # Slice by byte offset to avoid counting the code points of a long text twice.
    start = (
        octet_length(substring_index(text, separator, 1)) + len(separator.encode()) + 1
    )
    return substr(text.cast("binary"), start).cast("string")


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of the column values. Null and the empty string hash differently."""
    return sha2(to_json(struct(*columns)), 256)


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
