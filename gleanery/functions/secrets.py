"""Detect and mask API keys echoed in server responses, regardless of how each character is escaped."""

from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    decode,
    encode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from gleanery.functions.batched import map_rows

MASK = "***"
# Shorter keys could occur inside ordinary words, so they only match at token boundaries.
MIN_UNAMBIGUOUS_KEY_LENGTH = 12

# Non-numeric escape sequences used by JSON, XML and form encoding.
_NAMED_ESCAPES = {
    "/": [r"\\+/"],
    "\\": [r"\\+"],
    '"': [r'\\+"', "&quot;"],
    "'": ["&apos;"],
    "&": ["&amp;"],
    "<": ["&lt;"],
    ">": ["&gt;"],
    " ": [r"\+"],
}
_TOKEN_START = r"(?:(?<![0-9A-Za-z])|(?<=%\p{XDigit}{2}|\\u\p{XDigit}{4}|\\[bfnrt]))"
_TOKEN_END = "(?![0-9A-Za-z])"
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def _character_pattern(character: str) -> str:
    """Build a regex matching a character literally, as a JSON, URL or XML escape, or as UTF-8 or UTF-16 bytes."""
    code = ord(character)
    utf8 = character.encode()
    code_units = character.encode("utf-16-be").hex(" ", 2).split()
    json_re = "".join(rf"\\+u{unit}" for unit in code_units)
    url_re = "".join(f"%(?:25)*{byte:02x}" for byte in utf8)
    escapes = [
        f"(?i:{json_re}|{url_re}|&#x0*{code:x};)",
        f"&#0*{code};",
        *_NAMED_ESCAPES.get(character, ()),
    ]
    literals = dict.fromkeys(
        [rf"\x{{{code:x}}}", "".join(rf"\x{{{byte:x}}}" for byte in utf8)]
    )
    return f"(?:{'|'.join([*escapes, *literals])})"


def _keys_pattern(sent: list[str]) -> str | None:
    keys = {
        variant for key in sent for variant in (key, unquote(key), unquote_plus(key))
    }
    patterns = []
    for key in sorted(keys, key=lambda key: (-len(key), key)):
        pattern = r"\x00?".join(map(_character_pattern, key))
        patterns.append(
            pattern
            if len(key) >= MIN_UNAMBIGUOUS_KEY_LENGTH
            else _TOKEN_START + pattern + _TOKEN_END
        )
    # A lookahead on the first character makes the search several times faster.
    first_chars = "".join(
        rf"\x{{{code:x}}}"
        for key in sorted(keys)
        for code in (ord(key[0]), key.encode()[0])
    )
    return rf"(?=[{first_chars}%&+\\])(?:{'|'.join(patterns)})" if keys else None


def api_key_pattern(*urls: Column | str, parameter: str) -> Column:
    """Build a regex matching the raw and decoded values of a URL query parameter. Return null if there are none."""
    sent = regexp_extract_all(
        concat_ws("#", *urls), lit(rf"[?&]\Q{parameter}\E=([^&#]+)"), 1
    )
    return map_rows(_keys_pattern, "string", sent)


def mask_text(text: Column, pattern: Column) -> Column:
    """Replace each match of an :func:`api_key_pattern` with ``MASK``."""
    return coalesce(regexp_replace(text, pattern, lit(MASK)), text)


def mask_bytes(content: Column, pattern: Column) -> Column:
    """Mask API keys in binary content of any character set, leaving all other bytes unchanged."""
    return encode(
        mask_text(decode(content, _BYTE_PRESERVING_CHARSET), pattern),
        _BYTE_PRESERVING_CHARSET,
    )
