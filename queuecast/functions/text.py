"""Split text into lines, and chunk or pack it to fit a queue's message size limit.

Limits are in bytes, but regular expressions count characters. Decoding the UTF-8 bytes as Latin-1 maps
each byte to one character, so a greedy pattern can split the whole text in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CODE_POINT_BYTES = 4
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def text_lines(text: Column) -> Column:
    """Split file content into lines, matching the behavior of ``spark.read.text``.

    One leading byte order mark is stripped. Lines end at LF, CRLF or CR. An unterminated final line is
    included unless it is empty.
    """
    content = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.regexp_extract_all(content, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"), 1)


def chunk_text(text: Column, max_bytes: int) -> Column:
    """Greedily split text at code point boundaries into chunks of at most ``max_bytes``."""
    if max_bytes < _MAX_CODE_POINT_BYTES:
        raise ValueError(f"A chunk must have room for {_MAX_CODE_POINT_BYTES} bytes")
    code_point_boundary = r"(?![\x80-\xBF])"
    chunks = _extract_byte_matches(text, rf"(.{{1,{max_bytes}}}){code_point_boundary}")
    return F.when(F.octet_length(text) <= max_bytes, F.array(text)).otherwise(chunks)


def pack_lines(lines: Column, max_bytes: int) -> Column:
    """Pack consecutive lines, joined by LF, into the fewest message bodies of at most ``max_bytes``.

    Lines longer than ``max_bytes`` are dropped.
    """
    valid_lines = F.filter(lines, lambda line: F.octet_length(line) <= max_bytes)
    terminated_text = F.array_join(F.array_append(valid_lines, ""), "\n")
    return _extract_byte_matches(terminated_text, rf"(.{{0,{max_bytes}}})\n")


def _extract_byte_matches(text: Column, pattern: str) -> Column:
    """Extract the first capture group of each ``pattern`` match, where a dot matches one UTF-8 byte of ``text``."""
    latin1_text = F.decode(text.cast("binary"), _SINGLE_BYTE_CHARSET)
    matches = F.regexp_extract_all(latin1_text, F.lit(f"(?s){pattern}"), 1)
    return F.transform(
        matches, lambda match: F.encode(match, _SINGLE_BYTE_CHARSET).cast("string")
    )
