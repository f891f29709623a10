"""Parse HTTP response bodies in Python, as Spark expressions lack the required codecs."""

from __future__ import annotations

import codecs
import html
import re
import zlib

PAGE_SCHEMA = "title string, links array<string>, text string, problem string"

MAX_BODY_BYTES = 256 << 20

# Lookahead for the end of a tag name. A word boundary would match <style-guide> as <style>.
_NAME_END = r"(?=[\s/>])"
_PLAIN_VALUES = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["'])))*+"""
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')(?=\s|/?>)"""
# Contexts where "<" is literal text: a title, a textarea, or a quoted attribute value.
_LITERAL = (
    rf"(?P<box>title|textarea){_NAME_END}(?:[^<]++|<(?!/?(?P=box){_NAME_END}))*+(?=</)"
    rf"|[a-z]{_PLAIN_VALUES}(?:{_QUOTED_VALUE}{_PLAIN_VALUES})++"
)
_HIDDEN_OR_LITERAL = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(script|style|template){_NAME_END}"
    rf"(?:[^<>]*/>|.*?(?:</\1{_NAME_END}[^<>]*>|\Z))|(?P<literal>{_LITERAL}))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE = re.compile(rf"<title{_NAME_END}[^<>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))""",
    re.IGNORECASE,
)
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+>"""
# Elements that start a new line in the extracted text.
_BLOCK = re.compile(
    r"</?(?:article|aside|blockquote|br|dd|div|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    rf"|section|table|td|th|title|tr|ul){_NAME_END}{_ATTRIBUTES}",
    re.IGNORECASE,
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK = re.compile(rb"\s*+([0-9a-fA-F]++)[ \t]*+(?:;[^\n]*+|\r)?\n")
_TRAILERS = re.compile(rb"(?:(?:[\w-]++:[^\n]*+\n)++\r?\n)?\s*+")
_GZIP_MAGIC = b"\x1f\x8b"
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def read_page(
    body: bytes | None,
    content_type: str | None,
    encodings: str,
    max_bytes: int = MAX_BODY_BYTES,
) -> dict:
    """Extract the title, link targets and plain text from a body, or return a ``problem``.

    ``encodings`` lists the transfer and content encodings. A missing content type defaults to
    HTML, and a missing or unusable charset to UTF-8. Invalid characters are replaced with U+FFFD.

    Partial text is never returned: a compressed or chunked body that is truncated is reported as
    a problem, as is one that decompresses to more than ``max_bytes``.
    """
    media_type = (content_type or "text/html").lower()
    if body is None:
        return {"problem": "not an HTTP response"}
    if "html" not in media_type and not media_type.startswith("text/plain"):
        return {"problem": "not text"}
    try:
        content = _decode(_unpack(body, encodings.lower(), max_bytes), media_type)
    except (ValueError, zlib.error) as error:
        return {"problem": f"unreadable body: {error}"}
    if "html" not in media_type:
        return {"links": [], "text": content}

    visible_html = _HIDDEN_OR_LITERAL.sub(_hide_or_escape, content).replace("\n", " ")
    title = _TITLE.search(visible_html)
    lines = _unescape(_TAG.sub("", _BLOCK.sub("\n", visible_html))).split("\n")
    return {
        "title": title and " ".join(_unescape(title[1]).split()),
        "links": [_unescape("".join(groups)) for groups in _LINK.findall(visible_html)],
        "text": "\n".join(" ".join(words) for line in lines if (words := line.split())),
    }


def _hide_or_escape(found: re.Match) -> str:
    return f"<{found['literal'].replace('<', '&lt;')}" if found["literal"] else ""


def _unescape(markup: str) -> str:
    """Unescape HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands hit Python's int conversion limit.
    """
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", markup))


def _unpack(body: bytes, encodings: str, max_bytes: int) -> bytes:
    for encoding in reversed(re.findall(r"[\w-]+", encodings)):
        if encoding == "chunked":
            body = _join_chunks(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            try:
                body = _inflate(body, 32 + zlib.MAX_WBITS, max_bytes)
            except zlib.error:
                if encoding != "deflate":
                    raise
                # Many servers send a raw deflate stream without the zlib header.
                body = _inflate(body, -zlib.MAX_WBITS, max_bytes)
        elif encoding != "identity":
            raise ValueError(f"unknown encoding {encoding}")
    return body


def _inflate(body: bytes, window_bits: int, max_bytes: int) -> bytes:
    """Decompress a body, including multi-member gzip. Any other trailing data is ignored."""
    decompressed = bytearray()
    while body:
        decompressor = zlib.decompressobj(window_bits)
        decompressed += decompressor.decompress(body, max_bytes + 1 - len(decompressed))
        if len(decompressed) > max_bytes:
            raise ValueError(f"it unpacks to more than {max_bytes:,} bytes")
        if not decompressor.eof:
            raise ValueError("the packed data is cut short")
        body = (
            decompressor.unused_data
            if decompressor.unused_data.startswith(_GZIP_MAGIC)
            else b""
        )
    return bytes(decompressed)


def _join_chunks(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often dechunk the body but keep the header; such a body is returned unchanged.
    A CRLF-terminated size line followed by too few bytes is treated as a truncated chunk.
    """
    chunks, offset = [], 0
    while header := _CHUNK.match(body, offset):
        offset = min(header.end() + int(header[1], 16), len(body))
        if not int(header[1], 16):
            if _TRAILERS.fullmatch(body, offset):
                return b"".join(chunks)
            break
        is_truncated = header[0].endswith(b"\r\n") and body[offset : offset + 2] in (
            b"",
            b"\r",
        )
        if not is_truncated and not body.startswith((b"\r\n", b"\n"), offset):
            break
        chunks.append(body[header.end() : offset])
    if chunks:
        raise ValueError("the chunks break off before the last one")
    return body


def _decode(body: bytes, content_type: str) -> str:
    try:
        charset = _charset(body, content_type)
        text = body.decode(charset, "replace")
        if charset != "utf-8":
            text = _SURROGATE.sub("\ufffd", text)
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")


def _charset(body: bytes, content_type: str) -> str:
    """Detect the charset of a body.

    As in browsers, a byte order mark takes precedence, and Latin-1 and ASCII map to Windows-1252.
    """
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    declared = _CHARSET.search(content_type.encode()) or _CHARSET.search(body, 0, 1024)
    if not declared or body.startswith(codecs.BOM_UTF8):
        return "utf-8"
    name = codecs.lookup(declared[1].decode()).name
    return "cp1252" if name in ("iso8859-1", "ascii") else name
