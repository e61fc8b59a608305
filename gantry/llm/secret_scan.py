"""Detection of credentials in texts, also where they are encoded or compressed."""

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Unbroken runs of text, whether they hold escapes or not: nothing is read twice, however long a run is.
URL_RUN = re.compile(r"(?:[^\s%]++|%[0-9A-Fa-f]{2})++")
URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPED_RUN = re.compile(r"(?:[^\s\\]++|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))++")
ESCAPED_PART = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A line break within encoded data, as such or written as an escape, with the indent or quote marks of the next line.
LINE_BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t>]*+")
WRAPPED_RUN = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]++)++={{0,2}}")
#: Fewest base64 digits of a run, and of a full line of a wrapped one.
LEAST_DIGITS = 16
URL_SAFE = str.maketrans("-_", "+/")
LINE = re.compile(r"[^\n]++")
#: One byte as it is written between URL or backslash escapes.
URL_BYTE = re.compile(r"%([0-9A-Fa-f]{2})()")
ESCAPED_BYTE = re.compile(r"""\\(?:x|u00)([0-9A-Fa-f]{2})|\\([abfnrtv0\\'"])""")
NAMED_BYTES = dict(zip("abfnrtv0", "\a\b\f\n\r\t\v\0", strict=True))
PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
OPENERS = {0x1F: lambda: zlib.decompressobj(31), 0x78: zlib.decompressobj, 0x42: bz2.BZ2Decompressor, 0xFD: lzma.LZMADecompressor}
UNPACK = ((b"\x1f\x8b", lambda d: zlib.decompress(d, 31)), (b"x", zlib.decompress), (b"BZh", bz2.decompress), (b"\xfd7zXZ", lzma.decompress))

Span = tuple[int, int, str]
#: A decoded text with the source start and end of each character; None where all come from the whole source.
Layer = tuple[str, Sequence[int] | None, Sequence[int] | None, int, int]


def find_plain(text: str) -> list[Span]:
    """Secrets that stand in the text as they are: (start, end, kind), per kind leftmost and not overlapping."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _from_bytes(data: bytes, starts: Sequence[int], ends: Sequence[int]) -> Layer:
    """Decode bytes that each have a source range into characters that have one."""
    text = _characters(data)
    if len(text) == len(data):
        return text, starts, ends, starts[0], ends[-1]
    at, first, last = 0, array("q"), array("q")
    for char in text:
        size = len(char.encode("utf-8"))
        first.append(starts[at])
        last.append(ends[at + size - 1])
        at += size
    return text, first, last, starts[0], ends[-1]


def _runs(text: str, run: re.Pattern, escape: re.Pattern) -> Iterator[re.Match]:
    """The runs of a text that hold an escape."""
    found = escape.search(text)
    for m in run.finditer(text) if found else ():
        if found.start() < m.end():
            yield m
            if not (found := escape.search(text, m.end())):
                return


def _unescape(text: str, run: re.Match, escape: re.Pattern, decoded) -> Layer:
    """Replace the escapes of a run; ``decoded`` turns one into characters with their source ranges."""
    parts, starts, ends, at = [], array("q"), array("q"), run.start()
    for m in escape.finditer(text, run.start(), run.end()):
        made, first, last = decoded(m)
        parts += text[at : m.start()], made
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        starts.extend(first)
        ends.extend(last)
        at = m.end()
    starts.extend(range(at, run.end()))
    ends.extend(range(at + 1, run.end() + 1))
    return "".join([*parts, text[at : run.end()]]), starts, ends, run.start(), run.end()


def _unescape_url(text: str) -> Iterator[Layer]:
    def decoded(m: re.Match) -> tuple[str, Sequence[int], Sequence[int]]:
        return _from_bytes(bytes.fromhex(m[0].replace("%", "")), range(m.start(), m.end(), 3), range(m.start() + 3, m.end() + 3, 3))[:3]

    for run in _runs(text, URL_RUN, URL_PART):
        yield _unescape(text, run, URL_PART, decoded)


def _unescape_unicode(text: str) -> Iterator[Layer]:
    for run in _runs(text, ESCAPED_RUN, ESCAPED_PART):
        yield _unescape(text, run, ESCAPED_PART, lambda m: (chr(int(m[1] or m[2], 16)), [m.start()], [m.end()]))


def _unpack(data: bytes) -> tuple[bytes, bool]:
    """Undo compressions until none is left."""
    packed, seen = False, set()
    while (name := hashlib.sha256(data).digest()) not in seen:
        seen.add(name)
        for magic, undo in UNPACK:
            if data.startswith(magic):
                try:
                    data, packed = undo(data), True
                except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                    continue
                break
    return data, packed


def _characters(data: bytes) -> str:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _unpack_escaped(text: str) -> Iterator[Layer]:
    """Compressed data whose bytes are written as URL or backslash escapes, also in the midst of other characters."""

    def byte(m: re.Match) -> str:
        return chr(int(m[1], 16)) if m[1] else NAMED_BYTES.get(m[2], m[2])

    for runs, escape, part in ((URL_RUN, URL_PART, URL_BYTE), (LINE, ESCAPED_PART, ESCAPED_BYTE)):
        for run in _runs(text, runs, escape):
            # Forms write a space as a plus sign.
            for written in {run[0], run[0].replace("+", " ")} if part is URL_BYTE else {run[0]}:
                data = part.sub(byte, written).encode("latin-1", "replace")
                for found in PACKED.finditer(data):
                    opener = OPENERS[found[0][0]]()
                    try:
                        inner = opener.decompress(memoryview(data)[found.start() :])
                    except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                        continue
                    if opener.eof:
                        places = [m.span() for m in re.finditer(f"{part.pattern}|.", written, re.S)]
                        end = len(data) - len(opener.unused_data)
                        yield _characters(_unpack(inner)[0]), None, None, run.start() + places[found.start()][0], run.start() + places[end - 1][1]


def _wrapped_runs(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """Base64 over several lines: per run, the lines that may belong to it, longest choice first.

    All lines but the first and the last have the same length; the first may
    follow other text, and a shorter one before or after may be no part of it.
    """
    for run in WRAPPED_RUN.finditer(text):
        breaks = [m.span() for m in LINE_BREAK.finditer(text, run.start(), run.end())]
        lines = list(zip([run.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), run.end()], strict=True))
        sizes = [len(text[a:b].rstrip("=")) for a, b in lines]
        i = 0
        while i < len(lines):
            j = i + 1
            while j < len(lines) and sizes[j] == sizes[i]:
                j += 1
            if sizes[i] >= LEAST_DIGITS:
                firsts = [i - 1, i] if i and sizes[i - 1] < sizes[i] else [i]
                ends = [j + 1, j] if j < len(lines) and sizes[j] < sizes[i] else [j]
                yield [lines[a:b] for b in ends for a in firsts if b - a > 1]
            i = j


def _decode_digits(text: str, lines: list[tuple[int, int]]) -> Layer | None:
    """Decode the base64 digits of the given parts of a text; None if they hold no text."""
    body = "".join(text[a:b] for a, b in lines).rstrip("=").translate(URL_SAFE)
    body = body[: len(body) - (len(body) % 4 == 1)]
    try:
        data, packed = _unpack(base64.b64decode(body + "=" * (-len(body) % 4)))
        if packed:
            return _characters(data), None, None, lines[0][0], lines[-1][1]
        inner = data.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None
    if not data or not all(c.isprintable() or c in "\t\r\n" for c in inner):
        return None
    # Byte i comes from the base64 digits that hold bits 8i to 8i+7.
    places = [at for a, b in lines for at in range(a, b)]
    return _from_bytes(data, [places[i * 8 // 6] for i in range(len(data))], [places[(i * 8 + 7) // 6] + 1 for i in range(len(data))])


def _decode_base64(text: str) -> Iterator[Layer]:
    joined: set[int] = set()
    for choices in _wrapped_runs(text):
        for lines in choices:
            if made := _decode_digits(text, lines):
                joined.update(b for _, b in lines)
                yield made
                break
    for run in BASE64_RUN.finditer(text):
        if run.end() not in joined and (made := _decode_digits(text, [run.span()])):
            yield made


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Plain secrets of a text, and those inside encoded parts of it, as spans of the text.

    Encoded parts (URL escapes, Unicode escapes, base64, also over several
    lines, and compressed data in any of them) are decoded into layers, each of which is searched for secrets
    and for further encoded parts until no new layer appears. A layer that
    was seen before is not opened again, so cycles end.
    """
    plain = find_plain(text)
    inner: set[Span] = set()
    work: list[Layer] = [(text, None, None, 0, len(text))]
    seen: set[tuple[bytes, int]] = set()
    while work:
        layer, starts, ends, first, last = work.pop()
        top = layer is text
        name = (hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest(), first)
        if name in seen:
            continue
        seen.add(name)

        def source(a: int, b: int, starts=starts, ends=ends, first=first, last=last, top=top) -> tuple[int, int]:
            return (a, b) if top else (first, last) if starts is None else (starts[a], ends[b - 1])

        if not top:
            for a, b, kind in find_plain(layer):
                start, end = source(a, b)
                if starts is None or end - start != b - a:  # else it stands in the layer above as it is
                    inner.add((start, end, kind))
        decoders = [_decode_base64] + [_unescape_url] * ("%" in layer) + [_unescape_unicode] * ("\\" in layer) + [_unpack_escaped] * ("%" in layer or "\\" in layer)
        for decode in decoders:
            for made, a, b, start, end in decode(layer):
                if not made:
                    continue
                if a is None or (starts is None and not top):
                    work.append((made, None, None, *source(start, end)))
                elif top:
                    work.append((made, a, b, start, end))
                else:
                    work.append((made, array("q", [starts[i] for i in a]), array("q", [ends[i - 1] for i in b]), *source(start, end)))
    return plain, sorted(inner - set(plain))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


FOUND = StructType()
for _name, _type in (("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"), ("base_sha256", "string"), ("spans", "string"), ("n_encoded", "long")):
    FOUND.add(_name, _type)


@F.pandas_udf(FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain, inner = find_secrets(text or "")
        counts = [sum(s[2] == kind for s in plain) for kind in KINDS]
        rows.append((*counts, hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(plain + inner), len(inner)))
    return pd.DataFrame(rows, columns=FOUND.names)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Where each document holds credentials: one row per document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the plain ones by kind:
    values assigned to a name such as ``password``, access key ids and long
    hexadecimal strings; ``base_sha256`` hashes their list. ``spans`` lists all
    of them and the ``n_encoded`` ones found in encoded parts, as
    ``kind:start:end`` in code points. Null texts count as empty; every input
    row gives a row.
    """
    return docs.select("doc_id", _scan("text").alias("found")).select("doc_id", "found.*")


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret, plain or encoded, replaced by ``mark``."""
    plain, inner = find_secrets(text)
    merged: list[list[int]] = []
    for start, end, _ in sorted(plain + inner):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in reversed(merged):
        text = text[:start] + mark + text[end:]
    return text
