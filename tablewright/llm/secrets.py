"""Passwords, keys and tokens in texts: fixed patterns, and strings that do not compress.

Next to the patterns, every longer string that stands close to a word such as
"secret" or "credential" is weighed: how many bytes it adds when it is compressed
after its surroundings by a compressor primed with a dictionary of common
identifiers. Names and phrases repeat what stands there already; a random string
adds nearly all of its bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts
from tablewright.llm.words import WORDS

# Patterns run over UTF-8 bytes, where letter case means ASCII letters only.
ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(
    rb"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[\x20_-]?key|credential|bearer|private[\x20_-]?key"
    rb"|access[\x20_-]?key|auth[\x20_-]?key|signature)")
LONG = re.compile(rb"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
VALUE = re.compile(rb"[A-Za-z0-9+/_.-]{12,}=*")
REACH = 100
# Dates, amounts and telephone numbers, and addresses of pages; of those only long parts may be secrets.
NUMBERS = re.compile(rb"\+?[0-9]{1,9}(?:[-./=T][0-9]{1,9})+[TZ]?")
LINK = re.compile(rb"(?:[A-Za-z][A-Za-z0-9-]*\.)+[A-Za-z]{2,10}(?:/[A-Za-z0-9+_.=-]*)+|(?:/[a-z][a-z0-9_.-]*){2,}/?")
LONG_PART = re.compile(rb"[A-Za-z0-9+_=-]{12,}")
# A private key from its first line to its last, or as far as its lines go if the text ends before.
PEM = re.compile(
    rb"-----BEGIN [A-Z0-9\x20]*PRIVATE KEY[A-Z\x20]*-----"
    rb"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z0-9\x20]*-----"
    rb"|(?:\s*\n[A-Za-z-]+:[^\n]*)*(?:(?:\s|\\[nr])+(?:[A-Za-z0-9+/=]{16,}|[A-Za-z0-9+/=]+\s*\Z))*)")
AROUND = 400
NOVEL = 0.7

# Identifiers that are common next to credentials in code and settings.
IDENTIFIERS = (
    "password passwd username user_name database_password admin_password default_password change_me example_token "
    "secret_key client_secret client_id access_token refresh_token id_token token_type expires_in bearer authorization "
    "api_key api_version api_endpoint private_key public_key access_key_id secret_access_key session_token credentials "
    "credential_provider authentication authenticate authorization_code signature_version certificate fingerprint "
    "connection_string environment_variable configuration application_name production development localhost hostname "
    "https://www.example.com/ http://localhost:8080/ .json .yaml .properties os.environ getenv process.env "
    "function return import from class public static final string const null undefined true false none self this "
).encode()


# Sentences in several languages, from which the compressor learns how common each letter is.
LETTERS = (
    "Quick brown foxes jump over lazy dogs while judges vow to pack my box with five dozen jugs of cider; sunlight glowed "
    "through heavy morning fog near an old harbor, and sailors hauled wet ropes aboard before tea. Vielen Dank, mein Herr; "
    "nous avons mangé du pain hier soir; los niños juegan al fútbol. "
).encode()


def _primed(known: bytes, **settings) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(12, write_content_size=False, write_checksum=False,
                                                         write_dict_id=False, **settings)
    dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=dictionary)


def _fold(text: bytes) -> bytes:
    """Words look the same in any case and name: runs of capitals become a mark and small letters, and joints spaces."""
    return re.sub(rb"[A-Z]+", lambda m: b"^" + m[0].lower(), re.sub(rb"[/_.=-]", b" ", text))


class Novelty:
    """How much of a string is new to a compressor that has seen its surroundings.

    A string without digits may be an ordinary word that the surroundings lack,
    so it is held against common words and the usual shares of letters too.
    """

    def __init__(self, identifiers: bytes = IDENTIFIERS, words: bytes = WORDS.encode()):
        self.identifiers = _primed(identifiers)
        self.words = _primed(_fold(words.replace(b"\n", b" ") + identifiers), strategy=zstandard.STRATEGY_BTULTRA2,
                             min_match=3, window_log=17, chain_log=16, hash_log=16, search_log=6, target_length=256)

    def share(self, before: bytes, candidate: bytes, after: bytes) -> float:
        """Compressed bytes that the candidate adds, for each of its own."""
        compressor, around, new = self.identifiers, before + after, candidate
        if not re.search(rb"[0-9]", candidate):
            compressor, around, new = self.words, _fold(LETTERS + around), _fold(candidate)
        return (len(compressor.compress(around + new)) - len(compressor.compress(around))) / len(candidate)


def _reached(words: list[tuple[int, int]], strings: list[tuple[int, int]], secret: Callable[[int, int], bool]) -> None:
    """Calls ``secret`` for each string that starts within REACH after a word, or after a string it was true for."""
    edge, w = None, 0
    for a, b in strings:
        while w < len(words) and words[w][0] < b:
            edge = words[w][1] if edge is None else max(edge, words[w][1])
            w += 1
        if edge is not None and a - edge <= REACH and secret(a, b):
            edge = max(edge, b)


def _novel(data: bytes, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int]]:
    """The strings close to a sensitive word that do not compress, without those that overlap ``known`` secrets.

    Every string within reach is weighed, before and after the word and across
    lines, whatever stands between. Secrets extend the reach, so that all keys
    of a list are found.
    """
    words = [m.span() for m in SENSITIVE.finditer(data)]
    if not words:
        return []
    taken = sorted((a, b) for a, _, b in known)
    ends = list(accumulate((b for _, b in taken), max))
    weighed = {}

    def novel(a: int, b: int) -> bool:
        return novelty.share(data[max(0, a - AROUND):a], data[a:b], data[b:b + AROUND]) >= NOVEL

    def secret(a: int, b: int) -> bool:
        before = bisect_left(taken, (b,))
        if before and ends[before - 1] > a:
            return True
        if (a, b) not in weighed:
            plain, link = NUMBERS.fullmatch(data, a, b), LINK.fullmatch(data, a, b)
            # A name and its value, as in name=value, may only be novel in part.
            parts = [] if plain else [m.span() for m in (LONG_PART if link else VALUE).finditer(data, a, b)]
            whole = not plain and not link and novel(a, b)
            weighed[a, b] = [(a, b)] if whole else [p for p in parts if p != (a, b) and novel(*p)]
        return bool(weighed[a, b])

    strings = [m.span() for m in LONG.finditer(data)]
    _reached(words, strings, secret)
    # The same from the end of the text to its start.
    _reached([(-b, -a) for a, b in reversed(words)], [(-b, -a) for a, b in reversed(strings)], lambda a, b: secret(-b, -a))
    return [span for spans in weighed.values() for span in spans]


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in the text, in code points, by start and kind."""
    data = text.encode()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(data) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(data) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(data)]
    found += [(m.start(), 3, m.end()) for m in PEM.finditer(data)]
    found += [(a, 3, b) for a, b in _novel(data, found, novelty)]
    if not found or text.isascii():
        return [(a, KINDS[k], b) for a, k, b in sorted(found)]
    # Count code points up to each end, going through the text once.
    points, at, n = {}, 0, 0
    for cut in sorted({x for a, _, b in found for x in (a, b)}):
        n += len(data[at:cut].decode())
        points[cut], at = n, cut
    return [(points[a], KINDS[k], points[b]) for a, k, b in sorted(found)]


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``secrets``, an array of (start, kind, end) in code points, end exclusive.

    Null and empty texts have none. Every row is scanned on its own.
    """
    def make():
        novelty = Novelty()

        def scan(texts):
            return {"secrets": [[{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(t or "", novelty)]
                                for t in texts]}
        return scan

    return map_texts(docs, text, keep, make, "secrets array<struct<start: bigint, kind: string, end: bigint>>")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """All documents, with each secret in their texts replaced by ``mark``; other columns stay as they are."""
    def make():
        novelty = Novelty()

        def clean(value):
            if value is None:
                return None
            out, at = [], 0
            for a, _, b in find_secrets(value, novelty):
                if a >= at:
                    out += [value[at:a], mark]
                at = max(at, b)
            return "".join([*out, value[at:]])
        return lambda texts: {"__clean": [clean(t) for t in texts]}

    cleaned = map_texts(docs, text, docs.columns, make, "__clean string")
    return cleaned.withColumn(text, F.col("__clean")).drop("__clean")
