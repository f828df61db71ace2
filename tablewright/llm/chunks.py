"""Exact token ids of whole texts, encoding each distinct chunk of text once.

Byte-pair tokenizers split a text at white space before they merge, so a text
can be cut there and its parts encoded one by one. Words repeat, so each task
remembers the ids of chunks it has met; the tokenizer sees only new ones.

A cut before a space that a word follows is always safe: the space joins that
word, and white space before it forms a token of its own either way. A line
break between two words is a token of its own. Texts with longer runs of white
space are cut by a pattern that keeps each run as the tokenizers do.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

_WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_RUNS = ("  ", " \n", "\n ", "\n\n", *(c for c in _WHITE if c not in " \n"))
_PIECE = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_SAFE_CUT = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")

BLOCK_CHARS = 1 << 20
# Chunks that a task remembers, and how long they may be: words without spaces between them hardly repeat.
MOST_CHUNKS = 600_000
LONGEST_CHUNK = 48


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where tokens cannot cross."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


# Byte-level tokenizers show bytes that have no printable Latin-1 character as code points from 256 on.
_SHOWN = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def _latin(chunk: str) -> bool:
    """Whether the chunk is one word of Latin letters (precomposed, U+0041 to U+024F).

    U+0130 is left out: in lower case it becomes a letter and a dot, which tokenizers may part.
    """
    return chunk.isalpha() and (chunk.isascii() or max(chunk) < "\u0250" and "\u0130" not in chunk)


class _Known(dict):
    """What is remembered of each chunk behind a fixed prefix, found out when first asked for.

    Words of Latin letters are single words for the tokenizer too, so its model
    merges them directly; a full stop or comma after one is a token of its own.
    """

    def __init__(self, owner: ChunkEncoder, prefix: str):
        super().__init__()
        self.owner, self.prefix = owner, prefix
        self.word_prefix = owner.as_word(prefix + "a")[:-1]

    def __missing__(self, chunk: str):
        if _latin(chunk):
            word = chunk.lower() if self.owner.lower else chunk
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_SHOWN)
            value = self.owner.value([t.id for t in self.owner.model.tokenize(self.word_prefix + word)])
        elif chunk[-1:] in (".", ",") and _latin(chunk[:-1]):
            value = self[chunk[:-1]] + self.owner.bare[chunk[-1]]
        else:
            value = self.owner.value(
                self.owner.tokenizer.encode(self.prefix + chunk, add_special_tokens=False).ids)
        if len(self) < MOST_CHUNKS and len(chunk) <= LONGEST_CHUNK:
            self[chunk] = value
        return value


class ChunkEncoder:
    """Token ids of texts as the tokenizer file gives them for the whole text.

    ``value`` turns the ids of a chunk into what is remembered of it, such that
    values of neighbours can be added. Special strings inside a text become
    their ids, as the library does by default.
    """

    def __init__(self, path: str, value):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.value = value
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path}: added tokens that take in white space can't be encoded in chunks")
        self.special = re.compile(f"({'|'.join(re.escape(t.content) for t in added)})") if added else None
        self.lower = self.as_word("A") == "a"
        self.bare, self.spaced = _Known(self, ""), _Known(self, " ")

    def as_word(self, text: str) -> str:
        """A word as the tokenizer's model sees it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def learn(self, texts: list[str], most: int = 20_000) -> None:
        """Encode the chunks of these texts that are not known yet, in batches."""
        new: dict[str, set] = {"": set(), " ": set()}
        for text in texts:
            for table, chunks in self.cut(text):
                new[table.prefix].update(chunks)
        for table in (self.bare, self.spaced):
            todo = [c for c in new[table.prefix] if len(c) <= LONGEST_CHUNK and c not in table and not c.isalpha()]
            for i in range(0, min(len(todo), MOST_CHUNKS - len(table)), most):
                part = todo[i:i + most]
                made = self.tokenizer.encode_batch([table.prefix + c for c in part], add_special_tokens=False)
                table.update((c, self.value(e.ids)) for c, e in zip(part, made))

    def cut(self, text: str) -> Iterator[tuple[_Known, list[str]]]:
        """The chunks of a text in order, each list with the table that encodes it."""
        for block in blocks(text):
            if not (any(map(block.__contains__, _RUNS)) or block[-1:] in (" ", "\n")):
                for i, line in enumerate(block.split("\n")):
                    first, *rest = line.split(" ")
                    yield self.bare, ["\n", first] if i else [first]
                    yield self.spaced, rest
            elif self.special and self.special.search(block):
                for i, part in enumerate(self.special.split(block)):
                    yield self.bare, [part] if i % 2 else _PIECE.findall(part)
            else:
                yield self.bare, _PIECE.findall(block)

    def ids(self, text: str) -> bytes:
        """The text's ids, where ``value`` is ``id_bytes``."""
        return b"".join([b"".join(map(table.__getitem__, chunks)) for table, chunks in self.cut(text)])

    def length(self, text: str) -> int:
        """The text's number of tokens, where ``value`` is ``len``."""
        return sum(sum(map(table.__getitem__, chunks)) for table, chunks in self.cut(text))


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[tuple, ChunkEncoder] = {}


def encoder(path: str, value) -> ChunkEncoder:
    """This process's encoder for a tokenizer file, shared by the tasks that run in it."""
    key = (path, value)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(path, value)
    return _encoders[key]
