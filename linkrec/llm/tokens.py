"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import re
import struct

from linkrec.llm.common import END_OF_TEXT, worker_state

# Words and runs of words remembered by each Python worker: about 200 bytes apiece.
REMEMBERED_RUNS = 800_000

# How byte-level tokenizers cut a text before they merge bytes; no merge crosses a cut.
# Written for ``re``, which has no classes for letters and numbers.
_parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
# Characters that ``re`` sees otherwise (numbers that are not digits, separators U+001C to U+001F)
# or that Unicode may have added since a tokenizer was built: everything outside these ranges.
# U+0000 is left out too, as it marks the places where a text is cut.
_doubtful = re.compile(
    "[^\\x01-\\x1B\\x20-\\xB1\\xB4-\\xB8\\xBA\\xBB\\xBF-\\u052F\\u1E00-\\u1EFF\\u2000-\\u2064"
    "\\u20A0-\\u20BF\\u2100-\\u214F\\u2190-\\u23FF\\u2500-\\u2775\\u3041-\\u3096\\u30A0-\\u30FF\\u4E00-\\u9FA5\\uAC00-\\uD7A3]"
).search
# A space amid or at the end of white space: the only kind that no cut has to come before.
_inner_space = re.compile(r" (?<=\s\s)(?!\S)").search


def _runs(text: str) -> list[str]:
    """A text cut before its spaces, or into words where it has inner spaces."""
    return _parts(text) if _inner_space(text) else text.replace(" ", "\0 ").split("\0")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(n) for n in itertools.count(0x100))
    return [chr(b) if b in visible else next(others) for b in range(256)]


class RunIds(dict):
    """The ids of runs of words as bytes; a run that is asked for the first time is encoded."""

    def __init__(self, model):
        self.tokenize, self.letter = model.tokenize, _byte_letters().__getitem__

    def __missing__(self, run: str) -> bytes:
        words = _parts(run)
        if len(words) == 1:
            tokens = self.tokenize("".join(map(self.letter, run.encode())))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = b"".join([self[word] for word in words])
        if len(self) < REMEMBERED_RUNS:  # common ones come early; what comes later is rare
            self[run] = ids
        return ids


class TextEncoder:
    """Encodes texts in short runs and remembers the ids of runs seen before.

    Byte-level BPE tokenizers cut a text by a fixed pattern and encode each word by
    itself, so each distinct word needs to be encoded once; the ids are those of the
    whole text.  As a cut comes before every single space, texts are split there, and
    only new runs are cut by the pattern.  Texts with one of the tokenizer's added tokens
    or with characters that may be cut otherwise are encoded whole, as are all texts of
    other kinds of tokenizers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._cuts_by_pattern()
        self.known = RunIds(self.tokenizer.model)

    def _cuts_by_pattern(self) -> bool:
        """True for byte-level tokenizers that cut with the usual pattern and change nothing before."""
        import json

        layout = json.loads(self.tokenizer.to_str())
        split = layout.get("pre_tokenizer") or {}
        return (
            layout.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", False)
            and not split.get("add_prefix_space", True)
        )

    def _ids(self, text: str) -> bytes:
        if self.by_word and not _doubtful(text) and not any(token in text for token in self.added):
            return b"".join(map(self.known.__getitem__, _runs(text)))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers, the end id last; null is empty."""
        end = END_OF_TEXT.to_bytes(4, "little")
        return [self._ids(text or "") + end for text in texts]


def text_encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    encoders = worker_state().setdefault("encoders", {})
    if path not in encoders:
        encoders[path] = TextEncoder(path)
    return encoders[path]


def encoded_batches(batch, path: str, rows: int = 512):
    """Yield (doc ids, id strings) for slices of an Arrow batch with ``doc_id`` and ``text``."""
    encoder = text_encoder(path)
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())
