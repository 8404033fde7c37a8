"""Exact tokenization of whole texts, fragment by fragment.

Two neighbouring bytes that stand together in no token of the vocabulary always have a token
boundary between them. In these vocabularies that holds for every non-blank character followed
by a space, so a text can be cut there, its fragments encoded on their own, and the ids put
together again. Each distinct fragment of a batch is encoded once, and a worker remembers those
it has met before.

No cut is made after a blank: inside a run of blanks the tokenizer's split pattern looks ahead,
so such runs stay in one fragment.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Entries remembered per process and kind; a full cache starts again, so memory stays bounded.
CACHE_ENTRIES = 500_000
_BLANK_CUT = re.compile(r" (?<=\S )")
# Characters whose case, composition and class are the same in every Unicode version.
_PLAIN = re.compile("[\n\x20-\x7e¡-ɏ]*").fullmatch
_BETWEEN, _BETWEEN_ID = "\x00", b"\xff\xff\xff\xff"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 in order."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


def inner_pairs(vocabulary, word_end: str | None = None) -> np.ndarray:
    """(256, 256) table: True where the two bytes occur side by side inside some token. Tokens of
    blanks alone are left out, as runs of blanks are never cut."""
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    inside = np.zeros((256, 256), dtype=bool)
    for token in vocabulary:
        raw = bytes(to_byte[c] for c in (token.removesuffix(word_end) if word_end else token) if c in to_byte)
        if not raw.decode("utf-8", "replace").isspace():
            inside[list(raw[:-1]), list(raw[1:])] = True
    return inside


class _Cache(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.make(key)
        return value


class FragmentEncoder:
    """Encodes and decodes as the tokenizer file does, without added, padded or cut tokens.

    Ids are little-endian unsigned 32-bit integers. Special strings inside a text are found as
    the library finds them by default; None is an empty text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        word_end = spec["model"].get("end_of_word_suffix") or None
        added = [t["content"] for t in spec.get("added_tokens") or []]
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        # Ids that fit into two bytes are stored in two.
        self.id_type = "<u2" if max(self.tokens) < 1 << 16 else "<u4"
        words = [t for t in spec["model"]["vocab"] if t not in added]
        not_blank = [b for b in range(256) if b not in b"\t\n\v\f\r "]
        self.cuts_certain = not (inner_pairs(words, word_end)[not_blank, 0x20].any() or any(" " in t for t in added))
        self._model = self.tokenizer.model
        self._lower = bool(spec.get("normalizer"))
        split = _split_pattern(spec)
        self._split = regex.compile(f"{_BETWEEN}|{split.replace('[^', f'[^{_BETWEEN}')}").findall
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        self._bytes = dict(enumerate(byte_characters()))
        self._words = _Cache(self._word)
        self._first = _Cache(self.encode_whole)
        self._later: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if word == _BETWEEN:
            return _BETWEEN_ID
        letters = word.encode().decode("latin-1").translate(self._bytes)
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(letters)])

    def encode_whole(self, text: str) -> bytes:
        """The library's own encoding of the text in one piece."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _after_space(self, fragments: list[str]) -> list[bytes]:
        """The ids of each fragment with the space before it."""
        known = self._later
        new = [f for f in fragments if f not in known]
        if len(known) + len(new) > CACHE_ENTRIES:
            known.clear()
            new = fragments
        plain = [f for f in new if _PLAIN(f) and not self._special(f)]
        if plain:
            text = " " + f"{_BETWEEN} ".join(plain)
            ids = b"".join(map(self._words.__getitem__, self._split(text.lower() if self._lower else text)))
            # Every id is below 2**24, so the marker cannot arise across two ids.
            known.update(zip(plain, ids.split(_BETWEEN_ID)))
        for f in new:
            if f not in known:
                known[f] = self.encode_whole(" " + f)
        return [known[f] for f in fragments]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.cuts_certain:
            return self.encode_whole(text)
        first, *later = _BLANK_CUT.split(text)
        return self._first[first] + b"".join(self._after_space(later))

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (and the last end)."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, r"[\s\v\x1c-\x1f\x{85}\p{Z}] ").to_numpy(zero_copy_only=False)
        odd |= not self.cuts_certain
        pieces = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        entries = self._after_space(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = coded.indices.to_numpy().copy()
        # What stands at the start of a text has no space before it.
        which[ends[:-1]] = np.arange(len(texts)) + len(entries)
        starts = pc.list_element(pieces, 0).to_pylist()
        entries += [self.encode(texts[i].as_py()) if odd[i] else self._first[s] if s else b"" for i, s in enumerate(starts)]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        before = np.concatenate([[0], np.cumsum(sizes[which])])
        return np.frombuffer(b"".join(map(entries.__getitem__, which.tolist())), "<u4"), before[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _split_pattern(spec: dict) -> str:
    """The pattern by which the file's pre-tokenizer splits a text into words."""
    parts = spec["pre_tokenizer"]
    for part in parts.get("pretokenizers", [parts]):
        if part["type"] == "Split":
            return part["pattern"]["Regex"]
        if part["type"] == "ByteLevel" and part.get("use_regex", True):
            # The pattern that byte-level pre-tokenizers use when the file holds none.
            return r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?![^\s])|\s+"
    raise ValueError("the tokenizer file has no split pattern")


_ENCODERS: dict[str, FragmentEncoder] = {}


def encoder(path: str) -> FragmentEncoder:
    """The encoder of this process for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = FragmentEncoder(path)
    return _ENCODERS[path]
