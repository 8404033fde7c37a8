"""Unpacking Deflate64 data (ZIP method 9), which the standard library does not read.

The format is Deflate with a window of 64 KiB, two more distance symbols, and a last length symbol
that carries 16 extra bits.
"""

from __future__ import annotations

_CODE_LENGTH_ORDER = (16, 17, 18, 0, 8, 7, 9, 6, 10, 5, 11, 4, 12, 3, 13, 2, 14, 1, 15)
_END = 256


def _steps(count: int, per_bit: int, least: int) -> list[tuple[int, int]]:
    """(smallest value, extra bits) of each symbol: every `per_bit` symbols the steps double."""
    extra = [max(0, i // per_bit - 1) for i in range(count)]
    return [(least + sum(1 << e for e in extra[:i]), extra[i]) for i in range(count)]


_LENGTHS = [*_steps(28, 4, 3), (3, 16)]
_DISTANCES = _steps(32, 2, 1)


def _code(lengths: list[int]) -> tuple[list[int], int]:
    """Lookup table from the next `width` bits to symbol * 16 + code length (0: no such code)."""
    width = max(lengths, default=0)
    table, code, last = [0] * (1 << width), 0, 0
    for length, symbol in sorted((n, s) for s, n in enumerate(lengths) if n):
        code <<= length - last
        if code >> length:
            raise ValueError("more codes than fit their lengths")
        first = int(f"{code:0{length}b}"[::-1], 2)
        table[first::1 << length] = [symbol * 16 + length] * (1 << width - length)
        code, last = code + 1, length
    return table, width


_FIXED = _code([8] * 144 + [9] * 112 + [7] * 24 + [8] * 8), _code([5] * 32)


class _Bits:
    def __init__(self, data: bytes):
        self.data, self.at, self.held, self.n = data, 0, 0, 0

    def fill(self) -> None:
        """Hold 256 more bits; the data may be followed by some zero bytes, not by more."""
        if self.at > len(self.data) + 32:
            raise ValueError("the data ends early")
        self.held |= int.from_bytes(self.data[self.at:self.at + 32], "little") << self.n
        self.at, self.n = self.at + 32, self.n + 256

    def take(self, n: int) -> int:
        if self.n < n:
            self.fill()
        value = self.held & (1 << n) - 1
        self.held, self.n = self.held >> n, self.n - n
        return value

    def symbol(self, code: tuple[list[int], int]) -> int:
        if self.n < 16:
            self.fill()
        entry = code[0][self.held & (1 << code[1]) - 1]
        if not entry:
            raise ValueError("unknown code")
        self.held, self.n = self.held >> (entry & 15), self.n - (entry & 15)
        return entry >> 4

    def whole_bytes(self, n: int) -> bytes:
        """The next n bytes, from the next byte boundary on."""
        start = self.at - self.n // 8
        self.at, self.held, self.n = start + n, 0, 0
        return self.data[start:start + n]


def _block_codes(bits: _Bits) -> tuple[tuple[list[int], int], tuple[list[int], int]]:
    """The length and distance codes that a block with codes of its own begins with."""
    literals, distances, given = bits.take(5) + 257, bits.take(5) + 1, bits.take(4) + 4
    short = [0] * 19
    for i in _CODE_LENGTH_ORDER[:given]:
        short[i] = bits.take(3)
    code, lengths = _code(short), []
    while len(lengths) < literals + distances:
        symbol = bits.symbol(code)
        if symbol < 16:
            lengths.append(symbol)
        elif symbol == 16:
            lengths += lengths[-1:] * (3 + bits.take(2))
        else:
            lengths += [0] * (3 + bits.take(3) if symbol == 17 else 11 + bits.take(7))
    return _code(lengths[:literals]), _code(lengths[literals:])


def _copy_block(bits: _Bits, literal: tuple[list[int], int], distance: tuple[list[int], int], out: bytearray,
                size: int) -> None:
    """Append what a packed block stands for. Nearly all time goes here, so the bits are held in plain variables."""
    (literals, width), (distances, far_width) = literal, distance
    mask, far_mask = (1 << width) - 1, (1 << far_width) - 1
    held, n = bits.held, bits.n
    while True:
        if n < 60:  # the most that one copy takes: 15 + 16 bits for its length, 15 + 14 for its distance
            bits.held, bits.n = held, n
            bits.fill()
            held, n = bits.held, bits.n
        entry = literals[held & mask]
        used, symbol = entry & 15, entry >> 4
        held >>= used
        n -= used
        if symbol < _END:
            if not used:
                raise ValueError("unknown code")
            out.append(symbol)
            continue
        if len(out) > size:
            raise ValueError("more data than recorded")
        if symbol == _END:
            bits.held, bits.n = held, n
            return
        if symbol > 285:
            raise ValueError("unknown length")
        length, extra = _LENGTHS[symbol - 257]
        length += held & (1 << extra) - 1
        held >>= extra
        entry = distances[held & far_mask]
        used = entry & 15
        if not used:
            raise ValueError("unknown code")
        held >>= used
        back, more = _DISTANCES[entry >> 4]
        back += held & (1 << more) - 1
        held >>= more
        n -= extra + used + more
        start = len(out) - back
        if start < 0:
            raise ValueError("a copy from before the start")
        if back >= length:
            out += out[start:start + length]
        else:
            out += (out[start:] * (length // back + 1))[:length]


def inflate64(data: bytes, size: int) -> bytes:
    """The `size` bytes packed in `data`; ValueError if it is damaged or holds more."""
    bits, out, final = _Bits(data), bytearray(), False
    while not final:
        final, kind = bits.take(1), bits.take(2)
        if kind == 3:
            raise ValueError("unknown kind of block")
        if kind == 0:
            n, check = (int.from_bytes(bits.whole_bytes(2), "little") for _ in range(2))
            if n ^ check != 0xFFFF:
                raise ValueError("damaged length of a stored block")
            out += bits.whole_bytes(n)
            continue
        _copy_block(bits, *(_FIXED if kind == 1 else _block_codes(bits)), out, size)
    return bytes(out)
