"""Validators for checksums embedded in credentials."""

import hashlib
import string
import zlib

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(char for char in BASE62 if char not in "0OIl")
# Bech32 alphabet and generator coefficients.
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the base62-encoded CRC-32 of the rest of the token."""
    return _decode_digits(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_digits(token, BASE58)
    decoded = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Check whether the token's prefix and data have a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in [
        *(b >> 5 for b in prefix_bytes),
        0,
        *(b & 31 for b in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def passes_luhn(number: str) -> bool:
    """Check whether the number ends in a valid Luhn check digit. Separators are ignored."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_digits(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
