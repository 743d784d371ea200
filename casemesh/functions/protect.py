"""Protection of personal data columns.

``encrypt``/``decrypt`` are deterministic AES-128 in ECB mode with PKCS#7
padding, keyed by the first 16 bytes of SHA-1(SHA-1(seed)), rendered as
standard Base64.  That is the stored format of the people table, kept for
compatibility: ECB reveals which values are equal, which the loads rely on
to join protected values.  ``encode``/``decode`` are plain Base64 of UTF-8,
an encoding and not a protection.

The key is derived once on the driver and reaches the tasks as data, so plans
and event logs do not show it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_key(seed: str) -> bytes:
    """AES-128 key of a seed: SHA-1 of the SHA-1 digest of its UTF-8 bytes, first 16 bytes."""
    if not seed:
        raise ValueError("a non-empty seed is required")
    return hashlib.sha1(hashlib.sha1(seed.encode("utf-8")).digest()).digest()[:16]


def _key(seed: str) -> Column:
    """The key as a value read from a one-row table, which plans and logs do not print."""
    row = [(bytearray(derive_key(seed)),)]
    return SparkSession.active().createDataFrame(row, "k binary").scalar()


def base64_text(binary: Column) -> Column:
    """Standard Base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def _strict_unbase64(text: Column) -> Column:
    return F.when(text.rlike(_BASE64), F.try_to_binary(text, F.lit("base64")))


def _utf8_or_null(binary: Column) -> Column:
    return F.try_validate_utf8(binary.cast("string"))


def encrypt(c, seed: str) -> Column:
    key = _key(seed)
    return base64_text(F.aes_encrypt(F.encode(_col(c), "UTF-8"), key, F.lit("ECB"), F.lit("PKCS")))


def decrypt(c, seed: str) -> Column:
    key = _key(seed)
    plain = F.try_aes_decrypt(_strict_unbase64(_col(c)), key, F.lit("ECB"), F.lit("PKCS"))
    return _utf8_or_null(plain)


def encode(c) -> Column:
    return base64_text(F.encode(_col(c), "UTF-8"))


def decode(c) -> Column:
    return _utf8_or_null(_strict_unbase64(_col(c)))


def encrypt_columns(df, seeds: dict[str, str]):
    """Replace each named column with its encryption under its own seed."""
    return df.withColumns({name: encrypt(name, seed) for name, seed in seeds.items()})


def decrypt_columns(df, seeds: dict[str, str]):
    return df.withColumns({name: decrypt(name, seed) for name, seed in seeds.items()})


def encode_columns(df, names):
    return df.withColumns({name: encode(name) for name in names})


def decode_columns(df, names):
    return df.withColumns({name: decode(name) for name in names})
