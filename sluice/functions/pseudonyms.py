"""Keyed pseudonyms, computed by Spark's own functions."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at a time


def hmac_sha256(text: Column, key: bytes) -> Column:
    """The HMAC-SHA-256 of a text's UTF-8 bytes as 64 lowercase hex digits; null stays null."""
    padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pad = lambda with_byte: F.lit(bytearray(b ^ with_byte for b in padded))
    inner = F.sha2(F.concat(pad(0x36), text.cast("binary")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def pseudonym(text: Column, kind: str, secret: str) -> Column:
    """32 hex digits in place of an identifier of some kind; null stays null.

    Equal texts of a kind get equal pseudonyms under the same secret.  Different texts
    get different ones: with a million million identifiers, the chance of any clash is
    below one in 10^14.  Each kind has a key of its own, so a client and an account with
    the same text can't be linked, and the secret itself is not in the query's plan.
    The keys are, so keep event logs from those who receive the pseudonyms.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).digest()
    return F.substring(hmac_sha256(text, key), 1, 32)
