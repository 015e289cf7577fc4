"""Collision-free pseudonymization of rep ids, reversible only with the secret key."""

from __future__ import annotations

from hashlib import pbkdf2_hmac

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName, as_column

_PREFIX = "Rep-"
_ID_DIGITS = 16
# PBKDF2 salt and iteration count. Changing either changes every token.
_SALT = b"dialrank pseudonyms"
_STRETCHING = 600_000


class KeyedPseudonymizer:
    """Encrypt rep ids into reversible tokens.

    A token is ``Rep-`` followed by 32 hex digits: the padded 64-bit id as one AES-256 block. A
    block cipher is a permutation, so tokens never collide and reversing them needs no lookup table.
    The padding is used to check that a token was created with this key. Key stretching slows down
    brute-force attacks but does not compensate for a weak key. The key is passed to tasks as data,
    so it never appears in query plans or event logs.

    Tokens mask ids only: anyone who knows a rep's metrics can still re-identify that rep.
    """

    def __init__(self, spark: SparkSession, key: str) -> None:
        if not key:
            raise ValueError("the key for pseudonyms must not be empty")
        self._secret = pbkdf2_hmac("sha256", key.encode(), _SALT, _STRETCHING)
        self._holder = spark.createDataFrame(pa.table({"secret": [self._secret]}))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, KeyedPseudonymizer) and self._secret == other._secret

    def __hash__(self) -> int:
        return hash(self._secret)

    def of(self, rep_id: ColumnOrName) -> Column:
        """Encrypt a rep id into a token. Negative ids are supported, and null returns null."""
        id_hex = F.lpad(F.hex(as_column(rep_id).cast("long")), _ID_DIGITS, "0")
        return F.concat(
            F.lit(_PREFIX), F.hex(F.aes_encrypt(F.unhex(id_hex), *self._cipher()))
        )

    def rep_id(self, token: ColumnOrName) -> Column:
        """The id behind a token. Computing it fails if the token was not made with this key."""
        token = as_column(token)
        is_well_formed = token.rlike(rf"\A{_PREFIX}[0-9A-F]{{{2 * _ID_DIGITS}}}\z")
        ciphertext = F.when(
            is_well_formed, F.unhex(F.right(token, F.lit(2 * _ID_DIGITS)))
        )
        id_hex = F.hex(F.try_aes_decrypt(ciphertext, *self._cipher()))
        high_bits, low_bits = (
            F.conv(F.substring(id_hex, pos, 8), 16, 10).cast("long") for pos in (1, 9)
        )
        error = F.raise_error(F.concat(token, F.lit(" was not made with this key")))
        is_valid = token.isNull() | (F.length(id_hex) == _ID_DIGITS)
        return F.when(
            is_valid, F.shiftleft(high_bits, 32).bitwiseOR(low_bits)
        ).otherwise(error)

    def _cipher(self) -> tuple[Column, Column, Column]:
        return self._holder.scalar(), F.lit("ECB"), F.lit("PKCS")
