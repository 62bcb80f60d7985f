"""AES-128-GCM column encryption and keyed hashing.

Encryption protects a column at rest and is reversible by anyone who has the key. It is not suitable
for storing login credentials, which require a slow salted hash.
"""

from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import ColumnOrName, as_column

KEY_BYTES = 16

# An encrypted value consists of a 12-byte nonce, the ciphertext and a 16-byte authentication tag.
OVERHEAD_BYTES = 28

# SHA-256 block size and the HMAC ipad/opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = 0x36, 0x5C


def hmac_sha256(spark: SparkSession, key: bytes, message: ColumnOrName) -> Column:
    """Return the HMAC-SHA-256 of a binary or UTF-8 string column as lowercase hex."""
    padded_key = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        _key_as_subquery(spark, bytes(byte ^ pad for byte in padded_key))
        for pad in _HMAC_PADS
    )
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_key, as_column(message).cast("binary")), 256)
    )
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def _key_as_subquery(spark: SparkSession, key: bytes) -> Column:
    """Wrap a key in a scalar subquery.

    A literal would expose the key in every query plan, and therefore in the event log.
    """
    return spark.sql("SELECT k FROM VALUES (:k) AS secret(k)", args={"k": key}).scalar()


class Cipher:
    """Encrypts and decrypts columns with a single key, without exposing it in query plans."""

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if len(key) != KEY_BYTES:
            raise ValueError(f"An AES-128 key has {KEY_BYTES} bytes, not {len(key)}")
        self._key = _key_as_subquery(spark, key)

    def encrypt(self, plaintext: ColumnOrName) -> Column:
        """Encrypt a binary or UTF-8 string column in full, with a new random nonce per row."""
        return F.aes_encrypt(
            as_column(plaintext).cast("binary"), self._key, F.lit("GCM")
        )

    def decrypt(self, ciphertext: ColumnOrName) -> Column:
        """Return the plaintext bytes, or null if the value cannot be decrypted with this key."""
        return F.try_aes_decrypt(ciphertext, self._key, F.lit("GCM"))

    def opens(self, ciphertext: ColumnOrName) -> Column:
        """Return whether the value can be decrypted with this key; null for null input."""
        return F.when(
            as_column(ciphertext).isNotNull(), self.decrypt(ciphertext).isNotNull()
        )

    def fingerprint(self, plaintext: ColumnOrName) -> Column:
        """Return a keyed digest for comparing secrets without writing them to shuffle files."""
        inner_digest = F.unhex(
            F.sha2(F.concat(self._key, as_column(plaintext).cast("binary")), 256)
        )
        return F.unhex(F.sha2(F.concat(self._key, inner_digest), 256))
