"""Block cutting, AES encryption and reassembly of binary columns.

The cipher work is Spark's built-in ``aes_encrypt`` / ``aes_decrypt`` (AES in
the JVM): GCM by default, which authenticates and uses a fresh IV per value,
or ECB with PKCS#7 padding, where each 16-byte block is encrypted
independently and equal blocks give equal ciphertext. ECB is kept for
compatibility and audits only.

Keys are 16, 24 or 32 bytes, given as ``bytes``, a hex string or a binary
column. A column key keeps the key out of plan text and logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AES_BLOCK = 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_column(key) -> Column:
    """A binary key column from ``bytes``, a hex string or a column."""
    if isinstance(key, Column):
        return key
    if isinstance(key, (bytes, bytearray)):
        return F.unhex(F.lit(bytes(key).hex()))
    if isinstance(key, str):
        return F.unhex(F.lit(key.strip()))
    raise TypeError("key must be bytes, a hex string or a Column")


def valid_hex_key(c, n_bytes: int = 16) -> Column:
    """True when a text key is exactly ``2 * n_bytes`` hex digits, nothing else."""
    return _col(c).rlike(f"^[0-9a-fA-F]{{{2 * n_bytes}}}\\z")


def block_count(content, block_size: int = AES_BLOCK) -> Column:
    """``ceil(bytes / block_size)``; 0 for empty content."""
    return F.floor((F.length(_col(content)) + (block_size - 1)) / block_size).cast("bigint")


def block_split(df: DataFrame, id_col: str, content: str, block_size: int = AES_BLOCK,
                keep: list[str] | None = None) -> DataFrame:
    """One row per ``block_size`` slice of ``content``: ``id, block_no, block``.

    Block ``i`` holds bytes ``i*block_size`` up to the next block; the last may
    be shorter and empty content gives no rows.
    """
    n = block_count(content, block_size)
    numbers = F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1))
    rows = df.select(id_col, *(keep or []), content,
                     F.explode(numbers).alias("block_no"))
    block = F.substring(F.col(content), (F.col("block_no") * block_size + 1).cast("int"),
                        block_size)
    return rows.select(id_col, *(keep or []), F.col("block_no").cast("int").alias("block_no"),
                       block.alias("block"))


def pkcs7_pad(content, block_size: int = AES_BLOCK) -> Column:
    """Content padded by PKCS#7 (a whole block added when already aligned)."""
    c = _col(content)
    pad = F.lit(block_size) - (F.length(c) % block_size)
    pad_bytes = F.unhex(F.repeat(F.lpad(F.hex(pad), 2, "0"), pad))
    return F.concat(c, pad_bytes)


def encrypt_column(df: DataFrame, cols, key, mode: str = "GCM") -> DataFrame:
    """Replace each column in ``cols`` by its AES ciphertext."""
    return df.withColumns({c: encrypt(c, key, mode) for c in ([cols] if isinstance(cols, str) else cols)})


def encrypt(content, key, mode: str = "GCM") -> Column:
    padding = "PKCS" if mode.upper() == "ECB" else "DEFAULT"
    return F.aes_encrypt(_col(content), key_column(key), F.lit(mode.upper()), F.lit(padding))


def decrypt(cipher, key, mode: str = "GCM", strict: bool = False) -> Column:
    """Plaintext, or NULL when the key or data is wrong (``strict`` raises instead)."""
    padding = "PKCS" if mode.upper() == "ECB" else "DEFAULT"
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    return fn(_col(cipher), key_column(key), F.lit(mode.upper()), F.lit(padding))


def decrypt_column(df: DataFrame, cols, key, mode: str = "GCM", strict: bool = False) -> DataFrame:
    """Replace each column in ``cols`` by its plaintext (NULL on failure)."""
    return df.withColumns({c: decrypt(c, key, mode, strict) for c in ([cols] if isinstance(cols, str) else cols)})


def block_assemble(blocks: DataFrame, id_col: str, block_no: str = "block_no",
                   block: str = "block") -> DataFrame:
    """``id, content`` with each id's blocks joined in block order.

    Blocks are gathered per id (one payload's worth, the size of the
    original row) and joined through their hex text, which is linear in the
    payload size rather than quadratic.
    """
    parts = F.array_sort(F.collect_list(F.struct(F.col(block_no).alias("i"), F.col(block).alias("b"))))
    grouped = blocks.groupBy(id_col).agg(parts.alias("_parts"))
    content = F.unhex(F.array_join(F.transform("_parts", lambda p: F.hex(p["b"])), ""))
    return grouped.select(id_col, content.alias("content"))


def md5_hex(content) -> Column:
    """Lower-case hex MD5 of a binary column."""
    return F.md5(_col(content))
