"""Link strings at edit distance 1 without pairwise comparison.

Each string is bucketed by itself and by each of its single-character deletion variants. Within a
bucket, strings with the same deleted position differ by a substitution, and all differ from the
bucket's key string by an insertion. Every pair at distance 1 shares at least one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.runtime import get_shuffle_partitions

# Buckets are keyed by two independent 64-bit hashes to make collisions negligible.
_HASH_SEEDS = {"key_1": 1, "key_2": 2}


def find_one_edit_links(texts_df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between ``node`` IDs whose ``text`` is at edit distance 1.

    The ``text`` values must be distinct. Strings that are all one edit from each other are linked
    as a star rather than pairwise, which yields the same connected components.
    """
    bucket_keys = ", ".join(_HASH_SEEDS)
    candidates_df = (
        _hash_deletion_variants(texts_df)
        .selectExpr(
            "*",
            f"min(node) OVER (PARTITION BY {bucket_keys}) AS lowest",
            f"max(node) OVER (PARTITION BY {bucket_keys}) AS highest",
            f"min(if(deleted IS NULL, node, NULL)) OVER (PARTITION BY {bucket_keys}) AS whole",
        )
        .filter("lowest < highest")
    )
    hub_expr = f"coalesce(whole, min(node) OVER (PARTITION BY {bucket_keys}, deleted))"
    return candidates_df.selectExpr("node AS a", f"{hub_expr} AS b").filter("a != b")


def _hash_deletion_variants(texts_df: DataFrame) -> DataFrame:
    """Hash each string and its deletion variants, with the removed position in ``deleted``.

    A string's hash is the XOR of its (character, position) hashes. A deletion keeps the earlier
    positions and shifts the later ones, so cumulative XORs give all hashes in time linear in the
    string's length. Building the variants explicitly would take quadratic time.
    """
    # The trailing null represents the original string, with no deletion.
    chars_expr = "array_append(array_remove(split(text, ''), ''), NULL)"
    chars_df = texts_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "node"
    ).selectExpr("node", f"posexplode({chars_expr}) AS (position, character)")
    window_prefix = (
        "PARTITION BY node ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )

    def build_key_expr(name: str, seed: int) -> str:
        char_hash, shifted_hash = (
            f"if(character IS NULL, 0L, xxhash64({seed}, character, position - {shift}))"
            for shift in (0, 1)
        )
        return f"""bit_xor({shifted_hash}) OVER ({window_prefix} UNBOUNDED FOLLOWING)
                   ^ bit_xor({char_hash} ^ {shifted_hash}) OVER ({window_prefix} CURRENT ROW) ^ {char_hash} AS {name}"""

    key_exprs = (build_key_expr(name, seed) for name, seed in _HASH_SEEDS.items())
    return chars_df.selectExpr(
        "node", "if(character IS NULL, NULL, position) AS deleted", *key_exprs
    )
