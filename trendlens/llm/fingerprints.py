"""Document fingerprints whose agreement estimates how alike two texts are.

A text is a bag of words; a word weighs as often as it occurs.  Consistent weighted
sampling draws, for every sample and word, a step and an offset (gamma and uniform
variables fixed by the word) and keeps the word with the least value.  Two texts
keep the same draw with probability equal to their generalised Jaccard similarity,
the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
BLANKS = r"[\x20\x09-\x0D]+"
_BLANK = " \t\n\v\f\r"
_DIGITS = 4


def draws(word: Column, sample: int) -> tuple[Column, Column, Column]:
    """Step r ~ Gamma(2,1), ln of c ~ Gamma(2,1) and offset b ~ U(0,1), fixed by the word's hash and the sample."""
    def mixed(name: str) -> Column:
        return F.xxhash64(word.bitwiseXOR(F.xxhash64(F.lit(f"{name} {sample}"))))

    def gamma(name: str) -> Column:
        bits = mixed(name)
        return -F.log((F.shiftrightunsigned(bits, 32) + F.lit(0.5)) * (bits.bitwiseAND(F.lit(2**32 - 1)) + F.lit(0.5)) * F.lit(2.0**-64))

    return gamma("r"), F.log(gamma("c")), (F.shiftrightunsigned(mixed("b"), 12) + F.lit(0.5)) * F.lit(2.0**-52)


def fingerprint_texts(docs: DataFrame, key: str, texts: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``key`` and, for each entry ``column: name`` of ``texts``, the fingerprint of ``column`` as ``name``.

    A fingerprint is a text of four hex digits per sample.  Equal texts have equal
    fingerprints, and blanks around a text change nothing.  A null or blank text counts as empty, which is alike
    only to texts without words.  Repeated rows are fingerprinted each.  Input that is
    already partitioned by ``key`` is not shuffled again.
    """
    listed = F.array(*[F.btrim(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(_BLANK)) for c in texts])
    rows = docs.select(F.col(key), F.monotonically_increasing_id().alias("row"), listed.alias("texts"))
    each = rows.select(key, "row", F.posexplode("texts").alias("which", "text"))
    words = each.select(key, "row", "which", F.explode(F.split(F.lower("text"), BLANKS)).alias("word"))
    times = [F.count(F.when(F.col("which") == i, 1)) for i in range(len(texts))]
    counts = words.groupBy(key, "row", F.xxhash64("word").alias("hash")).agg(F.array(*times).alias("times"))
    # A word that all texts have equally often is drawn for once; it belongs to part -1.
    same = F.array_min("times") == F.array_max("times")
    own = F.array(*[F.struct(F.lit(i).alias("part"), F.col("times")[i].alias("n")) for i in range(len(texts))])
    shared = F.array(F.struct(F.lit(-1).alias("part"), F.col("times")[0].alias("n")))
    parts = counts.select(key, "row", "hash", F.inline(F.when(same, shared).otherwise(own))).where("n > 0")
    weights = parts.select(key, "row", "part", "hash", F.log(F.col("n").cast("double")).alias("w"))
    least = []
    for i in range(samples):
        r, c, b = draws(F.col("hash"), i)
        least.append(F.min(c - r * (F.floor(F.col("w") / r + b) - b + 1)).alias(f"s{i}"))
    drawn = weights.groupBy(key, "row", "part").agg(*least).select(key, "row", "part", F.array(*[f"s{i}" for i in range(samples)]).alias("draws"))
    of = lambda part: F.max(F.when(F.col("part") == part, F.col("draws")))
    every = drawn.groupBy(key, "row").agg(of(-1).alias("all"), *[of(i).alias(f"own{i}") for i in range(len(texts))])
    digits = lambda s: F.lpad(F.hex(F.pmod(F.xxhash64(s), F.lit(16**_DIGITS))), _DIGITS, "0")
    signature = lambda i: F.coalesce(F.zip_with("all", f"own{i}", lambda x, y: F.least(x, y)), F.col("all"), F.col(f"own{i}"))
    return every.select(key, *[F.array_join(F.transform(signature(i), digits), "").alias(name) for i, name in enumerate(texts.values())])


def likeness(one: str, other: str, samples: int = SAMPLES) -> Column:
    """Share of samples on which two fingerprints agree (0 to 1)."""
    same = lambda i: F.substring(one, i * _DIGITS + 1, _DIGITS) == F.substring(other, i * _DIGITS + 1, _DIGITS)
    return sum((same(i).cast("double") for i in range(samples)), F.lit(0.0)) / samples
