"""Short fingerprints of documents that tell how alike two texts are.

One-permutation MinHash: each group of five words is hashed once, the hash's
top bits choose one of 128 bins, and a bin keeps its smallest hash.  Empty bins
borrow from a filled one that a hash of both bin numbers chooses (optimal
densification), so two texts with the same filled bins borrow alike.  Of each
bin only the low eight bits are stored; as those agree by chance once in 256
times, the likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words hashed together.
SHINGLE = 5
#: Bins of a fingerprint: a power of two.
BINS = 128
#: Values that the stored low-order bits can take.
LOW = 256


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of a text column: two hexadecimal digits for each bin.

    A text of fewer than five words counts as one group of all its words.  Null
    texts and texts without words have an empty fingerprint.  Equal texts have
    equal fingerprints.  A column of the given name is replaced; rows stay as
    they are.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    step = docs.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("__words") - (SHINGLE - 1), F.lit(1)))
    step = step.withColumn("__sorted", F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, SHINGLE)))))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - (BINS.bit_length() - 1)).cast("int")
    first = F.filter("__sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("__sorted", i - 1))))
    step = step.withColumn("__least", first)
    step = step.withColumns({"__bins": F.transform("__least", bin_of), "__low": F.transform("__least", lambda h: F.pmod(h, F.lit(LOW)))})
    digits = F.array(*[F.lit(f"{i:02x}") for i in range(LOW)])

    def stored(b: Column) -> Column:
        own = F.array_position("__bins", b).cast("int")
        borrowed = F.array_min(F.transform("__bins", lambda at, i: F.hash(b, at).cast("long") * LOW + F.get("__low", i)))
        return F.get(digits, F.when(own > 0, F.get("__low", own - 1)).otherwise(F.pmod(borrowed, F.lit(LOW))).cast("int"))

    packed = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), stored), "")
    return step.withColumn(name, F.when(F.size("__words") > 0, packed).otherwise("")).drop("__words", "__sorted", "__least", "__bins", "__low")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of word groups that two texts have in common, 0 to 1.

    Two empty fingerprints are alike (1); an empty and another one are not (0).
    """
    same = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0),
                       lambda n, i: n + F.when(F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2)), 1).otherwise(0))
    corrected = (same / F.lit(float(BINS)) - 1 / LOW) / (1 - 1 / LOW)
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), corrected))
