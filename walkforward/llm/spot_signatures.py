"""Document fingerprints from chains of content words behind common words.

Boilerplate and navigation hold few common words, running text holds many.  So
a text is described by short chains of content words that each follow a common
word; the set of the chains' hashes is the fingerprint.  All of it is built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.llm.columns import unused_name

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was
we were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nicht sich sie
sind und von war wie wir zu zum zur
au aux avec ce cette dans de du elle en est et il la le les leur mais nous ou par pas pour qui que sa se son sont sur un une vous
al como con del el era fue las lo los más no o para pero por su sus una uno y
""".split()

#: Content words in a chain.
CHAIN = 3

#: A stretch of more words than this without a common word is described from every word.
REACH = 4


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the sorted distinct 32-bit hashes of the text's chains in column ``name``.

    A chain is the next ``CHAIN`` content words from one that follows a common
    word, or that has none among the ``REACH`` words before it (lists, tables,
    other languages).  Words are runs of letters and digits in lower case.  A
    text of common words alone has the hash of its whole sequence; a missing
    or blank text has an empty array.  A column called ``name`` is replaced;
    all others stay as they are.
    """
    each_word, content_words = unused_name(rows, "_words"), unused_name(rows, "_content")

    def common(at: Column) -> Column:
        return F.coalesce(F.get(each_word, at) == 0, F.lit(False))

    def follows(at: Column) -> Column:
        near = at == 0
        for back in range(1, REACH + 1):
            near = near | common(at - back)
        return (at == 0) | common(at - 1) | ~near

    # Common words are 0.  Then content words are odd where a chain starts, else even.
    words = F.transform(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"),
                        lambda w: F.when(w.isin(["", *COMMON_WORDS]), F.lit(0)).otherwise(F.xxhash64(w)))
    content = F.transform(each_word, lambda w, at: F.when(w != 0, w.bitwiseAND(F.lit(-2)) + follows(at).cast("long")).otherwise(0))
    chains = F.transform(content_words, lambda w, at: F.when(
        w.bitwiseAND(F.lit(1)) == 1, F.hash(*[F.shiftright(F.get(content_words, at + k), 1) for k in range(CHAIN)])))
    whole = F.when(F.col(text_col).rlike(r"\S"), F.array(F.hash(F.lower(text_col)))).otherwise(F.array().cast("array<int>"))
    return (rows.withColumn(each_word, words)
            .withColumn(content_words, F.filter(content, lambda w: w != 0))
            .withColumn(name, F.when(F.size(content_words) > 0, F.sort_array(F.array_distinct(F.array_compact(chains)))).otherwise(whole))
            .drop(each_word, content_words))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as one string of 8 hexadecimal digits for each hash; equal texts have equal strings."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Shared part of the union of two fingerprints, 0 to 1.

    The shorter set's share of the longer bounds it; where that is below
    ``at_least`` the sets are not compared and the likeness is 0.  Two empty
    fingerprints are alike.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, 1.0).when((shorter == 0) | (shorter < longer * at_least), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))
