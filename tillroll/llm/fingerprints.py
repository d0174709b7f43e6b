"""I-Match fingerprints: hashes of the terms that tell documents apart.

Very common terms say nothing about a text, and very rare ones are mostly noise. The
lexicon keeps the terms whose share of documents lies in a band between. A few
dozen random subsets are drawn from it, and a fingerprint has one hash for each
subset: of the text's distinct terms in it, sorted. An edit leaves the hashes of
some subsets as they are, so the share of equal hashes tells how alike two texts
are. Subsets come in several sizes: a few terms of a short text are in a large
one, and a few of a long text in a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound, word_hashes

#: Least and greatest share of documents that hold a term of the lexicon.
RARE, COMMON = 0.005, 0.25
#: Lexicon subsets: so many, each with one term in so many. At most 256 in all.
SUBSETS = ((32, 32), (32, 128), (16, 512))


def fit_lexicon(docs: DataFrame, text_column: str = "text", rare: float = RARE, common: float = COMMON) -> list[int]:
    """Hashes of the terms that between ``rare`` and ``common`` times all rows hold, counted over every row.

    At most (mean number of distinct terms of a text) / ``rare`` terms can be so
    frequent, however large the corpus, so the list is small enough for any task.
    """
    rows = docs.count()
    terms = docs.select(F.explode(F.array_distinct(word_hashes(F.col(text_column)))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return sorted(r["term"] for r in counts.where(F.col("n").between(rare * rows, common * rows)).select("term").collect())


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """Fingerprint of a text: for each subset it has terms of, the subset's number and their hash.

    Equal texts have equal fingerprints. A text none of whose terms is in the
    lexicon is told by all its terms; a null or empty one has none.
    """
    def placed(t: Column) -> Column:
        """The subsets that have the term, one of each size at most."""
        numbers, first = [], 0
        for size, (count, share) in enumerate(SUBSETS):
            number = F.pmod(F.xxhash64(t, F.lit(size)), F.lit(share))
            numbers.append(F.when(number < count, F.struct((number + first).alias("subset"), t.alias("term"))))
            first += count
        return F.array_compact(F.array(*numbers))

    none = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"),
                    F.array().cast("array<string>").alias("out"))
    # A leading 1 keeps the zeros of the subset's two and the hash's three hexadecimal digits.
    code = lambda acc: F.right(F.hex((1 << 20) + acc["subset"] * 4096 + acc["hash"].bitwiseAND(4095)), F.lit(5))
    closed = lambda acc: F.when(acc["subset"] < 0, acc["out"]).otherwise(F.concat(acc["out"], F.array(code(acc))))

    def add(acc: Column, p: Column) -> Column:
        same = acc["subset"] == p["subset"]
        return F.struct(p["subset"].alias("subset"), F.xxhash64(F.when(same, acc["hash"]), p["term"]).alias("hash"),
                        F.when(same, acc["out"]).otherwise(closed(acc)).alias("out"))

    def told(terms: Column) -> Column:
        known = F.filter(terms, lambda t: t.isin(lexicon))
        chosen = bound(known, lambda k: F.when(F.size(k) > 0, k).otherwise(terms))
        return F.aggregate(F.sort_array(F.flatten(F.transform(chosen, placed))), none, add, closed)

    return F.array_join(bound(F.array_distinct(word_hashes(text)), told), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term; 1 for equal fingerprints."""
    subsets = lambda x: F.transform(F.split(x, " "), lambda code: F.left(code, F.lit(2)))
    equal = F.size(F.array_intersect(F.split(a, " "), F.split(b, " ")))
    return F.when(a == b, 1.0).otherwise(equal / F.size(F.array_union(subsets(a), subsets(b))))
