"""Join documents whose sets of word n-grams are similar, by prefixes under several token orders.

A set's prefix under some order of all tokens is so long that two sets of the wanted Jaccard
similarity must share a token of it. Documents meet by a token shared under the first order,
from rare to frequent; a pair goes on only if it also shares prefix tokens under two further,
random orders. What is left is compared exactly.

For the first order, documents are counted for a fixed share of all tokens, the same in every
document. These come first, so that a document made mostly of text of its own has a prefix
that no other document can meet, and a passage that many hold brings none of them together.

Equal sets are joined first. A token's documents are compared with two of their number, which
gathers a large group of near copies without its pairs; only documents that are still in
different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import stored
from tallyroom.llm.components import components
from tallyroom.llm.texthash import ASCII_LOWER, mixed, shingles, slices, words

_IN_WORD = ~np.isin(ASCII_LOWER, [9, 10, 11, 12, 13, 32])
#: Ids up to this number are sent to every executor (8 bytes each).
BROADCAST_IDS = 1_000_000
#: Wide sketches of up to this many numbers go along with each token that documents may meet by.
WIDE_LONGS = 64
_SKETCH = ["s0", "s1", "s2", "s3"]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, data, ends in slices(batch["text"]):
        yield from shingles(*words(ASCII_LOWER[data], ends, _IN_WORD), size, len(ends) - 1)


def _prefix_length(n: int, per_cent: int) -> int:
    return n + per_cent * n // -100 + 1 if n else 0


def _last_counted(per_cent: int) -> int:
    """The largest token whose documents are counted: a quarter more than prefixes need."""
    return -2**63 + min(2**64 * 5 * (100 - per_cent) // 400, 2**64 - 1)


def _sketch(found: np.ndarray, bits: int = 256) -> np.ndarray:
    """`bits` bits, each the parity of the tokens that fall on it: equal sets differ in none."""
    odd = np.bincount((mixed(found.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(texts: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Per document: set size, two hashes of the set, a short sketch and one of at least a bit for each token;
    `first`, the tokens that its prefix can hold, and `spare`, how many more these are than the prefix."""
    last = _last_counted(per_cent)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_of, whole, sketch, wide, first, spare = [], [], [], [], [], []
            for found in _sets(batch, size):
                length = _prefix_length(len(found), per_cent)
                held = max(length, int(np.searchsorted(found, last, "right")))
                size_of.append(len(found))
                whole.append((int(found.sum()), int(mixed(found.view(np.uint64)).view(np.int64).sum())))
                sketch.append(_sketch(found))
                wide.append(_sketch(found, max(256, 1 << len(found).bit_length())))
                first.append(found[:held])
                spare.append(held - length)
            a, b = np.array(whole, np.int64).reshape(-1, 2).T
            bits = np.array(sketch, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size_of, pa.int64()), pa.array(a), pa.array(b), *map(pa.array, bits),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (wide, first)), pa.array(spare, pa.int32())],
                ["id", "n", "h1", "h2", *_SKETCH, "wide", "first", "spare"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, n bigint, h1 bigint, h2 bigint, {', '.join(f'{s} bigint' for s in _SKETCH)}, "
                                  "wide array<bigint>, first array<bigint>, spare int")


def shared_prefixes(signed: DataFrame, per_cent: int) -> DataFrame:
    """(id, token) for the tokens in each document's prefix that other documents hold too.

    The order is: counted tokens by their number of documents, then all others. Tokens of one
    document come first and meet nobody, so only their number matters.
    """
    rows = signed.select("id", "spare", F.explode("first").alias("token"))
    held = rows.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    docs = F.when(F.col("token") <= _last_counted(per_cent), F.col("docs")).otherwise(2**62)
    ordered = rows.join(held, "token").groupBy("id", "spare").agg(F.sort_array(F.collect_list(F.struct(docs.alias("docs"), "token"))).alias("held"))
    prefix = F.slice("held", F.lit(1), F.greatest(F.size("held") - F.col("spare"), F.lit(0)))
    return ordered.select("id", F.explode(prefix.getField("token")).alias("token"))


def token_sets(texts: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Per document its tokens, and prefixes under two random orders."""

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch, size))
            orders = [[tokens[np.argsort(mixed(tokens.view(np.uint64) + np.uint64(seed)))[:_prefix_length(len(tokens), per_cent)]]
                       for tokens in found] for seed in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(x, pa.list_(pa.int64())) for x in (found, *orders))],
                                             ["id", "tokens", "second", "third"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(prefixes, f"id {kind}, tokens array<bigint>, second array<bigint>, third array<bigint>")


def _differ_little(bits: Column, sizes: Column, per_cent: int) -> Column:
    """Whether sets whose sketches differ in `bits` can be similar.

    Similar sets differ in at most (100 - p) / (100 + p) of their sizes' sum, and each token in
    which they differ changes one bit.
    """
    return bits * (100 + per_cent) <= sizes * (100 - per_cent)


def _near(a: str, b: str, per_cent: int) -> Column:
    """Whether sizes and sketches of two documents allow the similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    return (100 * F.least(n, m) >= per_cent * F.greatest(n, m)) & _differ_little(bits, n + m, per_cent)


def _with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs (a, b) with the facts about both documents, as of_a and of_b."""
    columns = F.struct(*[c for c in facts.columns if c != "id"])
    for x in "ab":
        pairs = pairs.join(facts.select(F.col("id").alias(x), columns.alias(f"of_{x}")), x)
    return pairs


def _folded(sketch: Column, other: Column) -> Column:
    """`sketch`, brought to the length of `other` if that has half as many bits.

    Sets whose sketches still differ in length then get no count of bits, and are compared without.
    """
    half = F.size(other)
    return F.when(F.size(sketch) > half, F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half),
                                                    lambda v, w: v.bitwiseXOR(w))).otherwise(sketch)


def _near_wide(a: str, b: str, per_cent: int) -> Column:
    """Whether the wide sketches of two documents allow the similarity; true where one has none."""
    one, other = F.col(f"{a}.wide"), F.col(f"{b}.wide")
    bits = F.aggregate(F.zip_with(_folded(one, other), _folded(other, one), lambda v, w: F.bit_count(v.bitwiseXOR(w))),
                       F.lit(0), lambda n, k: n + k)
    return F.coalesce(_differ_little(bits, F.col(f"{a}.n") + F.col(f"{b}.n"), per_cent), F.lit(True))


def _links(pairs: DataFrame, signed: DataFrame, texts: DataFrame, size: int, per_cent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes meet under the further orders and whose sets are similar."""
    close = stored(_with_both(pairs.distinct(), signed.select("id", "n", "wide")).where(_near_wide("of_a", "of_b", per_cent)).select("a", "b"))
    # Whole sets are large, so only documents that still have a partner get theirs.
    ids = stored(close.select(F.col("a").alias("id")).union(close.select("b")).distinct())
    few = ids.count() <= BROADCAST_IDS
    sets = stored(token_sets(texts.join(F.broadcast(ids) if few else ids, "id", "left_semi"), size, per_cent)
                  .withColumn("n", F.size("tokens")))
    met = F.arrays_overlap("of_a.second", "of_b.second") & F.arrays_overlap("of_a.third", "of_b.third")
    close = stored(_with_both(close, sets.select("id", "second", "third")).where(met).select("a", "b"))
    both = F.size(F.array_intersect("of_a.tokens", "of_b.tokens"))
    return stored(_with_both(close, sets.select("id", "n", "tokens"))
                  .where(100 * both >= per_cent * (F.col("of_a.n") + F.col("of_b.n") - both)).select("a", "b"))


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words_per_token: int = 5,
                      per_cent: int = 80) -> DataFrame:
    """Per row of `docs`: its id, n_shingles and component_id.

    Words are parted by white space, A-Z lower-cased. Two documents are linked when their sets of
    `words_per_token` words in a row have at least `per_cent` % of their union in common;
    component_id is the smallest id reachable by links. Texts with fewer words have one n-gram,
    null and blank texts none and no links. Rows without an id have no component.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    options = (words_per_token, per_cent)
    signed = stored(signatures(texts, *options))
    whole = ["n", "h1", "h2"]
    classes = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy(*whole).agg(F.min("id").alias("first_id")))
    copies = stored(signed.where("n > 0").select("id").join(classes.select(F.col("first_id").alias("id")), "id", "left_anti"))
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    firsts = signed.where("n > 0 AND id IS NOT NULL").join(copies, "id", "left_anti")
    rows = stored(shared_prefixes(firsts, per_cent))
    shared = stored(rows.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"))
    met = stored(rows.join(shared, "token"))
    facts = firsts.select("id", F.struct("n", *_SKETCH).alias("x"))

    stars = met.select(F.col("low").alias("a"), F.col("id").alias("b")).union(met.select("id", "high")).where("a < b").distinct()
    stars = (stars.join(facts.select(F.col("id").alias("a"), F.col("x").alias("xa")), "a")
             .join(facts.select(F.col("id").alias("b"), F.col("x").alias("xb")), "b").where(_near("xa", "xb", per_cent)))
    links = _links(stars.select("a", "b"), signed, texts, *options)

    labels = components(links)
    # Short sketches can't tell long documents apart, and each pair meets at every token of a shared passage.
    wide = F.when(F.size("wide") <= WIDE_LONGS, F.col("wide")).alias("wide")
    facts = firsts.select("id", F.struct("n", *_SKETCH, wide).alias("x"))
    left = (met.select("token", "id").join(facts, "id").join(labels, "id", "left")
            .select("token", "id", "x", F.coalesce("component", "id").alias("component")))
    apart = left.groupBy("token").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("token")
    left = stored(left.join(apart, "token", "left_semi"))
    one, other = (left.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "x", "component"))) for x in "ab")
    pairs = one.join(other, (one["token"] == other["token"]) & (F.col("id_a") < F.col("id_b"))
                     & (F.col("component_a") != F.col("component_b")) & _near("x_a", "x_b", per_cent)
                     & _near_wide("x_a", "x_b", per_cent))
    more = _links(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), signed, texts, *options)

    labels = components(links.union(more)).withColumnRenamed("id", "first_id")
    classes = classes.join(labels, "first_id", "left").select(*whole, F.coalesce("component", "first_id").alias("class"))
    out = signed.select("id", *whole).join(classes, whole, "left")
    return out.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                      F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("component_id"))
