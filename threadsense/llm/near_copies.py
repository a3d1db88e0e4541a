"""Join texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

All n-grams stand in one global order, that of their hashes. Two similar texts
must share some of their first n-grams in that order; these lead to candidate
pairs. For the pairs, the order is cut into fragments, the common n-grams are
counted fragment by fragment, and the counts are summed for each pair.

Groups of near copies are not expanded into all pairs. Texts of like size that share an
n-gram are first compared with the most central one among them, which most of them are
similar to. That joins most groups. Hubs that were compared with all texts of their n-gram
are done with it, and n-grams whose other texts stand in one component are settled. Once
hubs settle little more, every open pair of texts from two components that shares enough
n-grams is compared, so no link between components stays unseen.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import small_batches
from threadsense.llm.components import connected_components
from threadsense.llm.staging import stored
from threadsense.llm.words import WordHasher, as_bytes, mix, ngrams

FRAGMENTS = 8


def ngram_sets(texts: list[bytes], hasher: WordHasher, n: int):
    """The distinct n-grams of each text in the global order."""
    words, bounds = hasher.words(texts)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield np.unique(ngrams(words[a:b], n).view(np.int64))


def set_code(ngram_set: np.ndarray) -> int:
    """One number for a set, whatever text it comes from."""
    mixed = mix(ngram_set.view(np.uint64))
    return int(mix(np.array([mixed.sum() + np.uint64(len(mixed))], np.uint64)).view(np.int64)[0])


def _summaries(docs: DataFrame, percent: int, n: int) -> DataFrame:
    """``id``, set ``code``, ``size``, and the set's first n-grams: ``keys``, of which similar sets share ``least`` or more.

    A set keeps (100 - percent) % of its n-grams and ``least`` more. A task gives the keys of equal sets only once.
    """
    def run(batches):
        hasher, seen = WordHasher(), set()
        for batch in small_batches(batches, "text"):
            codes, sizes, leasts, keys = [], [], [], []
            for grams in ngram_sets(as_bytes(batch.column("text")), hasher, n):
                size, code = len(grams), set_code(grams)
                least = max(1, -(-size // 20))
                codes.append(code)
                sizes.append(size)
                leasts.append(least)
                keys.append(None if code in seen else grams[:size - -(-size * percent // 100) + least])
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(code)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(codes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(leasts, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "code", "size", "least", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, code long, size long, least long, keys array<long>")


def _shared_keys(entries: DataFrame) -> DataFrame:
    """``key, code, size, pull, ahead``: the rarer keys of sets that may have a partner, from entries with ``least`` too.

    ``ahead`` counts the set's shared keys from this one on, the rarest first.

    Similar sets share ``least`` keys at least. So one of them is left
    even if each set gives up its ``least`` - 1 most frequent keys, which keeps passages that many
    texts hold from bringing them together. Sets with fewer shared keys have no partner.
    """
    shared = (entries.groupBy("key").agg(F.count("*").alias("heat"), F.min("code").alias("a"), F.max("code").alias("b"))
              .where("a < b").select("key", "heat"))
    own = (entries.join(shared, "key").groupBy("code")
           .agg(F.sort_array(F.collect_set(F.struct("heat", "key"))).alias("keys"), F.max("least").alias("least"), F.max("size").alias("size"),
                F.sum("heat").alias("pull"))  # the set with the most shared keys is the likeliest centre of a group
           .where(F.size("keys") >= F.col("least")))
    kept = own.select("code", "size", "pull", F.size("keys").alias("n"),
                      F.posexplode(F.slice("keys", F.lit(1), (F.size("keys") - F.col("least") + 1).cast("int"))).alias("place", "k"))
    return stored(kept.select("code", "size", "pull", F.col("k.key").alias("key"), (F.col("n") - F.col("place")).alias("ahead")), "shared-ngrams")


def _banded(kept: DataFrame, percent: int) -> DataFrame:
    """Each entry in two ``band``s of sizes, so that any two sets of like size (see ``_like_size``) share one."""
    band = F.floor(F.log("size") / math.log(100 / percent)) if percent < 100 else F.col("size")
    return kept.withColumn("band", F.explode(F.array(band, band + 1) if percent < 100 else F.array(band)))


def _like_size(a: str, b: str, percent: int):
    """Whether sets of these sizes can be similar: the smaller one may be all that they have in common."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _pairs(joined: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of like size from ``x``, ``y`` and their sizes."""
    return (joined.where("x <> y").where(_like_size("x_size", "y_size", percent))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``linked``."""
    one, other = (sets.select(F.col("code").alias(end), F.col("size").alias(f"{end}_size"), "fragment", F.col("grams").alias(f"{end}_grams"))
                  for end in ("a", "b"))
    parts = (pairs.join(one, "a").join(other, ["b", "fragment"])
             .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("common")))
    sums = parts.groupBy("a", "b", "a_size", "b_size").agg(F.sum("common").alias("common"))
    union = F.col("a_size") + F.col("b_size") - F.col("common")
    return sums.select("a", "b", (F.col("common") * 100 >= union * percent).alias("linked"))


def _unsettled(entries: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Entries of keys that two components share, with their ``root`` and whether it is ``main``, the key's largest component."""
    if roots is None:
        entries = entries.withColumn("root", F.col("code"))
    else:
        entries = entries.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    parts = entries.groupBy("band", "key", "root").agg(F.count("*").alias("n"))
    shared = parts.groupBy("band", "key").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    return (entries.join(shared.select("band", "key", F.col("most.root").alias("most")), ["band", "key"])
            .withColumn("main", F.col("root") == F.col("most")).drop("most"))


def _open_pairs(entries: DataFrame) -> int:
    """How many pairs of an entry outside its key's largest component and any other entry there are."""
    keys = entries.groupBy("band", "key").agg(F.count("*").alias("n"), F.count_if(~F.col("main")).alias("minor"))
    return keys.agg(F.sum(F.col("n") * F.col("minor"))).first()[0] or 0


def _links(kept: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """``node`` and ``root`` of all sets that are linked with another, from the keys ``kept``; None if there are none."""
    few = kept.count()
    entries = _banded(kept, percent).withColumn("root", F.col("code"))
    seen = links = roots = None
    still_open, last = math.inf, False
    while True:
        if last:
            others = entries.where("not main")
        else:
            others = (entries.groupBy("band", "key").agg(F.max(F.struct("pull", "code", "size", "root", "ahead")).alias("hub"), F.count("*").alias("n"))
                      .where("n > 1").select("band", "key", "hub.*"))
        others = others.select("band", "key", F.col("code").alias("x"), F.col("size").alias("x_size"), F.col("root").alias("x_root"),
                               F.col("ahead").alias("x_ahead"))
        joined = entries.withColumnsRenamed({"code": "y", "size": "y_size"}).join(others, ["band", "key"])
        across = joined.where("root <> x_root")
        if last:  # from the rarest key that two similar sets share on, both hold all that they have in common
            across = across.where(F.least("ahead", "x_ahead") * (100 + percent) >= (F.col("x_size") + F.col("y_size")) * percent)
        pairs = _pairs(across, percent)
        pairs = stored(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "pairs")
        compared = stored(_compare(pairs, sets, percent), "compared")
        seen = pairs if seen is None else seen.unionAll(pairs)
        found = compared.where("linked").select("a", "b")
        more = not found.isEmpty()
        if more:
            links = found if links is None else links.unionAll(found)
            roots = stored(connected_components(links), "components")
        if last:
            return roots
        rest = joined.where("x <> y").select("band", "key", F.col("y").alias("code"), F.col("y_size").alias("size"), "pull", "ahead")
        entries = stored(_unsettled(rest, roots), "open-ngrams")
        before, still_open = still_open, _open_pairs(entries)
        last = not more or still_open <= few or 2 * still_open > before


def near_copy_components(df: DataFrame, percent: int = 80, n: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with an id: the id, ``n_shingles`` (its set's size) and ``component_id``.

    Words lie between ASCII white space, A-Z in lower case; a text with fewer than
    ``n`` words has one n-gram, all of it. Two texts are linked when their sets have
    ``percent`` % of their union in common; ``component_id`` is the smallest id reachable
    by links. Texts without words, null ones too, are linked with nothing. Repeated rows
    are returned each. Rows without an id are left out. Other columns are ignored.
    """
    docs = (df.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")))
    rows = stored(_summaries(docs, percent, n), "ngram-sets")
    classes = rows.where("size > 0").groupBy("code").agg(F.min("id").alias("id"))
    first = _shared_keys(rows.select("code", "size", "least", F.explode("keys").alias("key")))

    # The whole sets of the texts that have a partner to be compared with, one text for each set.
    common = first.groupBy("key").agg(F.min("code").alias("a"), F.max("code").alias("b")).where("a < b").select("key")
    wanted = first.join(common, "key", "left_semi").select("code").distinct()
    chosen = docs.join(classes.join(wanted, "code").select("id").distinct(), "id")
    sets = stored(_fragments(chosen, n).dropDuplicates(["code", "fragment"]), "fragments")

    # Among these, whole sets tell more than first n-grams: a text whose n-grams are too often its own has no partner.
    least = F.ceil(F.col("size") * percent / 100)
    roots = _links(_shared_keys(sets.select("code", "size", least.alias("least"), F.explode("grams").alias("key"))), sets, percent)
    own = classes.withColumn("root", F.col("code"))
    if roots is not None:
        own = classes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = own.groupBy("root").agg(F.min("id").alias("component_id"))
    joined = own.join(least, "root").select("code", "component_id")
    # Equal sets may be a third of all rows: join them on their code and the skewed side is split.
    return rows.select("id", "code", "size").join(joined, "code", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _fragments(docs: DataFrame, n: int) -> DataFrame:
    """The sets cut at the same places of the global order, a row for each fragment."""
    def run(batches):
        hasher = WordHasher()
        cuts = np.linspace(-2.0 ** 63, 2.0 ** 63, FRAGMENTS + 1)[1:-1].astype(np.int64)
        for batch in small_batches(batches, "text"):
            rows = [(set_code(grams), len(grams), k, part) for grams in ngram_sets(as_bytes(batch.column("text")), hasher, n)
                    for k, part in enumerate(np.split(grams, np.searchsorted(grams, cuts)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)],
                names=["code", "size", "fragment", "grams"])

    return docs.select("text").mapInArrow(run, "code long, size long, fragment int, grams array<long>")
