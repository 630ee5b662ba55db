"""How far the sources of each language differ in their words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty
from tagwise.session import materialize

# A term counts if at least so many documents of its language have it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Probabilities are whole numbers of this many parts, so that sums are exact.
PARTS = 1_000_000_000
# Added to each count, and pairs or counts that a task gathers before it passes them on.
PRIOR = 2
HELD_COUNTS = 500_000
HELD_PAIRS = 2_000_000

# Bytes of a term (ASCII letters in lower case, all beyond ASCII); others part terms.
TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text once per language: ``lang, text, sources``, the last an array of
    ``source, copies``. Null values count as empty.

    Copies fold into one row before each shuffle, so a large group of them costs
    one text a task. Texts are told apart by a 128-bit hash.
    """
    rows = docs.select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], text_or_empty().cast("binary").alias("text")
    ).withColumn("content", F.unhex(F.md5("text")))
    copies = rows.groupBy("lang", "content", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "content").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = rows.groupBy("lang", "content").agg(F.any_value("text").alias("text"))
    return texts.join(sources, ["lang", "content"]).select("lang", "text", "sources")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that have it, by language and
    source. Each text is split once, whatever its copies."""
    found: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> pa.RecordBatch:
        sizes = [len(counts) for counts, _ in found.values()]
        names = [pa.array(np.repeat([key[i] for key in found], sizes).tolist(), pa.string()) for i in range(2)]
        terms = pa.array([term for counts, _ in found.values() for term in counts], pa.binary()).cast(pa.string())
        n = pa.array([n for counts, _ in found.values() for n in counts.values()], pa.int64())
        docs = pa.array([docs[term] for counts, docs in found.values() for term in counts], pa.int64())
        found.clear()
        return pa.RecordBatch.from_arrays([*names, terms, n, docs], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"], batch["sources"].to_pylist()):
            terms = text.as_py().translate(TERM_BYTES).split()
            if len(sources) == 1 and sources[0]["copies"] == 1:
                counts, docs = found[lang, sources[0]["source"]]
                counts.update(terms)
                docs.update(set(terms))
                continue
            once = Counter(terms)
            for source in sources:
                counts, docs = found[lang, source["source"]]
                for term, n in once.items():
                    counts[term] += n * source["copies"]
                    docs[term] += source["copies"]
        if sum(len(counts) for counts, _ in found.values()) > HELD_COUNTS:
            yield rows()
    yield rows()


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, counts`` of terms in at least ``least_documents`` documents of
    the language; ``counts`` holds ``source, n`` for each source that has the term."""
    schema = "lang string, source string, term string, n long, docs long"
    return (
        distinct_texts(docs)
        .mapInArrow(_count_terms, schema)
        # Tasks have added up their own counts, so one shuffle serves both sums.
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_documents)
        .select("lang", "term", "counts")
    )


def share(count: str | Column, size: str) -> Column:
    """A term's smoothed share of all terms, in parts and at least 1; ``size`` is
    the smoothed sum of counts."""
    parts = (F.lit(count) if isinstance(count, int) else F.col(count)) + F.lit(PRIOR)
    wide = parts.cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, F.col(size).cast("decimal(20,0)"))


def distance(p, q):
    """The triangular discrimination of two shares, rounded down."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sources, what the terms that both have add to the distance
    beyond what each count adds against a source without the term."""
    number: dict[tuple, int] = {}
    keys, values, held = [], [], 0

    def sums() -> pa.RecordBatch:
        key, value = np.concatenate([*keys, np.zeros(0, int)]), np.concatenate([*values, np.zeros(0, int)])
        order = np.argsort(key, kind="stable")
        key, starts = np.unique(key[order], return_index=True)
        total = np.add.reduceat(value[order], starts) if len(key) else value
        names = list(number)
        left, right = [names[k >> 32] for k in key], [names[k & 0xFFFFFFFF] for k in key]
        columns = [[a[0] for a in left], [a[1] for a in left], [b[1] for b in right]]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns), pa.array(total, pa.int64())], ["lang", "source", "item", "value"]
        )

    for batch in batches:
        for lang, shares in zip(batch["lang"].to_pylist(), batch["shares"].to_pylist()):
            at = np.array([number.setdefault((lang, s["source"]), len(number)) for s in shares])
            p, absent = (np.array([s[name] for s in shares])[:, None] for name in ("p", "absent"))
            more = distance(p, p.T) - distance(p, absent.T) - distance(absent, p.T) + distance(absent, absent.T)
            apart = ~np.eye(len(at), dtype=bool)
            keys.append(((at[:, None] << 32) | at)[apart])
            values.append(more[apart])
            held += len(at) ** 2
            if held > HELD_PAIRS:
                yield sums()
                keys, values, held = [], [], 0
    yield sums()


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and each source's own terms.

    Returns ``lang, source, part, item, value, rank``. Part "pair" gives the
    distance to every other source of the language, summed over all kept terms;
    part "term" the up to ``top_terms`` terms that the source uses more than the
    language does and that set it apart the most. Ranks start at 1 with the
    greatest value; equal ones go by item. Null texts, languages and sources
    count as empty; repeated rows count again; other columns are ignored.

    Most terms lack in most sources. So a pair's sum is taken from the number of
    terms that neither has, each source's histogram of counts, and the terms
    that both have.
    """
    terms, _ = materialize(kept_terms(docs, least_documents), "source-terms")
    counts = terms.select(
        "lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["n"]).alias("total"),
        F.inline("counts"),
    )
    langs = terms.groupBy("lang").agg(
        F.count("*").alias("terms"),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["n"])).alias("lang_n"),
    )
    groups = (
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select(
            "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
            (F.coalesce("source_n", F.lit(0)) + PRIOR * F.coalesce("terms", F.lit(0))).alias("size"),
            (F.col("lang_n") + PRIOR * F.col("terms")).alias("lang_size"),
        )
        .withColumn("absent", F.when(F.col("terms") > 0, share(0, "size")).otherwise(F.lit(1)))
    )
    groups, _ = materialize(groups, "source-sizes")
    used = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "size"))

    own = used.withColumn("q", share("total", "lang_size")).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    neither = distance(F.col("absent"), F.col("item_absent"))
    apart = F.col("source") != F.col("item")
    start = groups.join(others, "lang").where(apart).select("lang", "source", "item", (F.col("terms") * neither).alias("value"))
    histogram = used.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("times"))
    alone = histogram.join(others, "lang").where(apart).groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (distance(F.col("p"), F.col("item_absent")) - neither)).alias("value")
    )
    both = (
        used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("shares"))
        .select("lang", "shares").mapInArrow(_shared_terms, "lang string, source string, item string, value long")
    )
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = start.union(alone).union(turned).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(own.withColumn("rank", rank).where(F.col("rank") <= top_terms))
