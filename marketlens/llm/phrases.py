"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined as in Toivonen's algorithm. A sample of the documents proposes them. A full
pass then counts, exactly, every phrase whose two longest parts were proposed: the proposals
and their negative border. When some of the border turns out to be frequent, phrases built on it
may be frequent too, so another full pass counts those, until nothing new is found. No phrase is
counted in two passes, and the sample decides only how much is left for later ones.

Tasks know the frequent phrases as a bit array of fixed size. A false hit there counts a phrase that
is not frequent, which its count then shows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, stage
from marketlens.session import ship_package

BITS = 1 << 27
SAMPLE = 1 / 32
CHARS_AT_ONCE = 6_000_000
END = "\n"  # stands between the pieces of a text

_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
    b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n\n",
)


def words_of(texts: Iterable[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of some texts, in lower case (A-Z only), with ``END`` after each piece, as numbers
    in an array of the distinct words."""
    folded = "\n".join([*texts, ""]).encode().translate(_FOLD).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([folded.decode()]), " ").flatten().dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    return ids[ids != words.dictionary.index("").as_py()], words.dictionary


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text, 42)  # as Spark's xxhash64


def _turn(x: np.ndarray) -> np.ndarray:
    return x << np.uint64(7) | x >> np.uint64(57)


def phrase_bits(phrases: DataFrame) -> np.ndarray:
    """The bit array of some phrases (lang, phrase), put together by Spark."""
    turned = "shiftleft(h, 7) | shiftrightunsigned(h, 57)"
    place = F.expr(f"(aggregate(split(phrase, ' '), xxhash64(lang), (h, word) -> ({turned}) ^ xxhash64(word)) & {BITS - 1}) + 1")
    parts = phrases.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    bits = np.zeros(BITS // 8, np.uint8)
    for part, data in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        bits[(part - 1) * len(data) : part * len(data)] = np.frombuffer(data, np.uint8)
    return bits


def _allowed(hashes: list[np.ndarray], bits: np.ndarray) -> list[np.ndarray]:
    """For each phrase length from 2 on, at which words a phrase starts whose two longest parts are in ``bits``."""
    inside, out = _has(bits, hashes[0]), []
    for phrase in hashes[1:]:
        both = inside[:-1] & inside[1:]
        out.append(both)
        inside = both & _has(bits, phrase)
    return out


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count(lang: str, texts: list[str], longest: int, bits: np.ndarray | None, before: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and their counts in some texts of a language: all phrases if ``bits`` is None.

    Phrases that ``before`` already allowed are left out. Without it, single words are counted, and
    all words together under NULL.
    """
    ids, words = words_of(texts)
    real = ids != words.index(END).as_py()
    if before is None:
        n = np.bincount(ids[real], minlength=1)
        found = np.flatnonzero(n)
        yield pa.concat_arrays([pa.nulls(1, words.type), words.take(pa.array(found))]), np.append(n.sum(), n[found])
    hashed = np.fromiter(map(_hash, words.to_pylist()), np.uint64, len(words))[ids]
    hashes = [np.full(len(ids) + 1, _hash(lang), np.uint64)]
    for length in range(1, longest + 1):
        hashes.append(_turn(hashes[-1][:-1]) ^ hashed[length - 1 :])
    wanted = [np.ones(len(x), bool) for x in hashes[2:]] if bits is None else _allowed(hashes[1:], bits)
    if before is not None:
        wanted = [new & ~old for new, old in zip(wanted, _allowed(hashes[1:], before))]
    for length, starts in enumerate(wanted, 2):
        for offset in range(length):
            starts = starts & real[offset : offset + len(starts)]
        at = np.flatnonzero(starts)
        code = ids[at]
        for offset in range(1, length):
            if offset > 1:
                code = np.unique(code, return_inverse=True)[1]
            code = code << 32 | ids[at + offset]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        parts = [words.take(pa.array(ids[at[first] + offset])) for offset in range(length)]
        yield pc.binary_join_element_wise(*parts, " "), n


def count_phrases(texts: DataFrame, longest: int, bits: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n) of the phrases to be counted, see ``_count``, over all ``texts`` (lang, text)."""
    shared = texts.sparkSession.sparkContext.broadcast((bits, before))

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
        waiting: dict[str, list[str]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size > CHARS_AT_ONCE:
                    yield from waiting.items()
                    waiting, size = {}, 0
        yield from waiting.items()

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, group in chunks(batches):
            for phrases, n in _count(lang, group, longest, *shared.value):
                yield pa.record_batch([pa.repeat(lang, len(n)), phrases, pa.array(n, "int64")], ["lang", "phrase", "n"])

    return texts.mapInArrow(counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least: int, longest: int, sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times, with
    the number of all words of a language under NULL, if it is as large."""
    length = F.size(F.split("phrase", " "))
    # The longest phrases are part of no other, so nothing depends on proposing them.
    proposed = count_phrases(texts.sample(sample, seed=1), longest - 1).where("n > 1 AND phrase IS NOT NULL")
    before, bits = None, phrase_bits(proposed)
    found = None
    while True:
        passed = stage(count_phrases(texts, longest, bits, before).where(F.col("n") >= least), "phrases")
        found = passed if found is None else found.unionByName(passed)
        grown = bits | phrase_bits(passed.where(length < longest))
        if (grown == bits).all():
            return found
        before, bits = bits, grown


def _words(column: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(column, start, length), " ")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4, top: int = 2000, sample: float = SAMPLE
) -> DataFrame:
    """The ``top`` phrases of each language by how often their words occur together rather than apart.

    Texts end a piece at ``.,;:!?`` and line ends; words are what spaces and tabs part, with A-Z in
    lower case. A phrase has 2 to ``longest`` words in one piece and occurs at least ``least``
    times (``a``). Cut in two parts that occur ``l`` and ``r`` times, it scores 2,000,000 * a / (l + r),
    rounded down, and the cut with the lowest score counts, the first one on a tie. A phrase is
    left out if a longer one holds it at least 80 % of the time.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. A NULL language is
    ``und``; NULL texts have no words; rows may repeat and need no id.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    found = stage(frequent_phrases(texts, least, longest, sample), "frequent-phrases")
    counts, totals = found.where("phrase IS NOT NULL"), found.where("phrase IS NULL").select("lang", F.col("n"))
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.withColumn("first", _words("words", 1, F.col("k"))).withColumn("rest", _words("words", F.col("k") + 1, F.size("words")))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    # Decimals, as the product may not fit 64 bits.
    cuts = cuts.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.withColumn("size", F.explode(F.expr("sequence(1, size(words) - 1)"))).where("size > 1")
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    inner = inner.groupBy("lang", _words("words", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("inside"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr("inside IS NULL OR 100 * CAST(inside AS DECIMAL(20, 0)) < 80 * CAST(a AS DECIMAL(20, 0))")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def rank_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations(documents(spark, tables_dir))
